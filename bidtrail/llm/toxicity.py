"""Toxicity by compression.

Two zstandard dictionaries are trained on labelled texts, one on toxic and one
on ordinary ones.  A text is cut into windows of words, and each window is
compressed with both; what the toxic dictionary saves over the other one is the
window's evidence.  A document's evidence is held against a threshold that is
calibrated on labelled documents.

Words enter the compressor as codes of equal width: half of a code stands for
the word's first letters, half for the whole word.  So a match is a known word
or a known beginning, never a chance likeness of letters, which would blur the
few bytes that one insult makes in a window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table, slices
from bidtrail.llm.language_id import held_out, normalise

#: Labelled rows that are learned from at most.
TRAINING_ROWS = 20_000
#: A word marks a class if the share of its documents that hold it is so many standard errors above expectation.
MIN_EXCESS = 3.5
MARKING_WORDS = 4_000
#: Both dictionaries also hold the most common ordinary words.
COMMON_WORDS = 200
WINDOW_WORDS = 32
#: Savings of fewer bytes are chance.
MIN_SAVING = 3
STEM_LETTERS = 5
#: Scores from here on count as toxic.
CUT = 0.5

_KNOWN_CODES = 200_000


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    threshold: float


class _Codes(dict):
    """Code by word; forgets its words when there are too many of them."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KNOWN_CODES:
            self.clear()
        stem = word[:4 * STEM_LETTERS].decode(errors="ignore")[:STEM_LETTERS].encode()
        code = self[word] = xxhash.xxh32_digest(stem) + xxhash.xxh32_digest(word, 1)
        return code


def evidence(texts: list[str | None], model: Model) -> np.ndarray:
    """Bytes that the toxic dictionary saves in all windows, over the root of the number of words."""
    compressors = []
    for content in (model.ordinary, model.toxic):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=8 * WINDOW_WORDS, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_LAZY,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content.ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
    ordinary, toxic = compressors
    codes, out = _Codes(), np.zeros(len(texts))
    for row, text in enumerate(texts):
        words = normalise(text or "").split()
        saved = 0
        for start in range(0, len(words), WINDOW_WORDS):
            window = b"".join(map(codes.__getitem__, words[start:start + WINDOW_WORDS]))
            saving = len(ordinary(window)) - len(toxic(window))
            if saving >= MIN_SAVING:
                saved += saving
        out[row] = saved / max(len(words), 1) ** 0.5
    return out


def _word_documents(rows: DataFrame) -> DataFrame:
    """``(code, toxic, ordinary)``: in how many texts of each class a word occurs; the empty code counts all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in slices(batches, "text"):
            counts = Counter(), Counter()
            for text, label in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "toxic"))):
                counts[label == 1].update({codes[word] for word in normalise(text or "").split()} | {b""})
            seen = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({"code": pa.array(seen, pa.binary()), "toxic": [counts[1][c] for c in seen],
                                              "ordinary": [counts[0][c] for c in seen]})

    return rows.mapInArrow(run, "code binary, toxic long, ordinary long").groupBy("code").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def train_dictionaries(rows: DataFrame) -> tuple[bytes, bytes]:
    """Dictionary content of toxic and of ordinary texts, from ``rows (text, toxic)``.  The best words come last."""
    counts = _word_documents(rows).cache()
    try:
        total = counts.where("code = X''").first()
        if not total:
            return b"", b""
        words = counts.where("code != X''")
        n = total["toxic"] + total["ordinary"]
        share = (F.col("toxic") + F.col("ordinary")) / n
        marking = {}
        for name in ("toxic", "ordinary"):
            expected = share * total[name]
            excess = (F.col(name) - expected) / F.sqrt(expected * (1 - share) + 0.5)
            marking[name] = [r.code for r in words.select("code", excess.alias("excess")).where(F.col("excess") > MIN_EXCESS)
                             .orderBy(F.desc("excess"), "code").limit(MARKING_WORDS).collect()]
        common = [r.code for r in words.where("ordinary > 0").orderBy(F.desc("ordinary"), "code").limit(COMMON_WORDS).collect()]
    finally:
        counts.unpersist()
    return tuple(b"".join(map(bytes, [*marking[name][::-1], *common])) for name in ("toxic", "ordinary"))


def best_threshold(values: np.ndarray, toxic: np.ndarray) -> float:
    """The positive threshold with the fewest errors, half-way between two values."""
    steps = np.unique(np.append(values, 0.0))
    cuts = np.append((steps[1:] + steps[:-1]) / 2, steps[-1] + 1)
    errors = [np.count_nonzero((values >= cut) != toxic) for cut in cuts]
    return float(cuts[int(np.argmin(errors))])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled ``docs``; ``labels (doc_id, toxic)`` may be of any size, null labels are left out."""
    sample = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").alias("__doc"), "toxic").orderBy(F.xxhash64("__doc"), "__doc", "toxic").limit(TRAINING_ROWS)
    # The sample has at most TRAINING_ROWS rows of two numbers.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("__doc")).select("text", "toxic")
    model = Model(*train_dictionaries(known), 1.0)
    rows = append_columns(known, "text", "evidence double", lambda batch: [
        pa.array(evidence(batch.column(batch.schema.get_field_index("text")).to_pylist(), model))]).select("evidence", "toxic").collect()
    return model._replace(threshold=best_threshold(np.array([r.evidence for r in rows], float), np.array([r.toxic == 1 for r in rows], bool)))


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` and ``score`` (0 to 1) and ``predicted`` (1: toxic).

    The score is one half at the calibrated threshold.  Null texts and texts
    without words score 0, and equal texts score alike; a model without toxic
    examples finds nothing.  Columns named like the new ones are replaced.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        values = evidence(batch.column(batch.schema.get_field_index("text")).to_pylist(), model)
        scores = values / (values + model.threshold)
        return [pa.array(scores), pa.array((scores >= CUT).astype(np.int32))]

    return append_columns(docs, "text", "score double, predicted int", run)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tested = held_out(0, 5)
    model = train(docs, read_table(spark, root, "labels").where(~tested))
    return with_toxicity(docs, model).select("doc_id", tested.alias("held_out"), "score", "predicted")
