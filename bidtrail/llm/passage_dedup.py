"""Substring deduplication: paragraphs and runs of words that several documents share.

A paragraph is a line of at least ``PASSAGE_WORDS`` words.  Equal paragraphs are
merged, and the different ones get a MinHash signature of their word shingles,
cut into bands.  The bands are tuned so that two paragraphs at the similarity
threshold almost always agree in one.  Paragraphs that agree in a band meet
there, and the exact Jaccard similarity of their shingle sets decides on a link.
Linked paragraphs form components; each keeps its occurrences in the document
with the smallest ``doc_id``.

Text that repeats inside otherwise different lines, or with other line breaks, is
found by runs of words that are ``PLACES - 1`` shorter than a passage.  A run is
taken where its hash is the least of ``PLACES`` neighbouring ones.  That depends on
the words alone, so documents that share ``PASSAGE_WORDS`` words in a row always
have a run in common.  Overlapping runs are joined to one stretch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.llm.common import read_table, slices, text_bytes
from bidtrail.operators.components import connected_components
from bidtrail.sources.storage import cut_lineage

#: Shortest text in words that counts as a passage.
PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 3
#: Neighbouring places of which one at least begins a run; at most 32.  More places mean fewer, shorter runs.
PLACES = 11
#: Tasks over which the occurrences of one text are dealt; at most 63.
PARTS = 16
#: Largest share of pairs exactly at the threshold that the bands may miss.
MISSED = 0.005
#: Paragraphs of one band that are compared in one task; larger bands are compared block against block.
BUCKET_BLOCK = 4_096
#: Bytes of text that are split into words at once; the words take many times the room.
STEP_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float = SIMILARITY, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Fewest bands of ``rows`` values that miss at most ``missed`` of the pairs at the threshold."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the number of words of each text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return _scramble(np.fromiter((xxhash.xxh3_64_intdigest(w) for words in texts for w in words), np.uint64, sizes.sum())), sizes


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    total = np.zeros(max(0, hashes.size - length + 1), np.uint64)
    for i in range(length):
        total = total * _MIX + hashes[i:i + total.size]
    return _scramble(total)


def shingles(paragraphs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE_WORDS`` words, paragraph after paragraph, and where each paragraph begins.

    The last entry of the second array is the number of hashes.
    """
    hashes, sizes = _word_hashes(paragraphs)
    total = _run_hashes(hashes, SHINGLE_WORDS)
    # Runs that would go on in the next paragraph are left out.
    inside = np.ones(hashes.size, bool)
    for i in range(1, SHINGLE_WORDS):
        inside[np.cumsum(sizes) - i] = False
    return total[inside[:total.size]], np.concatenate([[0], np.cumsum(sizes - SHINGLE_WORDS + 1)])


def chosen_runs(texts: list[list[bytes]], run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of words that stands for its surroundings: the text's position, the first word's, and the hash."""
    hashes, sizes = _word_hashes(texts)
    runs = _run_hashes(hashes, run_words)
    text = np.repeat(np.arange(sizes.size), sizes)[:runs.size]
    ends = np.cumsum(sizes)
    place = np.arange(runs.size) - (ends - sizes)[text]
    inside = place + run_words <= sizes[text]
    # Among equal runs the place decides, so that a text that repeats itself has no more runs than others.
    most = np.uint64(0xFFFFFFFFFFFFFFFF)
    rank = np.where(inside, runs & np.uint64(0xFFFFFFFFFFFFFFE0) | (place % PLACES).astype(np.uint64), most)
    # Between two texts lie run_words - 1 places or more that begin no run, so no neighbourhood reaches both.
    padded = np.pad(rank, PLACES - 1, constant_values=most)
    least = _sliding(np.minimum, padded)
    chosen = np.flatnonzero(inside & (_sliding(np.maximum, least) == rank)) if runs.size else np.zeros(0, np.int64)
    return text[chosen], place[chosen], runs[chosen]


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` over each ``PLACES`` neighbouring values."""
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _paragraphs(text: bytes | None, min_words: int) -> Iterator[tuple[int, list[bytes]]]:
    """Number and lower-case words of each paragraph that is long enough."""
    for number, line in enumerate((text or b"").lower().split(b"\n")):
        words = line.split()
        if len(words) >= min_words:
            yield number, words


def _by_paragraph(docs: DataFrame, min_words: int, fields: str, values) -> DataFrame:
    """Rows ``(doc_id, paragraph, key, ...)``; ``values`` makes the other columns from a list of word lists."""
    names = ["doc_id", "paragraph", "key", *(f.split()[0] for f in fields.split(", ") if f)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP_BYTES):
            ids, numbers, paragraphs = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch, "text")):
                for number, words in _paragraphs(text, min_words):
                    ids.append(doc)
                    numbers.append(number)
                    paragraphs.append(words)
            keys = np.array([xxhash.xxh3_64_intdigest(b" ".join(words)) for words in paragraphs], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(keys.view(np.int64)),
                 *values(paragraphs)], names=names)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(filter(None, ["doc_id long, paragraph long, key long", fields])))


def _bands(paragraphs: list[list[bytes]]) -> list[pa.Array]:
    """The band hashes of each paragraph."""
    n_bands = band_count()
    if not paragraphs:
        return [pa.array([], pa.list_(pa.int64()))]
    flat, starts = shingles(paragraphs)
    out = np.zeros((len(paragraphs), n_bands), np.uint64)
    for band in range(n_bands):
        for row in range(BAND_ROWS):
            seed = np.uint64((band * BAND_ROWS + row + 1) * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF)
            low = np.minimum.reduceat(_scramble((flat ^ seed) * _MIX), starts[:-1])
            out[:, band] = _scramble(out[:, band] * _MIX + low)
        out[:, band] += np.uint64(band)
    offsets = np.arange(0, out.size + 1, n_bands, dtype=np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.view(np.int64).ravel()))]


def similar(sets: list[np.ndarray], threshold: float = SIMILARITY) -> np.ndarray:
    """For each set the position of the first set that it is linked to, directly or over others.

    One matrix product counts the common members of all pairs of a block.
    """
    n = len(sets)
    members, column = np.unique(np.concatenate(sets), return_inverse=True)
    # A shingle that a paragraph repeats counts once.
    row, column = np.divmod(np.unique(np.repeat(np.arange(n), [len(s) for s in sets]) * members.size + column), members.size)
    sizes = np.bincount(row, minlength=n)
    labels = np.arange(n)
    for at in range(0, n, 256):
        part = (row >= at) & (row < at + 256)
        own, where = np.unique(column[part], return_inverse=True)
        left = np.zeros((min(256, n - at), own.size), np.float32)
        left[row[part] - at, where] = 1
        place = np.full(members.size, -1)
        place[own] = np.arange(own.size)
        shared = place[column] >= 0
        for other in range(at, n, 256):
            inside = shared & (row >= other) & (row < other + 256)
            right = np.zeros((min(256, n - other), own.size), np.float32)
            right[row[inside] - other, place[column[inside]]] = 1
            common = left @ right.T
            union = sizes[at:at + 256, None] + sizes[None, other:other + 256] - common
            i, j = np.nonzero(common >= threshold * union - 1e-6)
            _merge(labels, i + at, j + other)
    return labels


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions their smallest common label."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside each band of rows sorted by band; one that goes on in the next frame waits for it."""
    held = None
    key = ["band", "block_a", "block_b"]
    for frame in frames:
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (rows[key] == rows[key].iloc[-1]).all(axis=1)
        held = rows[last]
        yield _band_links(rows[~last], key)
    if held is not None:
        yield _band_links(held, key)


def _band_links(rows: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    keys, values, sets = rows[key].to_numpy(), rows["key"].to_numpy(), rows["shingles"].to_numpy()
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(rows) else []
    a, b = [], []
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        labels = similar(list(sets[start:end])) + start
        apart = labels != np.arange(start, end)
        a.append(values[start:end][apart])
        b.append(values[labels[apart]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}, dtype="int64")


def near_links(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """Links ``(a, b)`` between the keys of different paragraphs that are similar, directly or in steps."""
    banded = _by_paragraph(docs, min_words, "bands array<long>", _bands).groupBy("key").agg(F.first("bands").alias("bands"))
    met = cut_lineage(banded.select("key", F.explode("bands").alias("band")).withColumn(
        "size", F.count("*").over(Window.partitionBy("band"))).where("size > 1"))

    def joined(paragraphs: list[list[bytes]]) -> list[pa.Array]:
        return [pa.array([b" ".join(words) for words in paragraphs], pa.binary())]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", STEP_BYTES):
            flat, starts = shingles([words.split() for words in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32)), pa.array(flat.view(np.int64)))], names=["key", "shingles"])

    # Words take less room in a shuffle than the hashes of their shingles.
    wanted = met.select("key").distinct()
    members = _by_paragraph(docs, min_words, "words binary", joined).select("key", "words").join(
        wanted, "key", "left_semi").groupBy("key").agg(F.first("words").alias("words")).mapInArrow(
        sets, "key long, shingles array<long>")
    parts = F.ceil(F.col("size") / BUCKET_BLOCK).cast("int")
    dealt = met.join(members, "key").withColumns({
        "own": F.pmod(F.xxhash64("key"), parts).cast("int"), "other": F.explode(F.sequence(F.lit(0), parts - 1))}).select(
        "band", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "key", "shingles")
    order = ["band", "block_a", "block_b"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(_linked, "a long, b long")


def _part() -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")


def _holders(found: DataFrame) -> DataFrame:
    """Of each ``key`` the first and last document that holds it, and as bits the parts in which its occurrences lie."""
    return found.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                    F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _part())).alias("parts"))


def _with_component(found: DataFrame, components: DataFrame) -> DataFrame:
    """``found`` joined with ``components (key, component_id, parts)``, a frequent key in ``PARTS`` tasks."""
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.call_function("getbit", F.col("parts"), i) == 1)
    dealt = components.select("key", "component_id", F.explode(held).alias("part"))
    return found.withColumn("part", _part()).join(dealt, ["key", "part"]).withColumn(
        "removed", F.col("doc_id") != F.col("component_id"))


def repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, paragraph, component_id, removed)`` for every paragraph that another document shares.

    ``paragraph`` is the line's number from 0, ``component_id`` the smallest
    ``doc_id`` that holds a paragraph of the component; all occurrences outside
    that document are ``removed``.  Null and empty texts have no paragraphs, and
    rows without a ``doc_id`` are left out.  Rows that share a ``doc_id`` count
    as one document.  ``min_words`` is at least ``SHINGLE_WORDS``.
    """
    found = _by_paragraph(docs, min_words, "", lambda paragraphs: [])
    groups = connected_components(near_links(docs, min_words))
    named = _holders(found).join(groups, F.col("key") == F.col("node"), "left").withColumn("class", F.coalesce("component", "key"))
    shared = named.groupBy("class").agg(F.min("first").alias("component_id"), F.max("last").alias("last_doc")).where(
        "component_id < last_doc")
    classes = named.select("key", "class", "parts").join(shared, "class")
    return _with_component(found, classes).select("doc_id", "paragraph", "component_id", "removed")


def repeated_runs(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, first_word, n_words, component_id, removed)`` for stretches of words that another document shares.

    Texts that share ``min_words`` in a row are always found, and none that share
    fewer than ``min_words - PLACES + 1``.  ``first_word`` counts the words of the
    text from 0, over line breaks.  A stretch may leave out up to ``PLACES - 1``
    words at each end of a shared text.  The other columns and the treatment of odd
    rows are those of ``repeated_passages``.  ``min_words`` is at least ``2 * PLACES``.
    """
    run_words = min_words - PLACES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP_BYTES):
            text, place, hashes = chosen_runs([(t or b"").lower().split() for t in text_bytes(batch, "text")], run_words)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(place), pa.array(hashes.view(np.int64))],
                                             names=["doc_id", "first_word", "key"])

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, first_word long, key long")
    shared = _holders(found).where("first < last").withColumnRenamed("first", "component_id")
    # A stretch goes on while its runs overlap; a document has one row for each run here.
    stretch = ["doc_id", "component_id", "removed"]
    in_text = Window.partitionBy(*stretch).orderBy("first_word")
    opens = F.coalesce(F.col("first_word") - F.lag("first_word").over(in_text) > run_words, F.lit(True)).cast("int")
    return _with_component(found, shared).withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(in_text)).groupBy(
        *stretch, "stretch").agg(F.min("first_word").alias("first_word"),
                                 (F.max("first_word") - F.min("first_word") + run_words).alias("n_words")).select(
        "doc_id", "first_word", "n_words", "component_id", "removed")


def run_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All paragraphs and stretches of words that documents share, and which of them are removed.

    A paragraph has its line's number in ``paragraph``, a stretch has its place in ``first_word`` and ``n_words``.
    """
    docs = read_table(spark, root, "documents")
    return repeated_passages(docs).unionByName(repeated_runs(docs), allowMissingColumns=True)
