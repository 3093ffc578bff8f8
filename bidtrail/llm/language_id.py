"""Language identification by compression.

For each language a zstandard dictionary holds plain text of it.  A text is
compressed once with each dictionary; the language whose dictionary gives the
smallest result is the prediction, because familiar words are written as short
references into the dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table

#: The dictionaries are learned from at most this many texts of a language.
SAMPLE_TEXTS = 64
#: Of a longer text they hold so many pieces of so many characters, spread evenly from its start to its end.
PIECES = 10
PIECE_CHARS = 200
LEVEL = 6
#: A prediction is rejected if the second-best result is larger by less than this share.
MIN_MARGIN = 0.01
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
#: Blanks ASCII characters that are no letters.
_LETTER_BYTES = bytes(c if c >= 128 or 65 <= c <= 90 or 97 <= c <= 122 else 32 for c in range(256))


def normalise(text: str) -> bytes:
    """Lower-case words with single spaces: case, digits and punctuation tell little about the language."""
    return b" ".join(text.lower().encode().translate(_LETTER_BYTES).split())


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Dictionary content by language, from ``docs (doc_id, text, lang)``; the sample is the same on every run."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [r.doc_id for r in known.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= SAMPLE_TEXTS).select("doc_id").collect()]
    spare = F.length("text") - PIECE_CHARS
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        "text", (spare * i / (PIECES - 1)).cast("int") + 1, F.lit(PIECE_CHARS))), " ")
    content: dict[str, list[bytes]] = {}
    for row in sorted(known.where(F.col("doc_id").isin(chosen)).select(
            "lang", "doc_id", F.when(F.length("text") > PIECES * PIECE_CHARS, spread).otherwise(F.col("text"))).collect()):
        content.setdefault(row[0], []).append(normalise(row[2]))
    return {lang: b" ".join(texts) for lang, texts in content.items()}


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` and ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the prediction's share when each language weighs 2 to the
    power of minus its result's bits.  ``rejected`` marks narrow margins.  Null
    texts and texts without letters get ``und``, score 0 and are rejected, as
    does every text if there are no dictionaries.  Ties go to the language
    first in the alphabet.  Columns named like the new ones are replaced.
    """
    languages = sorted(dictionaries)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        compressors = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False).compress)
        rows = []
        for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
            if not languages or not text or not _LETTER.search(text):
                rows.append((UNKNOWN, 0.0, True))
                continue
            plain = normalise(text)
            sizes = np.array([len(compress(plain)) for compress in compressors])
            best, second = np.sort(np.append(sizes, sizes.max() * 2))[:2]
            weights = np.exp2(-8.0 * (sizes - best))
            rows.append((languages[int(sizes.argmin())], float(1 / weights.sum()), bool(second < best * (1 + MIN_MARGIN))))
        return [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.float64(), pa.bool_()))]

    return append_columns(docs, "text", "lang_pred string, score double, rejected boolean", run)


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document is kept for testing, by its ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    tested = held_out(2, 4)
    dictionaries = learn_dictionaries(docs.where(~tested))
    return predict_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", tested.alias("held_out"), "lang_pred", "score", "rejected")
