"""Line deduplication: lines that several documents share stay in one of them.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys of at least ``MIN_KEY_CHARS`` characters that several documents hold
lose all their lines except in the document with the smallest ``doc_id``.

The keys' 128-bit hashes are counted over the whole corpus and dealt to shards.
Each shard has a minimal perfect hash whose slots index compact arrays of
fingerprints, counts and first documents.  Documents then probe the arrays with
their hashes; lines themselves are never joined.  The counts tell how many
probes each shard will get, so a shard with a very common line is copied to as
many tasks as its probes need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm import perfect_hash
from bidtrail.llm.common import append_columns, read_table, slices, text_bytes
from bidtrail.sources.storage import cut_lineage

MIN_KEY_CHARS = 10
#: Line probes that one task answers at once.
TASK_PROBES = 250_000

_ARRAYS = ("shard int, part int, level_bits binary, words binary, fingerprints binary, counts binary, "
           "first_docs binary")


def line_hashes(text: bytes) -> list[bytes | None]:
    """The 16-byte key hash of each line; None for a line whose key is too short to count."""
    # Without arguments, strip() removes space and \x09-\x0D, and lower() changes A-Z only.
    keys = [line.strip() for line in text.lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(key)
            if len(key) >= 4 * MIN_KEY_CHARS or len(key) >= MIN_KEY_CHARS and len(key.decode()) >= MIN_KEY_CHARS
            else None for key in keys]


def _halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def document_lines(docs: DataFrame, counter: Accumulator) -> DataFrame:
    """One row ``(key_a, key_b, doc_id)`` for each distinct key of a document; ``counter`` grows by the rows made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, counts = [], []
            for text in text_bytes(batch, "text"):
                own = set(line_hashes(text or b"")) - {None}
                hashes += own
                counts.append(len(own))
            counter.add(len(hashes))
            a, b = _halves(hashes)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(ids, pa.int64())],
                                             names=["key_a", "key_b", "doc_id"])

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "key_a long, key_b long, doc_id long")


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = (rows[c].to_numpy().view(np.uint64) for c in ("key_a", "key_b"))
    table = perfect_hash.build(a, b)
    at = perfect_hash.slots(table, a, b)
    arrays = [np.empty(len(rows), kind) for kind in (np.uint64, np.int64, np.int64)]
    for array, values in zip(arrays, (b, rows["n_docs"], rows["first_doc"])):
        array[at] = values
    return pd.DataFrame([[rows["shard"].iloc[0], 0, table.level_bits.tobytes(), table.words.tobytes(),
                          *(array.tobytes() for array in arrays)]],
                        columns=[field.split()[0] for field in _ARRAYS.split(", ")])


def _probe(probes: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
    """The probes whose line an earlier document holds."""
    if not len(probes) or not len(arrays):
        return probes[["doc_id", "key_a", "key_b"]].iloc[:0]
    shard = arrays.iloc[0]
    table = perfect_hash.restore(np.frombuffer(shard["level_bits"], np.int64), np.frombuffer(shard["words"], "<u8"))
    a, b = (probes[c].to_numpy().view(np.uint64) for c in ("key_a", "key_b"))
    at = perfect_hash.slots(table, a, b)
    fingerprints, counts, first_docs = (np.frombuffer(shard[name], kind) for name, kind in (
        ("fingerprints", np.uint64), ("counts", np.int64), ("first_docs", np.int64)))
    repeated = (at >= 0) & (fingerprints[at] == b) & (counts[at] > 1)
    return probes.loc[repeated & (first_docs[at] != probes["doc_id"].to_numpy()), ["doc_id", "key_a", "key_b"]]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, dropped)``: per document the 16-byte hashes of the lines that it loses."""
    # A task that is run again counts again; the count only sizes the shards.
    counter = docs.sparkSession.sparkContext.accumulator(0)
    lines = document_lines(docs, counter)
    counted = cut_lineage(
        lines.groupBy("key_a", "key_b").agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc"))
    shards = max(1, -(-counter.value // TASK_PROBES))
    shard = F.pmod("key_a", F.lit(shards)).cast("int").alias("shard")
    keys = counted.select(shard, "key_a", "key_b", "n_docs", "first_doc")
    # One row per shard that holds very common lines: at most one for each TASK_PROBES lines of the corpus.
    parts = F.broadcast(keys.groupBy("shard").agg(F.ceil(F.sum("n_docs") / TASK_PROBES).cast("int").alias("parts"))
                        .where("parts > 1"))
    arrays = keys.groupBy("shard").applyInPandas(_index_shard, _ARRAYS)
    copies = arrays.join(parts, "shard", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    probes = lines.withColumn("shard", shard).join(parts, "shard", "left").select(
        "shard", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"),
        "doc_id", "key_a", "key_b")
    dropped = probes.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(
        _probe, "doc_id long, key_a long, key_b long")
    return dropped.groupBy("doc_id").agg(F.collect_list(F.struct("key_a", "key_b")).alias("dropped"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    A null text counts as one empty line and becomes an empty text.  Rows
    without a ``doc_id`` keep all their lines and don't count.  Rows that share
    a ``doc_id`` count as one document: a line that only they hold stays in all
    of them.  Other columns pass through; columns named like the new ones are
    replaced.
    """
    losses = repeated_lines(docs).toDF("__doc", "__dropped")
    joined = docs.join(losses, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")

    def rebuild(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, n_lines, n_dropped = [], [], []
        losses = batch.column(batch.schema.get_field_index("__dropped"))
        flat = losses.flatten()
        hashes = np.stack([flat.field(0).to_numpy(), flat.field(1).to_numpy()], axis=1).tobytes()
        end = 0
        for text, lost in zip(text_bytes(batch, "text"), pa.compute.list_value_length(losses).to_pylist()):
            start, end = end, end + 16 * (lost or 0)
            lines = (text or b"").split(b"\n")
            kept = lines
            if lost:
                gone = {hashes[i:i + 16] for i in range(start, end, 16)}
                kept = [line for line, key in zip(lines, line_hashes(text)) if key not in gone]
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                pa.array(n_dropped, pa.int64())]

    return append_columns(joined, "text", "text string, n_lines long, n_dropped long", rebuild).drop("__dropped")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
