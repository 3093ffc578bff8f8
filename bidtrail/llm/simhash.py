"""SimHash near-duplicate detection with a bit-sliced distance search.

Every text gets a 64-bit fingerprint of its word shingles; fingerprints link
when at most ``MAX_DISTANCE`` bits differ, and linked texts form components.

Equal fingerprints are merged first.  The bits are then cut into
``MAX_DISTANCE + 2`` blocks: two fingerprints within the distance agree in at
least two blocks, so each fingerprint is filed once under every pair of blocks
and only meets those of its own buckets.  Within a bucket, 64 fingerprints at a
time lie as 64 bit planes; distances to all of them grow together in carry-save
counters made of whole words, and a group of 64 is abandoned as soon as all its
counters exceed the radius.  Buckets larger than ``BUCKET_BLOCK`` are compared
block against block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table, text_bytes
from bidtrail.operators.components import connected_components
from bidtrail.sources.storage import cut_lineage

SHINGLE_WORDS = 4
#: Largest number of differing bits that links two fingerprints; the counters allow 0 to 7.
MAX_DISTANCE = 4
BUCKET_BLOCK = 16_384
#: Pairs of a fingerprint and a group of 64 that are compared in one step.
STEP_WORDS = 1 << 16

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if over half of the shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(
        starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` and a column ``simhash`` (long, the fingerprint's 64 bits); a null text has no words."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = [fingerprint(text or b"", shingle_words) for text in text_bytes(batch, "text")]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return append_columns(docs, "text", "simhash long", run)


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and carry of three planes."""
    both = a ^ b
    return both ^ c, (a & b) | (both & c)


def _near(prints: np.ndarray, planes: np.ndarray, row: np.ndarray, word: np.ndarray, care: np.ndarray,
          radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each (row, group of 64) the mask of fingerprints within the radius, without empty masks.

    The counters start so high that exactly the distances over the radius overflow.
    """
    start = 7 - radius
    ones, twos, fours = (np.full(row.size, _ALL if start >> i & 1 else 0, np.uint64) for i in range(3))
    far = ~care
    for bit in range(0, 64, 4):
        own = prints[row]
        x = [planes[b][word] ^ (np.uint64(0) - (own >> np.uint64(b) & _ONE)) for b in range(bit, bit + 4)]
        ones, carry_a = _add(ones, x[0], x[1])
        ones, carry_b = _add(ones, x[2], x[3])
        twos, carry = _add(twos, carry_a, carry_b)
        far |= fours & carry
        fours ^= carry
        if bit % 8 == 4:
            open_ = far != _ALL
            if open_.sum() < 0.8 * open_.size or bit == 60:
                row, word, ones, twos, fours, far = (v[open_] for v in (row, word, ones, twos, fours, far))
    return row, word, ~far


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions their smallest common label."""
    while i.size:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            next_ = labels[labels]
            if (next_ == labels).all():
                break
            labels[:] = next_


def bucket_links(prints: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one that it is linked to within its bucket.

    ``starts`` has the position where each bucket begins; links may run over
    several fingerprints of the bucket.
    """
    n = prints.size
    sizes = np.diff(np.append(starts, n))
    bucket = np.repeat(np.arange(starts.size), sizes)
    within = np.arange(n) - starts[bucket]
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    word = first_word[bucket] + within // 64
    bit = (within % 64).astype(np.uint64)
    word_starts = np.flatnonzero(bit == 0)
    planes = [np.bitwise_or.reduceat((prints >> np.uint64(b) & _ONE) << bit, word_starts) for b in range(64)]
    filled = np.bitwise_or.reduceat(_ONE << bit, word_starts)
    labels = np.arange(n)
    ahead = first_word[bucket] + words[bucket] - word
    ends = np.cumsum(ahead)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP_WORDS, "right")))
        row = np.repeat(np.arange(at, stop), ahead[at:stop])
        step = np.arange(row.size) - np.repeat(ends[at:stop] - ahead[at:stop] - (ends[at - 1] if at else 0), ahead[at:stop])
        other = word[row] + step
        # In a fingerprint's own group only those after it are left to compare.
        care = np.where(step == 0, filled[other] & ~((_ONE << bit[row]) | ((_ONE << bit[row]) - _ONE)), filled[other])
        row, other, near = _near(prints, planes, row, other, care, radius)
        for b in range(64):
            hit = near >> np.uint64(b) & _ONE == _ONE
            _merge(labels, row[hit], word_starts[other[hit]] + b)
        at = stop
    return labels


def _linked(radius: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints, first = rows["simhash"].to_numpy().view(np.uint64), rows["first_doc"].to_numpy()
        keys = rows[["bucket", "block_a", "block_b"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        labels = bucket_links(prints, starts, radius)
        apart = labels != np.arange(labels.size)
        return pd.DataFrame({"a": first[apart], "b": first[labels[apart]]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = frame if held is None else pd.concat([held, frame])
            keys = rows[["bucket", "block_a", "block_b"]].to_numpy()
            complete = len(rows) - int((keys == keys[-1]).all(axis=1).sum())
            if complete:
                yield links(rows.iloc[:complete])
            held = rows.iloc[complete:]
        if held is not None:
            yield links(held)

    return run


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints (simhash, first_doc)`` within the distance, directly or in steps."""
    n_blocks = max_distance + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [F.shiftrightunsigned(F.shiftleft("simhash", 64 - high), 64 - high + low) for low, high in zip(edges, edges[1:])]
    buckets = F.array(*(F.xxhash64(F.lit(f"{i} {j}"), blocks[i], blocks[j]) for i, j in combinations(range(n_blocks), 2)))
    filed = prints.select("simhash", "first_doc", F.explode(buckets).alias("bucket")).withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")
    parts = F.ceil(F.col("size") / BUCKET_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("simhash"), parts).cast("int")
    dealt = filed.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), parts - 1))}).select(
        "bucket", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"),
        "simhash", "first_doc")
    key = ["bucket", "block_a", "block_b"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(_linked(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, simhash, component_id, text_key)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Null and empty texts have fingerprint zero and link like any
    other.  Rows without a ``doc_id`` are linked too, but never name a
    component; one without any other member has a null component.  ``text_key`` is
    the text's ``xxhash64``, to tell texts apart that share a ``doc_id``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    prints = cut_lineage(with_fingerprints(texts, shingle_words).drop("text"))
    merged = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")).where("first_doc IS NOT NULL")
    groups = connected_components(near_links(merged, max_distance))
    # A doc_id may stand for several fingerprints if rows share it; each fingerprint then takes its component.
    classes = merged.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        F.col("simhash").alias("print"), F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(classes, F.col("simhash").eqNullSafe(F.col("print")), "left").select(
        "doc_id", "simhash", "component_id", "text_key")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    docs = read_table(spark, root, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
