"""Benchmark decontamination with a distributed positional inverted index.

The training texts are indexed once, in segments of some million words.  A
segment lists, for every term, the positions where it stands.  To find a phrase,
each segment takes the positions of the phrase's rarest term and keeps those
whose offset also occurs in the list of the next rarest term, and so on.  That
gives exact phrases, or with a ``slop`` phrases whose words may each stand some
places off.  The index stays where it was built; only the benchmark's words are
sent to it, in blocks of bounded size, and only matches come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import read_table, slices, text_bytes
from bidtrail.sources.storage import cut_lineage

#: Consecutive words of a benchmark item that count as contamination when a document has them.
WINDOW_WORDS = 13
#: A document is contaminated if at least one in this many of its words is hit.
HIT_SHARE = 20
#: Bytes of benchmark text that are sent to the index at once.
QUERY_BLOCK_BYTES = 4 << 20
#: Phrases that a segment looks up in one step.
STEP_PHRASES = 50_000

#: Lower-cases A-Z and blanks every other ASCII character that is not a letter or digit.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))

_INDEX = ("doc_ids array<long>, text_keys array<long>, doc_starts binary, terms binary, term_starts binary, "
          "positions binary")
_MATCHES = "doc_id long, text_key long, n_words long, item_id string, begin long, end long"


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def _term(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs (doc_id, text)``, stored in the shared checkpoint folder; one row per segment."""

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        ids, lengths = [], [0]
        for text in text_bytes(batch, "text"):
            words = split_words(text)
            ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            lengths.append(len(words))
        terms = np.fromiter(map(_term, numbers), np.uint64, len(numbers))
        order = np.argsort(terms)
        rank = np.empty(order.size, np.int32)
        rank[order] = np.arange(order.size, dtype=np.int32)
        ranks = rank[np.concatenate(ids)]
        term_starts = np.concatenate([[0], np.cumsum(np.bincount(ranks, minlength=order.size))])
        positions = np.argsort(ranks, kind="stable").astype(np.int32)
        columns = [batch.column(0).to_pylist(), batch.column(2).to_pylist(),
                   np.cumsum(lengths).tobytes(), terms[order].tobytes(), term_starts.astype(np.int64).tobytes(),
                   positions.tobytes()]
        schema = [pa.list_(pa.int64())] * 2 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([c], kind) for c, kind in zip(columns, schema)],
                                          names=[f.split()[0] for f in _INDEX.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text"))
    return cut_lineage(rows.mapInArrow(lambda batches: map(index, slices(batches, "text")), _INDEX))


class Segment:
    """One row of the index, with its posting lists as one sorted array of (term, position)."""

    def __init__(self, row: dict):
        self.doc_ids, self.text_keys = row["doc_ids"], row["text_keys"]
        self.doc_starts = np.frombuffer(row["doc_starts"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.term_starts = np.frombuffer(row["term_starts"], np.int64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        self.postings = np.repeat(np.arange(self.terms.size) << 32, np.diff(self.term_starts)) | self.positions

    def find(self, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Row in ``phrases`` and first position of each occurrence; all phrases have the same length."""
        if not phrases.size or not self.terms.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, phrases), self.terms.size - 1)
        sizes = np.where(self.terms[at] == phrases, self.term_starts[at + 1] - self.term_starts[at], 0)
        rows = np.flatnonzero(sizes.min(axis=1) > 0)
        order = np.argsort(sizes[rows], axis=1, kind="stable")
        first = order[:, 0]
        counts = sizes[rows, first]
        phrase = np.repeat(np.arange(rows.size), counts)
        step = np.arange(phrase.size) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = self.positions[self.term_starts[at[rows, first]][phrase] + step] - first[phrase]
        for n in range(1, phrases.shape[1]):
            offset = order[phrase, n]
            wanted = (at[rows[phrase], offset] << 32) + np.maximum(begin + offset - slop, 0)
            found = self.postings[np.minimum(np.searchsorted(self.postings, wanted), self.postings.size - 1)]
            hit = (found >= wanted) & (found <= (at[rows[phrase], offset] << 32) + begin + offset + slop)
            phrase, begin = phrase[hit], begin[hit]
        doc = np.searchsorted(self.doc_starts, begin, "right") - 1
        inside = (begin >= 0) & (begin + phrases.shape[1] <= self.doc_starts[np.minimum(doc + 1, self.doc_starts.size - 1)])
        return rows[phrase[inside]], begin[inside]


def _phrases(items: list[tuple[str, np.ndarray]], window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Item numbers and terms of all windows, by length; a shorter item is one window."""
    by_length: dict[int, list[int]] = {}
    for number, (_, terms) in enumerate(items):
        if terms.size:
            by_length.setdefault(min(window, terms.size), []).append(number)
    for length, numbers in by_length.items():
        views = [np.lib.stride_tricks.sliding_window_view(items[n][1], length) for n in numbers]
        owner = np.repeat(numbers, [len(v) for v in views])
        windows = np.concatenate(views)
        for at in range(0, len(windows), STEP_PHRASES):
            yield owner[at:at + STEP_PHRASES], windows[at:at + STEP_PHRASES]


def _spans(item: np.ndarray, begin: np.ndarray, length: int, doc: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(doc, item, begin, end)`` with overlapping occurrences of an item joined."""
    order = np.lexsort((begin, item, doc))
    item, begin, doc = item[order], begin[order], doc[order]
    if not begin.size:
        return
    fresh = np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] > begin[:-1] + length))
    starts = np.flatnonzero(fresh)
    ends = np.append(starts[1:], begin.size) - 1
    yield from zip(doc[starts].tolist(), item[starts].tolist(), begin[starts].tolist(), (begin[ends] + length).tolist())


def search(index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item of ``benchmark (item_id, text)``.

    One row ``(doc_id, text_key, n_words, item_id, begin, end)`` per stretch of
    words, counted from the document's start, and one row without an item for
    every document.  With a ``slop``, each word may stand that many places off.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // QUERY_BLOCK_BYTES) or 1
    found = None
    for block in range(n_blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        items = [(r.item_id, np.fromiter(map(_term, split_words(r.text.encode())), np.uint64)) for r in rows]
        part = index.mapInArrow(_searcher(items, window, slop, with_documents=block == 0), _MATCHES)
        if n_blocks > 1:
            # Written before the next block is read, so that the plan never holds more than one.
            part = cut_lineage(part)
        found = part if found is None else found.union(part)
    return found


def _searcher(items: list[tuple[str, np.ndarray]], window: int, slop: int, with_documents: bool):
    def matches(row: dict) -> pa.RecordBatch:
        segment = Segment(row)
        lengths = np.diff(segment.doc_starts).tolist()
        rows = [(d, None, None, None) for d in range(len(lengths))] if with_documents else []
        for owner, phrases in _phrases(items, window):
            phrase, begin = segment.find(phrases, slop)
            doc = np.searchsorted(segment.doc_starts, begin, "right") - 1
            for d, item, start, end in _spans(owner[phrase], begin, phrases.shape[1], doc):
                first = int(segment.doc_starts[d])
                rows.append((d, items[item][0], start - first, end - first))
        columns = list(zip(*((segment.doc_ids[d], segment.text_keys[d], lengths[d], *rest) for d, *rest in rows)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns or [()] * len(kinds), kinds)],
                                          names=[f.split()[0] for f in _MATCHES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield matches(batch.slice(at, 1).to_pylist()[0])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated, text_key)`` for every document.

    ``n_hit`` counts the document's words inside any window of an item that it
    holds, ``items`` has those items' ids, sorted as texts.  Null and empty
    texts have no words and are never contaminated.  Repeated rows give one
    result; different texts that share a ``doc_id`` give one each, told apart by
    ``text_key``, the text's ``xxhash64``.
    """
    found = search(build_index(docs), benchmark).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("item_id").isNotNull(), F.struct("begin", "end")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    # Spans of different items may overlap: count each word once.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda seen, s: F.struct(
            (seen.hit + F.greatest(F.lit(0), s.end - F.greatest(s.begin, seen.upto))).alias("hit"),
            F.greatest(seen.upto, s.end).alias("upto")), lambda seen: seen.hit)
    return found.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))).alias("contaminated"), "text_key")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words hit, benchmark items found and whether it counts as contaminated."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
