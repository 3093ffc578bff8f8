"""Audit of how the sources of a language differ in their words.

Each task folds whole documents into stripes: for every term, how many
documents hold it and how often each source uses it.  A table of stripes is
spilled into the shuffle when its texts reach a set size, and the stripes of a
term are merged there.  Smoothed
shares of the terms that are kept follow from the merged stripes, and each of
them directly adds to the divergence of every pair of sources.

All shares are whole numbers, parts of a thousand million rounded down plus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.llm.common import read_table, slices, text_bytes
from bidtrail.sources.storage import cut_lineage

MIN_DOCUMENTS = 30
#: Added to each count.
SMOOTHING = 5
TOP_TERMS = 50
#: Sources are compared in blocks of so many, which bounds the memory of a task.
BLOCK = 256
#: Parts that the terms of each language are compared in.
PARTS = 64

#: Letters as they count: A-Z in lower case, other ASCII characters are gaps, all else is kept.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All words of the texts in turn: the number of each one's text, and the word."""
    letters = np.frombuffer(b" ".join(texts).translate(_LETTERS), np.uint8)
    inside = letters != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.searchsorted(text_ends, starts, "right"), words.dictionary_encode()


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys, which are not negative, changes."""
    return np.flatnonzero(np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the columns ``lang, source, text``.  A term's stripe is its run in arrays ordered by language and term."""
    for batch in slices(batches, "text"):
        langs, sources = (batch.column(i).dictionary_encode() for i in range(2))
        lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
        order = np.lexsort((source, lang))
        place = np.argsort(order)
        text, words = _words(text_bytes(batch, "text"))
        if not len(text):
            continue
        n_words, n_texts = len(words.dictionary), batch.num_rows
        used = (lang[text].astype(np.int64) * n_words + words.indices.to_numpy()) * n_texts + place[text]
        used.sort()
        first = _starts(used)
        times = np.diff(first, append=len(used))
        stripe, at = np.divmod(used[first], n_texts)
        source = source[order][at]
        stripe_starts, use_starts = _starts(stripe), _starts(stripe, source)
        uses = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(source[use_starts])),
                                           pa.array(np.add.reduceat(times, use_starts))], ["source", "n"])
        lang, word = np.divmod(stripe[stripe_starts], n_words)
        yield pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.string()),
            pa.array(np.diff(stripe_starts, append=len(stripe))),
            pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(use_starts, stripe_starts), len(use_starts)), pa.int32()), uses)],
            names=["lang", "term", "documents", "uses"])


def merged_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term, uses)`` of each term in enough documents of its language."""
    folded = docs.select("lang", "source", "text").mapInArrow(
        _fold, "lang string, term string, documents long, uses array<struct<source: string, n: long>>")
    # Stripes are combined already, so they are dealt out before Spark aggregates; all later steps keep this order.
    kept = folded.repartition("lang", "term").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.flatten(F.collect_list("uses")).alias("uses")).where(F.col("documents") >= min_documents)
    return kept.select("lang", "term", F.explode("uses").alias("use")).groupBy("lang", "term", "use.source").agg(
        F.sum("use.n").alias("n")).groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"))


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(1000000000 * counts / totals), exact for totals up to 9e15."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each merged stripe adds: to pairs of sources, and for the terms that mark a source."""
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        for key in sorted(set(keys)):
            chosen = [i for i, k in enumerate(keys) if k == key]
            lang, own, other = key
            columns = dict(zip(batch.schema.names, (c.take(pa.array(chosen)) for c in batch.columns)))
            n_terms, lang_total = columns["n_terms"][0].as_py(), columns["lang_total"][0].as_py()
            sides = []
            uses = [{entry["source"]: entry["n"] for entry in entries} for entries in columns["uses"].to_pylist()]
            for side in ("own_sources", "other_sources"):
                members = columns[side][0].as_py()
                counts = np.array([[c.get(m["source"], 0) for m in members] for c in uses], np.int64)
                sides.append((members, counts, shares(counts + SMOOTHING, np.array([m["total"] for m in members]) + SMOOTHING * n_terms)))
            (left, counts, p), (right, _, q) = sides
            found = [(a["source"], "pair", b["source"], int(value)) for i, a in enumerate(left)
                     for b, value in zip(right, np.abs(p[:, i:i + 1] - q).sum(0)) if a["source"] != b["source"]]
            if own == other:
                usual = shares(np.array([sum(c.values()) for c in uses]) + SMOOTHING, lang_total + SMOOTHING * n_terms)
                names = columns["term"].to_pylist()
                above = p - usual[:, None]
                found += [(left[j]["source"], "term", names[i], int(above[i, j])) for i, j in zip(*np.nonzero((counts > 0) & (above > 0)))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), *map(pa.array, zip(*found))],
                                                 names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` lists for each source of a language all its other sources by
    the sum of the differences of their term shares, part ``term`` the terms
    that a source uses more than its language does, up to ``top_terms``.  Ranks
    count from 1 by falling value, ties by item.  Null texts, languages and
    sources are read as empty ones; repeated rows count each; a language without
    frequent terms has pairs of value 0; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = cut_lineage(merged_stripes(docs, min_documents))
    used = stripes.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("total"))
    languages = stripes.groupBy("lang").agg(F.count("*").alias("n_terms")).join(
        used.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = cut_lineage(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0, ["total"])
                          .withColumn("block", F.floor(number / BLOCK).cast("int"))
                          .groupBy("lang", "block").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")))
    pairs = sources.toDF("lang", "own", "own_sources").join(sources.toDF("lang", "other", "other_sources"), "lang")
    # The terms of a language are spread over several parts, as one language may hold most of them.
    part = F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int").alias("part")
    sides = pairs.join(languages, "lang").select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    added = stripes.select("*", part).join(sides, ["lang", "part"]).select(
        "lang", "own", "other", "term", "uses", "own_sources", "other_sources", "n_terms", "lang_total").mapInArrow(
        _diverge, "lang string, source string, part string, item string, value long")
    # Every pair starts at 0, so that languages without frequent terms have theirs too.
    start = pairs.select("lang", F.explode("own_sources.source").alias("source"), "other_sources").select(
        "lang", "source", F.lit("pair").alias("part"), F.explode("other_sources.source").alias("item"), F.lit(0).cast("long").alias("value")
    ).where("source != item")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    added = cut_lineage(added)
    summed = added.where("part = 'pair'").union(start).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", rank).union(
        added.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read_table(spark, root, "documents"))
