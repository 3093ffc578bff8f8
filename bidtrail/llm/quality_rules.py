"""Quality rules from the likelihood of hashed n-grams.

Words and word pairs are hashed to ``BUCKETS`` buckets.  Two multinomials over
the buckets are estimated: one from documents trusted to be good, one from the
raw corpus.  A document's log-likelihood ratio between them, divided by its
number of n-grams, tells whether it reads more like the trusted texts than like
the corpus at large; documents under ``MIN_RATIO`` are dropped, and so are those
that fail two plain rules on length and repetition.

Everything is made of built-in SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import number_array, read_table

BUCKETS = 1 << 14
#: The trusted multinomial comes from at most this many labelled documents, the raw one from all documents.
TRUSTED_DOCUMENTS = 20_000
#: Least log-likelihood ratio per n-gram, in nats.
MIN_RATIO = -0.04
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Texts with more different repeated windows than this look them up in sorted order.
_FEW = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _spaced(text: Column) -> Column:
    """The text split at every white-space character; gaps between neighbouring ones are empty."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")


def _words(text: Column) -> Column:
    return F.filter(_spaced(text), lambda w: w != "")


def _followed(hashes: Column, words: Column, skip: int) -> Column:
    """Hashes of runs one word longer: each of ``hashes`` with the word ``skip`` places on, while there is one."""
    more = F.slice(words, skip + 1, F.greatest(F.size(words) - skip, F.lit(0)))
    return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(words) - skip, F.lit(0))), more, lambda a, b: F.xxhash64(a, b))


def _repeated_window_words(windows: Column) -> Column:
    """Words inside three-word windows that occur at least twice, from the hashes of all windows."""
    # Equal windows stand next to each other once sorted.
    twice = lambda values: _let(F.sort_array(values), lambda s: F.array_distinct(F.filter(
        s, lambda x, i: (i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0))) == x))))
    looked_up = lambda w, again: F.filter(F.transform(w, lambda x, i: F.when(F.array_contains(again, x), i)),
                                          lambda i: i.isNotNull())
    in_order = lambda w: _let(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
                              lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: (
                                  (i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0))).hash == x.hash)
                                  | (i < F.size(s) - 1) & (F.get(s, F.least(i + 1, F.size(s) - 1)).hash == x.hash))),
                                  lambda x: x.at)))
    covered = lambda starts: F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, at: F.struct((seen.n + at + 3 - F.greatest(at, seen.upto)).alias("n"), (at + 3).alias("upto")),
        lambda seen: seen.n)
    return _let(windows, lambda w: _let(twice(w), lambda again: F.when(F.size(again) == 0, 0).otherwise(covered(
        F.when(F.size(again) <= _FEW, looked_up(w, again)).otherwise(in_order(w)))))).cast("long")


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """``docs (__words, ...)`` with the hashes of all words (``__one``) and of all pairs of neighbours (``__two``)."""
    hashed = docs.withColumn("__one", F.transform("__words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("__two", _let(F.col("__one"), lambda h: _followed(h, h, 1)))


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Per bucket the log of its share in the trusted documents over that in all of ``docs``.

    ``trusted_ids (doc_id)`` may be of any size; the first ``TRUSTED_DOCUMENTS``
    in the order of a hash are taken.  One count is added to every bucket, split
    like the corpus, so buckets without trusted counts stay finite.
    """
    trusted = trusted_ids.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("__doc")).distinct().orderBy(
        F.xxhash64("__doc"), "__doc").limit(TRUSTED_DOCUMENTS)
    # At most TRUSTED_DOCUMENTS ids are broadcast.
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), F.col("doc_id") == F.col("__doc"), "left").select(
        F.col("__doc").isNotNull().alias("trusted"), _words(F.col("text")).alias("__words"))
    ngrams = _with_ngrams(marked).select("trusted", F.explode(F.concat("__one", "__two")).alias("ngram"))
    counts = ngrams.groupBy(_bucket(F.col("ngram"))).agg(F.count("*"), F.count_if("trusted")).collect()
    raw, good = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, n_trusted in counts:
        raw[bucket] += n
        good[bucket] = n_trusted
    good += BUCKETS * raw / raw.sum()
    return np.log((good / good.sum()) / (raw / raw.sum())).round(5).tolist()


def judge(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Counts, ``base_failed``, ``llr`` and ``kept`` for every document of ``docs (doc_id, text)``.

    The verdict depends on the text alone: every document with ``llr`` of at
    least ``MIN_RATIO`` is kept unless a base rule fails.  Null and empty texts
    have no words, ratio 0, and fail the base rules.  Columns of ``docs`` named
    like the new ones are replaced, the others pass through.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "llr", "base_failed", "kept"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    table = number_array(ratios, "double")
    total = lambda hashes: F.aggregate(F.transform(hashes, lambda x: F.get(table, _bucket(x))), F.lit(0.0), lambda a, x: a + x)
    split = docs.drop(*new).withColumn("__parts", _spaced(F.col("text")))
    words = split.withColumns({"__words": F.filter("__parts", lambda w: w != ""), "__gaps": F.size("__parts") - 1})
    counted = _with_ngrams(words).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": (F.length(text) - F.col("__gaps")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _let(F.col("__two"), lambda two: _let(F.col("__one"), lambda one: _repeated_window_words(
            F.when(F.size(one) > 2, _followed(two, one, 2)).otherwise(F.array().cast("array<long>"))))),
        "llr": (total(F.col("__one")) + total(F.col("__two"))) / F.greatest(F.size("__one") + F.size("__two"), F.lit(1))})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.drop("__parts", "__gaps", "__words", "__one", "__two").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("llr") >= MIN_RATIO))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document; documents labelled as good are the trusted ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, read_table(spark, root, "labels").where("quality = 1"))
    return judge(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")
