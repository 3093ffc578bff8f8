"""Counting, sharing and grouping operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.columns import percent


def funnel_counts(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """One row counting the rows that pass each named condition, in one pass."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in stages.items()])


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_by(df: DataFrame, key: str, count_name: str = "hits", pct_name: str = "pct") -> DataFrame:
    """Rows per key and their share of all rows, half-up to 2 places.

    The total is a one-row aggregate of the grouped counts, broadcast to the
    groups (its size is fixed at one row), so the input is scanned once.
    """
    counted = count_by(df, [key], count_name)
    total = counted.agg(F.sum(count_name).alias("_total"))
    return (counted.crossJoin(F.broadcast(total))
            .select(key, count_name, percent(F.col(count_name), F.col("_total")).alias(pct_name)))


def groups_with_min_size(df: DataFrame, key: str, n: int) -> DataFrame:
    return count_by(df, [key], "rows").where(F.col("rows") >= n)


def concat_sorted(col: Column | str, sep: str = ",") -> Column:
    """Distinct values of a group sorted as text and joined (empty string when none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(c)), sep), F.lit(""))


def min_max(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    g = df.groupBy(*by) if by else df
    return g.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def collect_by(df: DataFrame, key: str, cols: Sequence[str], name: str = "items") -> DataFrame:
    """A key's rows as a sorted list of structs; use only where a group is known to be small."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


def groups_matching(df: DataFrame, key: str, some: Column, none: Column) -> DataFrame:
    """Keys where some row passes ``some`` and no row passes ``none`` (partial aggregates only)."""
    return (df.groupBy(key).agg(F.bool_or(F.coalesce(some, F.lit(False))).alias("_some"),
                                F.bool_or(F.coalesce(none, F.lit(False))).alias("_none"))
            .where(F.col("_some") & ~F.col("_none")).select(key))


def first_by(df: DataFrame, key: str, col: str, order: Sequence[str], name: str | None = None) -> DataFrame:
    """A group's value of ``col`` on its first row by ``order`` (ties broken by the order columns)."""
    return df.groupBy(key).agg(F.min_by(col, F.struct(*order)).alias(name or col))


def concat_by(df: DataFrame, key: str, col: str, sep: str = ",") -> DataFrame:
    """A group's distinct values sorted and joined into one string."""
    return df.groupBy(key).agg(concat_sorted(col, sep).alias(col))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def pair_attributes(df: DataFrame, entity: Sequence[str], key_a: str, key_b: str,
                    key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Two key/value rows pivoted into one pair per entity; the smallest value wins on repeats."""
    k, v = F.col(key_col), F.col(value_col)
    return df.groupBy(*entity).agg(F.min(F.when(k == key_a, v)).alias(key_a), F.min(F.when(k == key_b, v)).alias(key_b))


def match_rate(expected: DataFrame, observed: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows expected, distinct keys matched, rows unmatched and the percentage not matched."""
    seen = observed.select(key).distinct().withColumn("_seen", F.lit(True))
    joined = expected.join(seen, key, "left")
    hit = F.coalesce(F.col("_seen"), F.lit(False))
    g = joined.groupBy(*by) if by else joined
    out = g.agg(F.count(F.lit(1)).alias("expected"), F.count_distinct(F.when(hit, F.col(key))).alias("matched"),
                F.count_if(~hit).alias("unmatched"))
    return out.withColumn("pct_lost", percent(F.col("expected") - F.col("matched"), F.col("expected")))


def top_k(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` largest rows by ``keys`` (a top-k report; Spark plans it as TakeOrderedAndProject)."""
    return df.orderBy(*[F.col(c).desc() for c in keys]).limit(k)


def union_logs(*dfs: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
