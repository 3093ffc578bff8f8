"""Output writers.  All write in parallel from the executors; none collects rows.

Each writer replaces the target folder (``mode='overwrite'``), so rerunning a
job after a failure gives the same output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_line(text: Column) -> Column:
    """The text with its line breaks written as ``\\n`` and ``\\r``, so that a record stays one line."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r"))


def write_lines(df: DataFrame, path: str, col: str | None = None, mode: str = "overwrite") -> None:
    """One text line per row: the given column, or the row's columns joined by tabs."""
    text = F.col(col) if col else F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns])
    df.select(one_line(text).alias("value")).write.mode(mode).text(path)


def write_report(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Delimited report with a header.

    Values holding the separator, quotes or line breaks are quoted (quotes
    doubled); missing values are left empty.  Array columns are written as
    comma-joined text.
    """
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), ",").alias(field.name))
        else:
            cols.append(F.col(field.name))
    (df.select(*cols).write.mode(mode)
     .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))


def write_by_key(df: DataFrame, path: str, key: str | Sequence[str], col: str | None = None,
                 mode: str = "overwrite") -> None:
    """One folder per key value (``key=value/``) with that key's rows as text lines.

    Rows are clustered by key so that each task writes few files; adaptive
    execution splits the rows of a very frequent key over several tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [c for c in df.columns if c not in keys]
    text = F.col(col) if col else F.concat_ws("\t", *[F.col(c).cast("string") for c in value_cols])
    out = df.select(*keys, one_line(text).alias("value")).hint("rebalance", *map(F.col, keys))
    out.write.mode(mode).partitionBy(*keys).text(path)


def write_grouped(df: DataFrame, path: str, key: str, items: Sequence[str], sep: str = "\t",
                  mode: str = "overwrite") -> None:
    """Each key's rows written together, sorted by key and items, as ``key<TAB>items`` lines.

    Rows are range-partitioned on ``(key, items)`` and sorted, not collected
    into one list per key: the output is globally ordered, and a key holding a
    large share of all rows is split over several tasks and files.
    """
    text = F.concat_ws(sep, F.col(key).cast("string"), *[F.col(c).cast("string") for c in items])
    (df.select(F.col(key), *[F.col(c) for c in items], one_line(text).alias("value"))
     .repartitionByRange(key, *items).sortWithinPartitions(key, *items)
     .select("value").write.mode(mode).text(path))
