"""Shared steps of the ingestion jobs: family selection, JSON checks and reject marking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidtrail.sources.logs import family_lines

def text_fields(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def json_schema(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


def with_json_objects(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add the array ``name`` of the comma-separated JSON objects in ``text``, parsed exactly once per row.

    In brackets they are one JSON array, so text after an object, a cut-off end
    and objects joined without a comma break the syntax and give null, while a
    field of an unexpected type becomes null without costing the line.

    The parse is produced by a one-element ``explode`` (a Generate node).
    Catalyst pushes filters through projections by inlining their
    expressions, which would parse the line again for every filter on a
    parsed field; it cannot push them below a generator.  Nothing but the parse
    may stand in the generator, as each use of it there would be a parse too.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_json(df: DataFrame, text: Column, schema: T.StructType, name: str = "j") -> DataFrame:
    """Add the parsed JSON struct ``name``; null unless ``text`` is a single object."""
    return with_json_objects(df, text, schema, name).withColumn(name, F.when(F.size(name) == 1, F.get(name, F.lit(0))))


def json_invalid(parsed: Column, text: Column) -> Column:
    """True unless ``text``, parsed by :func:`with_json`, is one complete JSON object."""
    return parsed.isNull() | ~F.rtrim(text).endswith("}") | ~F.ltrim(text).startswith("{")


def select_family(lines: DataFrame, family: str) -> DataFrame:
    return family_lines(lines, family).select("line", "source_file")


def finish(df: DataFrame, columns: Sequence[tuple[str, Column]],
           rejects: Sequence[tuple[Column, str]] = (), strict: bool = False,
           reason: Column | None = None) -> DataFrame:
    """Mark rejects and null the typed columns of rejected rows.

    ``rejects`` is an ordered list of ``(condition, reason)``; the first true
    condition names the reason.  A job that works the reason out itself passes
    it as ``reason`` instead.  Typed values are computed in a projection of
    their own so that the parse is not repeated per column.
    """
    if reason is None:
        reason = F.coalesce(*[F.when(cond, F.lit(msg)) for cond, msg in rejects]) if rejects \
            else F.lit(None).cast("string")
    staged = df.select(*[c.alias(n) for n, c in columns], "line", "source_file",
                       reason.alias("reject_reason"))
    good = F.col("reject_reason").isNull()
    out = staged.select(*[F.when(good, F.col(n)).alias(n) for n, _ in columns],
                        "line", "source_file", "reject_reason")
    if strict:
        check = F.when(~good, F.raise_error(F.concat(F.lit("rejected line in "), F.col("source_file"),
                                                     F.lit(": "), F.col("reject_reason"))))
        out = out.where(check.isNull())
    return out


def good_rows(df: DataFrame) -> DataFrame:
    """Rows that parsed, without ``reject_reason``."""
    return df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def part(parts: Column, i: int) -> Column:
    """Element ``i`` of a split, null when missing (ANSI-safe)."""
    return F.get(parts, i)
