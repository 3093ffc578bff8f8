"""Raw log sources.

A log is a bag of lines, each tagged with the rotated file it came from.  The
rotated files are named ``<family>-<handler><instance>--<yyyy-mm-dd>--<rotation>.log.gz``
and the family decides the line format.  Everything here is a lazy scan; file
selection happens through path globs and filters on the file name so that
Spark only opens the files a job needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import family_of_file, log_date_of_file

LOG_TABLES = ("optimiser_log", "openrtb_log", "native_log", "exchange_log", "hit_log", "tracking_log")

# Log family -> table that carries it.
FAMILY_TABLE = {
    "opt_responses": "optimiser_log",
    "opt_notif": "optimiser_log",
    "opt_notif_error": "optimiser_log",
    "openrtb_requests": "openrtb_log",
    "openrtb_responses": "openrtb_log",
    "openrtb_notifications": "openrtb_log",
    "ssp_responses": "openrtb_log",
    "native_requests": "native_log",
    "native_responses": "native_log",
    "native_notifications": "native_log",
    "exchange_requests": "exchange_log",
    "exchange_responses": "exchange_log",
    "ih_access": "hit_log",
    "show": "tracking_log",
    "rh_pixel": "tracking_log",
    "first_hits": "tracking_log",
    "counters": "tracking_log",
    "profile": "tracking_log",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed raw-log table with columns ``line`` and ``source_file``."""
    return read_table(spark, root, table).select("line", "source_file")


def family_lines(logs: DataFrame, family: str) -> DataFrame:
    """Rows of one log family, chosen by the file-name prefix ``<family>-``.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    return logs.where(F.col("source_file").startswith(family + "-"))


def read_family(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Lines of one family from the table that carries it."""
    return family_lines(read_log_table(spark, root, FAMILY_TABLE[family]), family)


def scan_logs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read plain or gzip text logs; one row per line with the file's base name.

    ``spark.read.text`` decompresses ``.gz`` by extension and splits plain files;
    the file name comes from the hidden ``_metadata`` column.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths))
    return df.select(F.col("value").alias("line"),
                     F.col("_metadata.file_name").alias("source_file"))


def archive_glob(root: str, family: str = "*", dates: Iterable[str] | None = None,
                 handlers: Iterable[str] | None = None, instances: Iterable[int] | None = None,
                 parts: Iterable[str] | None = None) -> list[str]:
    """Globs that select rotated files by name parts; ``None`` means any."""
    root = root.rstrip("/")
    handler_part = "*" if handlers is None else "{" + ",".join(handlers) + "}"
    instance_part = "[0-9][0-9]" if instances is None else "{" + ",".join(f"{i:02d}" for i in instances) + "}"
    date_part = "*" if dates is None else "{" + ",".join(dates) + "}"
    part_part = "*" if parts is None else "{" + ",".join(parts) + "}"
    return [f"{root}/{family}-{handler_part}{instance_part}--{date_part}--{part_part}.log*"]


def scan_archive(spark: SparkSession, root: str, family: str = "*", dates: Iterable[str] | None = None,
                 handlers: Iterable[str] | None = None, instances: Iterable[int] | None = None,
                 parts: Iterable[str] | None = None) -> DataFrame:
    """Rotated logs selected by family, date, handler, instance and rotation.

    Adds the parsed name parts and each file's size in bytes.  Files are read
    where they lie; only matching names are listed and opened.
    """
    paths = archive_glob(root, family, dates, handlers, instances, parts)
    df = spark.read.text(paths)
    lines = df.select(F.col("value").alias("line"),
                      F.col("_metadata.file_name").alias("source_file"),
                      F.col("_metadata.file_size").alias("file_size"))
    return with_file_parts(lines)


def with_file_parts(df: DataFrame, col: str = "source_file") -> DataFrame:
    """Add ``family, handler, instance, log_date, rotation`` parsed from a rotated file name."""
    name = F.col(col)
    pattern = r"^(.*)-([A-Za-z]+)([0-9]{2})--([0-9]{4}-[0-9]{2}-[0-9]{2})--(.*?)(\.log\.gz|\.log)?$"
    return df.select(
        "*",
        family_of_file(name).alias("family"),
        F.regexp_extract(name, pattern, 2).alias("handler"),
        F.regexp_extract(name, pattern, 3).try_cast("int").alias("instance"),
        log_date_of_file(name).alias("log_date"),
        F.regexp_extract(name, pattern, 5).alias("rotation"),
    )


def scan_json(spark: SparkSession, paths: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with an inferred schema (one pass over the input to infer)."""
    return spark.read.option("samplingRatio", sampling_ratio).json(paths)


def all_log_lines(spark: SparkSession, root: str, tables: Sequence[str] = LOG_TABLES) -> DataFrame:
    """Every raw-log row with the name of its table."""
    out: DataFrame | None = None
    for t in tables:
        df = read_log_table(spark, root, t).select(F.lit(t).alias("table_name"), "line", "source_file")
        out = df if out is None else out.unionByName(df)
    return out
