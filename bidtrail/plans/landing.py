"""Landing: every log family ingested into date-partitioned tables with a reject quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import family_of_file, log_date_of_file
from bidtrail.ingest import INGEST_JOBS
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.logs import FAMILY_TABLE
from bidtrail.sources.storage import shared_folder

QUARANTINE = "_quarantine"
#: Folder of the records of completely landed dates, one for each family.
COMPLETE = "_complete"
RECORD = "log_date date, lines bigint, files bigint, good_rows bigint, rejected_rows bigint"


def replace_dates(df: DataFrame, path: str, column: str, without_rows: Collection[dt.date]) -> None:
    """Overwrite the dates present in ``df``, and those ``without_rows`` that an earlier write left rows for.

    The table is partitioned by the date ``column``.  A dynamic partition
    overwrite leaves dates alone that it has no rows for, so these are
    overwritten with an empty partition of their own.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    if without_rows:
        stored = df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(column).isin(list(without_rows)))
        for row in stored.select(column).distinct().collect():
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={row[0]}")


def raw_versions(logs: LogFolder, families: Sequence[str]) -> dict[str, dict[dt.date | None, tuple[int, int]]]:
    """By family and log date, the number of raw lines and a checksum of the rotated files and their line counts.

    Rotated files don't change once they are written, so this tells what is new
    from the short ``source_file`` column alone.  The result has one entry for
    each family and date.
    """
    out = {family: {} for family in families}
    for table in sorted({FAMILY_TABLE[family] for family in families}):
        files = logs.log(table).groupBy("source_file").count().select(
            family_of_file("source_file").alias("family"), log_date_of_file("source_file").alias("log_date"), "source_file", "count")
        for r in files.where(F.col("family").isin(list(families))).groupBy("family", "log_date").agg(
                F.sum("count").alias("lines"), F.bit_xor(F.xxhash64("source_file", "count")).alias("files")).collect():
            out[r.family][r.log_date] = (r.lines, r.files)
    return out


def complete_dates(spark: SparkSession, target: str, family: str) -> dict[dt.date | None, Row] | None:
    """The dates of a family that are landed completely, with their counts; None if it was never landed."""
    try:
        return {r.log_date: r for r in spark.read.schema(RECORD).parquet(f"{target}/{COMPLETE}/{family}").collect()}
    except AnalysisException:
        return None


def _record(spark: SparkSession, target: str, family: str, rows: Collection[Row]) -> None:
    spark.createDataFrame(list(rows), RECORD).coalesce(1).write.mode("overwrite").parquet(f"{target}/{COMPLETE}/{family}")


def land_family(logs: LogFolder, family: str, target: str, dates: Collection[str | dt.date | None] | None = None,
                versions: dict[dt.date | None, tuple[int, int]] | None = None) -> None:
    """Ingest one family, replace the loaded dates of its table and quarantine, and record them as complete.

    The record is taken back before the first row is written and renewed after
    the last one, so that a load that stopped part way is never taken for a
    complete one.  The ingested rows are kept (memory, then disk) for the two
    writes and the count, so the family is parsed once; a lost executor only
    recomputes its own partitions from the scan.
    """
    spark = logs.spark
    versions = raw_versions(logs, [family])[family] if versions is None else versions
    rows = INGEST_JOBS[family](logs.log(FAMILY_TABLE[family])).withColumn("log_date", log_date_of_file("source_file"))
    recorded, kept = complete_dates(spark, target, family) or {}, {}
    if dates is not None:
        chosen = {dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates}
        known = F.col("log_date").isin([d for d in chosen if d])
        rows = rows.where(known | F.col("log_date").isNull() if None in chosen else known)
        kept = {date: row for date, row in recorded.items() if date not in chosen}
    else:
        chosen = set(versions) | set(recorded)
    if len(kept) < len(recorded):
        _record(spark, target, family, kept.values())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r.log_date: r for r in rows.groupBy("log_date").agg(
            F.count_if(F.col("reject_reason").isNull()).alias("good_rows"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows")).collect()}
        loaded = {date for date in chosen | set(counts) if date}
        replace_dates(rows.where(F.col("reject_reason").isNotNull())
                      .select("line", "source_file", "reject_reason", "log_date"),
                      f"{target}/{QUARANTINE}/{family}", "log_date", loaded - {d for d, r in counts.items() if r.rejected_rows})
        replace_dates(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"), f"{target}/{family}",
                      "log_date", loaded - {d for d, r in counts.items() if r.good_rows})
    finally:
        rows.unpersist()
    _record(spark, target, family, [*kept.values(), *(
        Row(log_date=d, lines=versions[d][0], files=versions[d][1], good_rows=r.good_rows, rejected_rows=r.rejected_rows)
        for d, r in counts.items() if d in versions)])


def landed_counts(spark: SparkSession, target: str, schemas: dict[str, object]) -> DataFrame:
    """Good and rejected rows per family and log date, read back from the landed tables.

    ``schemas`` maps each family to its landed schema (good rows plus ``log_date``).
    """
    out = None
    for family, schema in schemas.items():
        good = spark.read.schema(schema).parquet(f"{target}/{family}").groupBy("log_date").agg(
            F.count(F.lit(1)).alias("good_rows"))
        bad = (spark.read.schema("line string, source_file string, reject_reason string, log_date date")
               .parquet(f"{target}/{QUARANTINE}/{family}")
               .groupBy("log_date").agg(F.count(F.lit(1)).alias("rejected_rows")))
        both = good.join(bad, "log_date", "full").select(
            F.lit(family).alias("family"), "log_date",
            F.coalesce("good_rows", F.lit(0)).cast("bigint").alias("good_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"))
        out = both if out is None else out.unionByName(both)
    return out


def in_parallel(jobs: Sequence[Callable[[], None]], at_once: int) -> None:
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def landing_report(spark: SparkSession, target: str, families: Sequence[str]) -> DataFrame:
    """``(family, log_date, good_rows, rejected_rows)`` of all complete dates."""
    rows = [(family, r.log_date, r.good_rows, r.rejected_rows) for family in families
            for r in (complete_dates(spark, target, family) or {}).values()]
    return spark.createDataFrame(rows, "family string, log_date date, good_rows bigint, rejected_rows bigint")


def land_logs(logs: LogFolder, target: str, dates: Sequence[str] | None = None,
              families: Sequence[str] | None = None, parallel_families: int = 8) -> DataFrame:
    """Land every family under ``target``, whether or not it was landed before, and report rows per family and date.

    Each family's write replaces only the dates it loads, so running the job
    again, or again after it stopped part way, leaves the same tables: no row
    is lost or doubled.  Files become visible only when a write commits.
    Families are landed as concurrent Spark jobs (``parallel_families`` at a
    time) so small families do not leave the cluster idle.
    """
    chosen = list(families or INGEST_JOBS)
    versions = raw_versions(logs, chosen)
    in_parallel([partial(land_family, logs, f, target, dates, versions[f]) for f in chosen], parallel_families)
    return landing_report(logs.spark, target, chosen)


def update_landing(logs: LogFolder, target: str, families: Sequence[str] | None = None,
                   parallel_families: int = 8) -> DataFrame:
    """Land what is new or incomplete: the dates whose raw files changed, and dates whose load had stopped.

    Reports like :func:`land_logs`.  All other dates stay untouched.
    """
    chosen = list(families or INGEST_JOBS)
    versions = raw_versions(logs, chosen)
    jobs = []
    for family in chosen:
        landed = complete_dates(logs.spark, target, family)
        stale = None if landed is None else {d for d, _ in versions[family].items() ^ {
            (date, (r.lines, r.files)) for date, r in landed.items()}}
        if stale is None or stale:
            jobs.append(partial(land_family, logs, family, target, stale, versions[family]))
    in_parallel(jobs, parallel_families)
    return landing_report(logs.spark, target, chosen)


def landed_tables(logs: LogFolder, target: str, families: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The stored good rows of each family, with their ``log_date``, brought up to date with the raw logs first."""
    chosen = list(families or INGEST_JOBS)
    update_landing(logs, target, chosen)
    schemas = {family: logs.good(family).withColumn("log_date", F.lit(None).cast("date")).schema for family in chosen}
    return {family: logs.spark.read.schema(schema).parquet(f"{target}/{family}") for family, schema in schemas.items()}


class LandedFolder(LogFolder):
    """A folder of logs whose parsed rows come from its landed tables, so that no line is parsed again."""

    def __init__(self, spark: SparkSession, root: str, target: str, families: Sequence[str] | None = None):
        super().__init__(spark, root)
        self._ingested = {family: rows.drop("log_date").withColumn("reject_reason", F.lit(None).cast("string"))
                          for family, rows in landed_tables(LogFolder(spark, root), target, families).items()}


def run_land_logs(spark: SparkSession, root: str) -> DataFrame:
    """Bring the folder's landed tables in the cluster's shared folder up to date and report what they hold."""
    return update_landing(LogFolder(spark, root), shared_folder(spark, "landing", root))
