"""Yield of ad slots by day, kept current from the landed tables.

An impression's lines can arrive in the logs of later days.  So the report
remembers which landed dates it was built from and which impression days each
of them touched; when further dates land, only the days they touch are worked
out again, from only those landed dates that hold rows of these days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import first_piece, impression_key, percent, piece_value
from bidtrail.operators.bids import normalise_bids
from bidtrail.plans.auctions import NORMALISED_BIDS_SQL
from bidtrail.plans.ingestion import (INGEST_ACCESS_LOG_SQL, INGEST_DELIVERIES_SQL, INGEST_EXCHANGE_REQUESTS_SQL,
                                      INGEST_NATIVE_REQUESTS_SQL, INGEST_OPENRTB_REQUESTS_SQL)
from bidtrail.plans.landing import COMPLETE, complete_dates, landed_tables, replace_dates
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.storage import shared_folder

TOTAL = "decimal(28,7)"
REPORT = f"slot_id string, offered bigint, bid_on bigint, delivered bigint, clicked bigint, fill double, cost {TOTAL}, day date"
#: Landed families of the report, each with the impression that a row belongs to.
IMPRESSION = {
    "openrtb_requests": F.col, "native_requests": F.col, "exchange_requests": lambda _: impression_key("request_id"),
    "openrtb_responses": F.col, "native_responses": F.col, "exchange_responses": F.col, "show": F.col,
    "ih_access": lambda _: piece_value(first_piece("query", "iid")),
}
SOURCES = "family string, log_date date, lines bigint, files bigint, days array<date>"


def impression_of(family: str) -> Column:
    return IMPRESSION[family]("impression_id").alias("impression_id")


def impression_day(impression_id: Column | str) -> Column:
    """UTC date of the epoch milliseconds in characters 6 to 18 of an 18-digit impression id; null for other ids."""
    id_ = F.col(impression_id) if isinstance(impression_id, str) else impression_id
    millis = F.when(id_.rlike("^[0-9]{18}$"), F.substring(id_, 6, 13)).cast("bigint")
    return F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int"))


def offered_slots(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """``(impression_id, slot_id)`` for every good request, one table for each request format; the slot may be null."""
    offers = [("openrtb_requests", F.get("impressions", F.lit(0))["tagid"]),
              ("native_requests", piece_value(first_piece("params", "sid"))), ("exchange_requests", F.col("ext_placement_code"))]
    return [tables[family].select(impression_of(family), F.when(slot != "", slot).alias("slot_id")) for family, slot in offers]


def slot_yield(tables: dict[str, DataFrame], days: Collection[dt.date] | None = None) -> DataFrame:
    """Per impression day and slot: impressions offered, bid on, delivered and clicked, fill rate and cost.

    ``tables`` holds good rows by family.  An impression's slot is the one that
    its requests name, the lowest as text if they differ; without one it is left
    out.  Repeated lines change nothing.  Every stage gives short rows that are
    merged by impression before and after a single shuffle, so a crawler's
    impression with very many hits is no hot spot.
    """
    marked = {family: rows.withColumn("reject_reason", F.lit(None).cast("string")) for family, rows in tables.items()}
    stages = offered_slots(tables)
    bids = normalise_bids(marked["native_responses"], marked["openrtb_responses"], marked["exchange_responses"])
    stages.append(bids.where("status = 'bid' AND price > 0").select(impression_key("auction_id").alias("impression_id"), F.lit(1).alias("bid")))
    stages.append(tables["show"].select(impression_of("show"), F.sha2("line", 256).alias("line"), "cost").distinct().select(
        "impression_id", F.lit(1).alias("delivery"), "cost"))
    stages.append(tables["ih_access"].where("path = '/clk'").select(impression_of("ih_access"), F.lit(1).alias("click")))
    events = stages[0]
    for stage in stages[1:]:
        events = events.unionByName(stage, allowMissingColumns=True)
    day = impression_day("impression_id")
    events = events.where(day.isNotNull() if days is None else day.isin(list(days)))
    impressions = events.groupBy("impression_id").agg(
        F.min("slot_id").alias("slot_id"), *(F.max(c).alias(c) for c in ("bid", "delivery", "click")), F.sum("cost").alias("cost"))
    return impressions.where("slot_id IS NOT NULL").groupBy(day.alias("day"), "slot_id").agg(
        F.count("*").alias("offered"), F.count("bid").alias("bid_on"), F.count("delivery").alias("delivered"),
        F.count("click").alias("clicked"), F.coalesce(F.sum("cost"), F.lit(0)).cast(TOTAL).alias("cost")).select(
        "day", "slot_id", "offered", "bid_on", "delivered", "clicked", percent("delivered", "offered").alias("fill"), "cost")


def _known_sources(spark: SparkSession, path: str) -> dict[tuple[str, dt.date | None], Row]:
    try:
        return {(r.family, r.log_date): r for r in spark.read.schema(SOURCES).parquet(path).collect()}
    except AnalysisException:
        return {}


def update_slot_yield(logs: LogFolder, landing: str, target: str) -> DataFrame:
    """Bring the report stored under ``target`` up to date with the raw logs and return all of it.

    The list of sources is written after the report, so an update that stopped
    part way is done again.  It has one entry for each family and log date.
    """
    spark = logs.spark
    tables = landed_tables(logs, landing, list(IMPRESSION))
    known, sources, touched = _known_sources(spark, f"{target}/{COMPLETE}"), {}, set()
    for family, rows in tables.items():
        landed = complete_dates(spark, landing, family) or {}
        changed = [d for d, r in landed.items() if (old := known.get((family, d))) is None or (old.lines, old.files) != (r.lines, r.files)]
        held = {r.log_date: r.days for r in _of_dates(rows, changed).groupBy("log_date").agg(
            F.collect_set(impression_day(impression_of(family))).alias("days")).collect()} if changed else {}
        for date, r in landed.items():
            days = held.get(date, []) if date in changed else known[family, date].days
            sources[family, date] = Row(family=family, log_date=date, lines=r.lines, files=r.files, days=days)
            if date in changed:
                touched.update(days)
    for key, old in known.items():
        if key not in sources or (old.lines, old.files) != (sources[key].lines, sources[key].files):
            touched.update(old.days)
    if touched or not known:
        needed = {family: _of_dates(rows, [d for (f, d), r in sources.items() if f == family and touched & set(r.days)])
                  for family, rows in tables.items()}
        renewed = slot_yield(needed, touched).persist()
        with_rows = {r.day for r in renewed.select("day").distinct().collect()}
        replace_dates(renewed, f"{target}/report", "day", touched - with_rows)
        renewed.unpersist()
        spark.createDataFrame(list(sources.values()), SOURCES).coalesce(1).write.mode("overwrite").parquet(f"{target}/{COMPLETE}")
    return spark.read.schema(REPORT).parquet(f"{target}/report").select(
        "day", "slot_id", "offered", "bid_on", "delivered", "clicked", "fill", "cost")


def _of_dates(rows: DataFrame, dates: Collection[dt.date | None]) -> DataFrame:
    """Rows of the given log dates; others are not even listed by the scan."""
    known = F.col("log_date").isin([d for d in dates if d])
    return rows.where(known | F.col("log_date").isNull() if None in dates else known)


def run_daily_slot_yield(spark: SparkSession, root: str) -> DataFrame:
    """The folder's slot yield, updated in the cluster's shared folder."""
    return update_slot_yield(LogFolder(spark, root), shared_folder(spark, "landing", root), shared_folder(spark, "slot_yield", root))


def first_value_sql(query: str, name: str) -> str:
    """DuckDB: the value of the first piece of a query string named exactly ``name``."""
    piece = f"list_filter(string_split({query}, '&'), lambda x: split_part(x, '=', 1) = '{name}')[1]"
    return f"CASE WHEN contains({piece}, '=') THEN substr({piece}, instr({piece}, '=') + 1) END"


# Expected-result SQL for the tests (DuckDB, raw tables as views under their names).
OFFERED_SLOTS_SQL = f"""
SELECT id, MIN(slot) AS slot_id FROM (
  SELECT impression_id AS id, impressions[1].tagid AS slot FROM ({INGEST_OPENRTB_REQUESTS_SQL})
  UNION ALL SELECT impression_id, {first_value_sql('params', 'sid')} FROM ({INGEST_NATIVE_REQUESTS_SQL})
  UNION ALL SELECT left(request_id, 18), ext_placement_code FROM ({INGEST_EXCHANGE_REQUESTS_SQL}))
WHERE slot <> '' AND regexp_full_match(id, '[0-9]{{18}}') GROUP BY id
"""

DAILY_SLOT_YIELD_SQL = f"""
WITH offered AS ({OFFERED_SLOTS_SQL}),
bids AS (SELECT DISTINCT left(auction_id, 18) AS id FROM ({NORMALISED_BIDS_SQL}) WHERE status = 'bid' AND price > 0),
deliveries AS (SELECT impression_id AS id, SUM(cost) AS cost FROM (
  SELECT DISTINCT line, impression_id, cost FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL) GROUP BY ALL),
clicks AS (SELECT DISTINCT {first_value_sql('query', 'iid')} AS id FROM ({INGEST_ACCESS_LOG_SQL}) WHERE path = '/clk')
SELECT CAST(epoch_ms(CAST(substr(id, 6, 13) AS BIGINT)) AS DATE) AS day, slot_id, COUNT(*) AS offered, COUNT(b.id) AS bid_on,
       COUNT(d.id) AS delivered, COUNT(c.id) AS clicked, ((20000 * COUNT(d.id) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS fill,
       coalesce(SUM(d.cost), 0) AS cost
FROM offered o LEFT JOIN bids b USING (id) LEFT JOIN deliveries d USING (id) LEFT JOIN clicks c USING (id)
GROUP BY ALL
"""
