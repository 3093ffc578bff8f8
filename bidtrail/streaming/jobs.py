"""Streaming ingestion of notifications and the ten-minute notification wait.

The jobs read the raw-log folder as a file stream and work per micro-batch
with ``foreachBatch``.  Every batch writes its output to a folder named after
its batch id with ``overwrite``, so a batch that is replayed after a failure
(Spark replays the last uncommitted batch from the checkpoint) replaces its own
files: nothing is lost or doubled, and progress is the stream checkpoint.

Bids and notifications arrive in any order.  A bid's wait ends when the
event-time watermark (the latest log time seen minus an allowed lateness)
passes its log time plus the wait.  In each batch the bids whose wait ended
since the previous batch are decided against every notification landed so
far, with one equi join on impression id and a time-range condition.  Bids
still waiting when the input ends are decided by :func:`wait_decisions`
against all notifications, which gives the exact answer for a finished input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidtrail.functions.columns import percent
from bidtrail.ingest.common import good_rows
from bidtrail.ingest.optimiser import ingest_optimiser_notifications, ingest_optimiser_responses
from bidtrail.operators.filters import bids_for_adverts
from bidtrail.operators.joins import assign_campaigns
from bidtrail.sources.logs import family_lines
from bidtrail.sources.storage import shared_folder

RAW_SCHEMA = "line string, source_file string"
# A stream needs a folder or a pattern; this one matches a file or folder of that name only.
INPUT = "optimiser_log.parque[t]"
WAIT_MINUTES = 10
# How far behind the newest log time a line may arrive and still count (a day).
ALLOWED_LATENESS_MINUTES = 24 * 60
CAMPAIGN_ADVERTS = list(range(100000, 100010))

RESPONSES_SCHEMA = "impression_id string, log_time timestamp, advert_ids array<bigint>, batch_id bigint"
NOTES_SCHEMA = "impression_id string, log_time timestamp, batch_id bigint"
PROGRESS_SCHEMA = "watermark timestamp, previous timestamp, batch_id bigint"
DECISIONS_SCHEMA = ("impression_id string, log_time timestamp, advert_ids array<bigint>, notified boolean, "
                    "batch_id bigint")


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log rows ``(line, source_file)`` from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------- notification ingestion

def stream_ingest_notifications(spark: SparkSession, source: str, folder: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Append good notification rows to ``<folder>/table`` and rejects to ``<folder>/quarantine``."""
    stream = family_lines(file_stream(spark, source, max_files_per_trigger), "opt_notif")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_optimiser_notifications(batch).persist()
        try:
            good_rows(rows).write.mode("overwrite").parquet(f"{folder}/table/batch_id={batch_id}")
            (rows.where(F.col("reject_reason").isNotNull()).select("line", "source_file", "reject_reason")
             .write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}"))
        finally:
            rows.unpersist()

    return _start(stream, handle, f"{folder}/checkpoint", available_now)


def ingested_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Current content of the streamed notification table."""
    schema = ingest_optimiser_notifications(spark.createDataFrame([], RAW_SCHEMA)).drop("reject_reason").schema
    return spark.read.schema(schema.add("batch_id", "long")).parquet(f"{folder}/table").drop("batch_id")


def run_stream_ingest_notifications(spark: SparkSession, root: str) -> DataFrame:
    folder = shared_folder(spark, "stream_ingest_notifications", root)
    stream_ingest_notifications(spark, f"{root.rstrip('/')}/{INPUT}", folder).awaitTermination()
    return ingested_notifications(spark, folder)


# ------------------------------------------------------------- notification wait

def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _watermark_before(spark: SparkSession, folder: str, batch_id: int):
    if batch_id == 0:
        return None
    rows = (_read(spark, f"{folder}/progress", PROGRESS_SCHEMA)
            .where(F.col("batch_id") == batch_id - 1).select("watermark").collect())
    return rows[0][0] if rows else None


def _decide(responses: DataFrame, notes: DataFrame, wait_minutes: int) -> DataFrame:
    """Each response row with whether a notification of its impression came within the wait."""
    r, n = responses.alias("r"), notes.alias("n")
    cond = ((F.col("r.impression_id") == F.col("n.impression_id"))
            & (F.col("n.log_time") >= F.col("r.log_time"))
            & (F.col("n.log_time") <= F.col("r.log_time") + F.expr(f"INTERVAL {wait_minutes} MINUTES")))
    cols = ["impression_id", "log_time", "advert_ids"]
    notified = r.join(n, cond, "left_semi").select(*cols, F.lit(True).alias("notified"))
    missing = r.join(n, cond, "left_anti").select(*cols, F.lit(False).alias("notified"))
    return notified.unionByName(missing)


def notification_wait(spark: SparkSession, source: str, folder: str, wait_minutes: int = WAIT_MINUTES,
                      allowed_lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream that lands bids and notifications and decides each bid once its wait is over."""
    stream = file_stream(spark, source, max_files_per_trigger)
    wait = _dt.timedelta(minutes=wait_minutes)
    lateness = _dt.timedelta(minutes=allowed_lateness_minutes)
    # An input without lines makes no batch; its tables are then empty, not missing.
    for table, schema in (("responses", RESPONSES_SCHEMA), ("notifications", NOTES_SCHEMA), ("progress", PROGRESS_SCHEMA),
                          ("decisions", DECISIONS_SCHEMA)):
        spark.createDataFrame([], schema).drop("batch_id").write.mode("overwrite").parquet(f"{folder}/{table}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resp = good_rows(ingest_optimiser_responses(batch)).select("impression_id", "log_time", "advert_ids")
        notes = good_rows(ingest_optimiser_notifications(batch)).select("impression_id", "log_time")
        resp.write.mode("overwrite").parquet(f"{folder}/responses/batch_id={batch_id}")
        notes.write.mode("overwrite").parquet(f"{folder}/notifications/batch_id={batch_id}")
        landed_resp = _read(spark, f"{folder}/responses", RESPONSES_SCHEMA).where(F.col("batch_id") <= batch_id)
        landed_notes = _read(spark, f"{folder}/notifications", NOTES_SCHEMA).where(F.col("batch_id") <= batch_id)
        latest = (landed_resp.where(F.col("batch_id") == batch_id).select("log_time")
                  .unionByName(landed_notes.where(F.col("batch_id") == batch_id).select("log_time"))
                  .agg(F.max("log_time")).collect()[0][0])
        previous = _watermark_before(spark, folder, batch_id)
        current = previous
        if latest is not None:
            candidate = latest - lateness
            current = candidate if previous is None or candidate > previous else previous
        (spark.createDataFrame([(current, previous)], "watermark timestamp, previous timestamp")
         .write.mode("overwrite").parquet(f"{folder}/progress/batch_id={batch_id}"))
        if current is None:
            return
        bound = F.col("log_time") + F.expr(f"INTERVAL {wait_minutes} MINUTES")
        new_rows = (F.col("batch_id") == batch_id) & (bound < F.lit(current))
        if previous is None:
            ended = new_rows | ((F.col("batch_id") < batch_id) & (bound < F.lit(current)))
        else:
            ended = new_rows | ((F.col("batch_id") < batch_id) & (bound >= F.lit(previous)) & (bound < F.lit(current)))
        due = landed_resp.where(ended).drop("batch_id")
        earliest = due.agg(F.min("log_time")).collect()[0][0]
        if earliest is None:
            earliest = current
        relevant = landed_notes.drop("batch_id").where(
            (F.col("log_time") >= F.lit(earliest)) & (F.col("log_time") <= F.lit(current + wait)))
        _decide(due, relevant, wait_minutes).write.mode("overwrite").parquet(
            f"{folder}/decisions/batch_id={batch_id}")

    return _start(stream, handle, f"{folder}/checkpoint", available_now)


def wait_decisions(spark: SparkSession, folder: str, wait_minutes: int = WAIT_MINUTES,
                   include_waiting: bool = True) -> DataFrame:
    """Decided bids; for a finished input, bids still waiting or without a notification are decided now.

    The second look is at all notifications, so the result for a finished
    input does not depend on the order in which its lines arrived.
    """
    decided = _read(spark, f"{folder}/decisions", DECISIONS_SCHEMA).drop("batch_id")
    if not include_waiting:
        return decided
    progress = _read(spark, f"{folder}/progress", PROGRESS_SCHEMA)
    last = progress.orderBy(F.col("batch_id").desc()).select("watermark").limit(1).collect()
    watermark = last[0][0] if last else None
    resp = _read(spark, f"{folder}/responses", RESPONSES_SCHEMA).drop("batch_id")
    notes = _read(spark, f"{folder}/notifications", NOTES_SCHEMA).drop("batch_id")
    bound = F.col("log_time") + F.expr(f"INTERVAL {wait_minutes} MINUTES")
    waiting = resp if watermark is None else resp.where(bound >= F.lit(watermark))
    # A notification may have arrived after its bid was given up.
    missing = decided.where(~F.col("notified")).drop("notified")
    return decided.where("notified").unionByName(_decide(missing.unionByName(waiting), notes, wait_minutes))


def streamed_campaign_reconciliation(decisions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: bids, distinct notified impressions, unnotified bids and their share."""
    assigned = assign_campaigns(decisions.select("impression_id", "notified", "advert_ids"), campaigns,
                                ["impression_id", "notified"])
    per_campaign = assigned.groupBy("campaign_id").agg(
        F.sum("rows").alias("resp"),
        F.count_distinct(F.when(F.col("notified"), F.col("impression_id"))).alias("notif"),
        F.sum(F.when(~F.col("notified"), F.col("rows")).otherwise(0)).alias("delta"))
    report = campaigns.select("campaign_id").join(per_campaign, "campaign_id", "left")
    resp, notif = F.coalesce("resp", F.lit(0)), F.coalesce("notif", F.lit(0))
    return report.select("campaign_id", resp.cast("bigint").alias("resp"), notif.cast("bigint").alias("notif"),
                         F.coalesce("delta", F.lit(0)).cast("bigint").alias("delta"),
                         percent(resp - notif, resp).alias("perc"))


def streamed_unnotified_bids(decisions: DataFrame, adverts=CAMPAIGN_ADVERTS) -> DataFrame:
    """Bids for the adverts whose wait passed without a notification, one row per bid row."""
    return (decisions.where(~F.col("notified") & F.coalesce(bids_for_adverts("advert_ids", adverts), F.lit(False)))
            .select("impression_id", "log_time"))


def _run_wait(spark: SparkSession, root: str, job: str) -> str:
    folder = shared_folder(spark, job, root)
    notification_wait(spark, f"{root.rstrip('/')}/{INPUT}", folder).awaitTermination()
    return folder


def run_stream_campaign_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_wait(spark, root, "notification_wait")
    campaigns = spark.read.parquet(f"{root.rstrip('/')}/campaigns.parquet")
    return streamed_campaign_reconciliation(wait_decisions(spark, folder), campaigns)


def run_stream_unnotified_bids(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_wait(spark, root, "notification_wait")
    return streamed_unnotified_bids(wait_decisions(spark, folder))


# Expected-result SQL for the tests (DuckDB, tables as views under their names): the final
# results of the streams over a finished input are those of the event-time rules below.
_RESPONSES_SQL = """
  SELECT try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         json_extract_string(j, '$.impression_id') AS impression_id,
         CAST(json_extract(j, '$.response.bids[*].aid') AS BIGINT[]) AS advert_ids
  FROM (SELECT line, regexp_extract(line, '^[^|]*\\|(.*)$', 1) AS j FROM optimiser_log
        WHERE starts_with(source_file, 'opt_responses-') AND contains(line, '|'))
  WHERE json_valid(j) AND starts_with(j, '{') AND json_type(j, '$.impression_id') IN ('BIGINT', 'UBIGINT')
    AND try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

_NOTIFICATIONS_SQL = """
  SELECT try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         split_part(line, '|', 2) AS impression_id, json_extract_string(j, '$.iid') AS iid,
         json_extract_string(j, '$.uid') AS uid, TRY_CAST(json_extract_string(j, '$.aid') AS BIGINT) AS advert_id,
         TRY_CAST(json_extract_string(j, '$.p') AS DECIMAL(18,7)) AS price,
         json_extract_string(j, '$.time') AS notice_time, json_extract_string(j, '$.type') AS type,
         CASE json_extract_string(j, '$.type') WHEN 'win' THEN true WHEN 'loss' THEN false END AS win,
         json_extract_string(j, '$.r') AS reason, line, source_file
  FROM (SELECT line, source_file, regexp_extract(line, '^[^|]*\\|[^|]*\\|(.*)$', 1) AS j FROM optimiser_log
        WHERE starts_with(source_file, 'opt_notif-') AND regexp_matches(line, '^[^|]*\\|[^|]*\\|'))
  WHERE json_valid(j) AND starts_with(j, '{') AND split_part(line, '|', 2) <> ''
    AND try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

STREAM_INGEST_NOTIFICATIONS_SQL = f"SELECT * FROM ({_NOTIFICATIONS_SQL})"

_NOTIFIED_SQL = f"""
  SELECT r.*, EXISTS (SELECT 1 FROM ({_NOTIFICATIONS_SQL}) n
                      WHERE n.impression_id = r.impression_id AND n.log_time >= r.log_time
                        AND n.log_time <= r.log_time + INTERVAL 10 MINUTE) AS notified
  FROM ({_RESPONSES_SQL}) r
"""

STREAM_UNNOTIFIED_BIDS_SQL = f"""
SELECT impression_id, log_time FROM ({_NOTIFIED_SQL})
WHERE NOT notified AND list_has_any(advert_ids, range(100000, 100010)::BIGINT[])
"""

STREAM_CAMPAIGN_RECONCILIATION_SQL = f"""
WITH d AS ({_NOTIFIED_SQL}),
m AS (SELECT c.campaign_id, d.impression_id, d.notified FROM campaigns c
      JOIN d ON list_has_any(d.advert_ids, c.advert_ids)),
agg AS (SELECT campaign_id, COUNT(*) AS resp, COUNT(DISTINCT CASE WHEN notified THEN impression_id END) AS notif,
               COUNT(*) FILTER (WHERE NOT notified) AS delta FROM m GROUP BY campaign_id)
SELECT c.campaign_id, CAST(coalesce(resp, 0) AS BIGINT) AS resp, CAST(coalesce(notif, 0) AS BIGINT) AS notif,
       CAST(coalesce(delta, 0) AS BIGINT) AS delta,
       CASE WHEN coalesce(resp, 0) = 0 THEN 0.0 ELSE ((20000 * (resp - notif) + resp) // (2 * resp)) / 100.0 END AS perc
FROM campaigns c LEFT JOIN agg USING (campaign_id)
"""
