"""Reconciling optimiser bids with their win/loss notifications, and id cross-checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import percent
from bidtrail.ingest.common import good_rows
from bidtrail.operators.filters import bids_for_adverts, time_window
from bidtrail.operators.joins import anti_join_ids, assign_campaigns, listed_ids, semi_join_mentions
from bidtrail.sinks import write_lines, write_report
from bidtrail.sources.folder import LogFolder

# Default report period and the campaign's adverts used by the runnable jobs.
PERIOD_START = "2026-03-03 00:00:00"
PERIOD_END = "2026-03-08 00:00:00"
CAMPAIGN_ADVERTS = list(range(100000, 100010))


def campaign_reconciliation(responses: DataFrame, notifications: DataFrame, campaigns: DataFrame,
                            start, end) -> DataFrame:
    """Per campaign: bids in the open period, notified impressions and unnotified bids.

    ``resp`` and ``delta`` count response rows (a repeated line counts twice),
    ``notif`` counts distinct notified impression ids, ``perc`` is
    ``100*(resp-notif)/resp`` half-up to 2 places and ``iids`` lists the
    distinct unnotified ids.  Every campaign gets a row, idle ones with zeros.

    Plan: one scan per log and one shuffle of each by impression id; campaigns
    are assigned and ids made distinct where the rows then lie, and one small
    aggregation per campaign ends it.
    """
    resp = (good_rows(responses).where(time_window("log_time", start, end))
            .select("impression_id", "advert_ids"))
    notified = (good_rows(notifications).where(time_window("log_time", start, end))
                .select("impression_id").distinct().withColumn("_notified", F.lit(True)))
    matched = resp.join(notified, on="impression_id", how="left").withColumn("_notified", F.coalesce("_notified", F.lit(False)))
    assigned = assign_campaigns(matched, campaigns, ["impression_id", "_notified"])
    idle = campaigns.select("campaign_id", F.lit(0).cast("long").alias("rows"))
    missing = ~F.col("_notified")
    report = assigned.unionByName(idle, allowMissingColumns=True).groupBy("campaign_id").agg(
        F.sum("rows").alias("resp"),
        F.count_if(F.col("_notified")).alias("notif"),
        F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("delta"),
        F.array_join(F.array_sort(F.collect_list(F.when(missing, F.col("impression_id")))), ",").alias("iids"))
    return report.select("campaign_id", "resp", "notif", "delta", percent(F.col("resp") - F.col("notif"), F.col("resp")).alias("perc"),
                         "iids")


def write_campaign_reconciliation(report: DataFrame, path: str) -> None:
    """Tab-separated report with a header."""
    write_report(report, path, sep="\t")


def run_campaign_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return campaign_reconciliation(logs.ingested("opt_responses"), logs.ingested("opt_notif"),
                                   logs.campaigns, PERIOD_START, PERIOD_END)


def unnotified_bids(responses: DataFrame, notifications: DataFrame, adverts: Sequence[int],
                    start, end) -> DataFrame:
    """Bids for the adverts in the open period with no notification at all.

    Notifications only need to come after ``start``; late ones still match.
    Repeated response lines give repeated rows.
    """
    resp = (good_rows(responses)
            .where(time_window("log_time", start, end) & bids_for_adverts("advert_ids", adverts))
            .select("impression_id"))
    notes = good_rows(notifications).where(time_window("log_time", start, closed="after"))
    return anti_join_ids(resp, notes.select("impression_id").distinct(), "impression_id")


def unnotified_bid_counts(responses: DataFrame, notifications: DataFrame, adverts: Sequence[int],
                          start, end) -> DataFrame:
    """Counts of responses, notifications and unmatched responses, in one row."""
    resp = (good_rows(responses)
            .where(time_window("log_time", start, end) & bids_for_adverts("advert_ids", adverts)))
    notes = good_rows(notifications).where(time_window("log_time", start, closed="after"))
    missing = unnotified_bids(responses, notifications, adverts, start, end)
    return (resp.agg(F.count(F.lit(1)).alias("responses"))
            .crossJoin(notes.agg(F.count(F.lit(1)).alias("notifications")))
            .crossJoin(missing.agg(F.count(F.lit(1)).alias("unmatched"))))


def run_unnotified_bids(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return unnotified_bids(logs.ingested("opt_responses"), logs.ingested("opt_notif"),
                           CAMPAIGN_ADVERTS, PERIOD_START, PERIOD_END)


def campaign_extract(notifications: DataFrame, adverts: Sequence[int], start, end) -> DataFrame:
    """A campaign's notification lines in the open period, wins and losses alike."""
    return (good_rows(notifications)
            .where(time_window("log_time", start, end) & F.col("advert_id").isin(list(adverts)))
            .select("impression_id", "win", "line"))


def write_campaign_extract(extract: DataFrame, folder: str) -> None:
    """The lines under ``<folder>/lines`` and the distinct ids under ``<folder>/ids``."""
    write_lines(extract, f"{folder}/lines", col="line")
    write_lines(extract.select("impression_id").distinct(), f"{folder}/ids", col="impression_id")


def run_campaign_extract(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return campaign_extract(logs.ingested("opt_notif"), CAMPAIGN_ADVERTS, PERIOD_START, PERIOD_END)


def id_list_diff(notifications: DataFrame, id_lists: DataFrame, list_name: str = "warehouse") -> DataFrame:
    """Won impression ids of the logs that the warehouse export lacks, repeats kept."""
    log_ids = good_rows(notifications).where(F.col("win")).select("impression_id")
    warehouse = listed_ids(id_lists, list_name)
    return anti_join_ids(log_ids, warehouse, "impression_id", "id")


def id_list_diff_counts(notifications: DataFrame, id_lists: DataFrame, list_name: str = "warehouse") -> DataFrame:
    log_ids = good_rows(notifications).where(F.col("win"))
    warehouse = listed_ids(id_lists, list_name)
    missing = id_list_diff(notifications, id_lists, list_name)
    return (log_ids.agg(F.count(F.lit(1)).alias("log_ids"))
            .crossJoin(warehouse.agg(F.count(F.lit(1)).alias("warehouse_ids")))
            .crossJoin(missing.agg(F.count(F.lit(1)).alias("missing_ids"))))


def largest_missing_ids(missing: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest missing ids compared as text (a top-k report)."""
    return missing.orderBy(F.col("impression_id").desc()).limit(k)


def run_id_list_diff(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return id_list_diff(logs.ingested("opt_notif"), logs.id_lists)


def cross_check_ids(notifications: DataFrame, id_lists: DataFrame, list_name: str = "check") -> DataFrame:
    """Notification lines whose impression id equals a listed id exactly."""
    ids = listed_ids(id_lists, list_name).select(F.col("id").alias("impression_id"))
    return (good_rows(notifications).join(ids, on="impression_id", how="left_semi")
            .select("impression_id", "line"))


def run_cross_check_ids(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return cross_check_ids(logs.ingested("opt_notif"), logs.id_lists)


def find_id_mentions(lines: DataFrame, id_lists: DataFrame, list_name: str = "mentions") -> DataFrame:
    """Raw lines (any family) that mention any listed id anywhere in the text."""
    ids = listed_ids(id_lists, list_name)
    return semi_join_mentions(lines.select("line", "source_file"), ids)


def run_find_id_mentions(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return find_id_mentions(logs.log("native_log"), logs.id_lists)


# Advert and period of the failed-notification summary.
FAILED_ADVERT = 100007
FAILED_START = "2026-03-02 00:00:00"
FAILED_END = "2026-03-09 00:00:00"


def failed_notification_summary(errors: DataFrame, advert: int, start, end) -> DataFrame:
    """Failed notices in the open period: all, the advert's, and the advert's wins."""
    rows = good_rows(errors).where(time_window("log_time", start, end))
    for_advert = F.coalesce(F.col("winning_advert_id") == advert, F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(for_advert).alias("for_advert"),
        F.count_if(for_advert & F.coalesce(F.col("win"), F.lit(False))).alias("wins"))


def run_failed_notification_summary(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return failed_notification_summary(logs.ingested("opt_notif_error"), FAILED_ADVERT,
                                       FAILED_START, FAILED_END)


# Expected-result SQL for the tests (DuckDB, tables as views under their names).
OPTIMISER_RESPONSES_SQL = """
  SELECT try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         json_extract_string(j, '$.impression_id') AS impression_id,
         CAST(json_extract(j, '$.response.bids[*].aid') AS BIGINT[]) AS advert_ids
  FROM (SELECT line, regexp_extract(line, '^[^|]*\\|(.*)$', 1) AS j FROM optimiser_log
        WHERE starts_with(source_file, 'opt_responses-') AND contains(line, '|'))
  WHERE json_valid(j) AND starts_with(j, '{')
    AND json_type(j, '$.impression_id') IN ('BIGINT', 'UBIGINT')
    AND try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

_OPT_NOTIFICATIONS_SQL = """
  SELECT try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         split_part(line, '|', 2) AS impression_id,
         CAST(json_extract(j, '$.aid') AS BIGINT) AS advert_id,
         json_extract_string(j, '$.type') = 'win' AS is_win, line
  FROM (SELECT line, regexp_extract(line, '^[^|]*\\|[^|]*\\|(.*)$', 1) AS j FROM optimiser_log
        WHERE starts_with(source_file, 'opt_notif-') AND regexp_matches(line, '^[^|]*\\|[^|]*\\|'))
  WHERE json_valid(j) AND starts_with(j, '{') AND split_part(line, '|', 2) <> ''
    AND try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

CAMPAIGN_RECONCILIATION_SQL = f"""
WITH r AS (SELECT * FROM ({OPTIMISER_RESPONSES_SQL})
           WHERE log_time > TIMESTAMP '2026-03-03 00:00:00' AND log_time < TIMESTAMP '2026-03-08 00:00:00'),
     n AS (SELECT DISTINCT impression_id FROM ({_OPT_NOTIFICATIONS_SQL})
           WHERE log_time > TIMESTAMP '2026-03-03 00:00:00' AND log_time < TIMESTAMP '2026-03-08 00:00:00'),
     m AS (SELECT c.campaign_id, r.impression_id, n.impression_id IS NOT NULL AS matched
           FROM campaigns c JOIN r ON list_has_any(r.advert_ids, c.advert_ids)
           LEFT JOIN n ON n.impression_id = r.impression_id),
     agg AS (SELECT campaign_id, COUNT(*) AS resp, COUNT(DISTINCT CASE WHEN matched THEN impression_id END) AS notif,
                    COUNT(*) FILTER (WHERE NOT matched) AS delta,
                    string_agg(DISTINCT CASE WHEN NOT matched THEN impression_id END, ','
                               ORDER BY CASE WHEN NOT matched THEN impression_id END) AS iids
             FROM m GROUP BY campaign_id)
SELECT c.campaign_id, CAST(coalesce(resp, 0) AS BIGINT) AS resp, CAST(coalesce(notif, 0) AS BIGINT) AS notif,
       CAST(coalesce(delta, 0) AS BIGINT) AS delta,
       CASE WHEN coalesce(resp, 0) = 0 THEN 0.0
            ELSE ((20000 * (resp - notif) + resp) // (2 * resp)) / 100.0 END AS perc,
       coalesce(iids, '') AS iids
FROM campaigns c LEFT JOIN agg USING (campaign_id)
"""

UNNOTIFIED_BIDS_SQL = f"""
SELECT r.impression_id FROM ({OPTIMISER_RESPONSES_SQL}) r
WHERE r.log_time > TIMESTAMP '2026-03-03 00:00:00' AND r.log_time < TIMESTAMP '2026-03-08 00:00:00'
  AND list_has_any(r.advert_ids, range(100000, 100010)::BIGINT[])
  AND NOT EXISTS (SELECT 1 FROM ({_OPT_NOTIFICATIONS_SQL}) n
                  WHERE n.impression_id = r.impression_id AND n.log_time > TIMESTAMP '2026-03-03 00:00:00')
"""

CAMPAIGN_EXTRACT_SQL = f"""
SELECT impression_id, is_win AS win, line FROM ({_OPT_NOTIFICATIONS_SQL})
WHERE log_time > TIMESTAMP '2026-03-03 00:00:00' AND log_time < TIMESTAMP '2026-03-08 00:00:00'
  AND advert_id BETWEEN 100000 AND 100009
"""

ID_LIST_DIFF_SQL = f"""
SELECT impression_id FROM ({_OPT_NOTIFICATIONS_SQL}) n
WHERE is_win AND impression_id NOT IN (SELECT trim(id) FROM id_lists WHERE list_name = 'warehouse')
"""

CROSS_CHECK_IDS_SQL = f"""
SELECT impression_id, line FROM ({_OPT_NOTIFICATIONS_SQL})
WHERE impression_id IN (SELECT trim(id) FROM id_lists WHERE list_name = 'check' AND trim(id) <> '')
"""

FIND_ID_MENTIONS_SQL = """
SELECT line, source_file FROM native_log l
WHERE EXISTS (SELECT 1 FROM id_lists i WHERE i.list_name = 'mentions' AND trim(i.id) <> ''
              AND contains(l.line, trim(i.id)))
"""

_ERROR_FIELD = ("CASE WHEN regexp_matches(pairs, '(^|, ){n}=') "
                "AND regexp_extract(pairs, '(?:^|, ){n}=(.*?)(?:, |$)', 1) <> 'null' "
                "THEN regexp_extract(pairs, '(?:^|, ){n}=(.*?)(?:, |$)', 1) END")

FAILED_NOTIFICATION_SUMMARY_SQL = f"""
WITH e AS (
  SELECT try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
         regexp_matches(line, '\\[[^\\]]*\\]') AS has_list,
         regexp_extract(line, '\\[([^\\]]*)\\]', 1) AS pairs
  FROM optimiser_log WHERE starts_with(source_file, 'opt_notif_error-')),
f AS (
  SELECT log_time, has_list, {_ERROR_FIELD.format(n='impressionId')} AS impression_id,
         {_ERROR_FIELD.format(n='winningPrice')} AS price, {_ERROR_FIELD.format(n='win')} AS win,
         {_ERROR_FIELD.format(n='winningAdvertId')} AS advert
  FROM e),
good AS (
  SELECT * FROM f
  WHERE has_list AND log_time IS NOT NULL AND impression_id IS NOT NULL
    AND TRY_CAST(price AS DECIMAL(18,7)) IS NOT NULL AND win IN ('true', 'false')
    AND log_time > TIMESTAMP '2026-03-02 00:00:00' AND log_time < TIMESTAMP '2026-03-09 00:00:00')
SELECT CAST(COUNT(*) AS BIGINT) AS errors,
       CAST(COUNT(*) FILTER (WHERE TRY_CAST(advert AS BIGINT) = 100007) AS BIGINT) AS for_advert,
       CAST(COUNT(*) FILTER (WHERE TRY_CAST(advert AS BIGINT) = 100007 AND win = 'true') AS BIGINT) AS wins
FROM good
"""
