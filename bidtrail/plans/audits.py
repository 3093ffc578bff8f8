"""Audits across logs: charges that nothing backs, and what became of bids without a notification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import first_piece, piece_value
from bidtrail.ingest.common import good_rows
from bidtrail.operators.joins import mentioned_ids
from bidtrail.plans.audience import CHARGED_TYPES
from bidtrail.plans.ingestion import (INGEST_ACCESS_LOG_SQL, INGEST_COUNTERS_SQL, INGEST_DELIVERIES_SQL,
                                      INGEST_NOTIFICATION_ERRORS_SQL, INGEST_OPTIMISER_NOTIFICATIONS_SQL,
                                      INGEST_OPTIMISER_RESPONSES_SQL)
from bidtrail.plans.slot_yield import first_value_sql
from bidtrail.sources.folder import LogFolder

CHARGE_COLUMNS = ["impression_id", "slot_id", "advert_id", "user_id", "ip", "time_text", "type_id", "cost"]


def audited_charges(counters: DataFrame, deliveries: DataFrame, hits: DataFrame,
                    type_ids: Sequence[int] = CHARGED_TYPES) -> DataFrame:
    """Every charged click with the first ``problem`` that applies, null for a sound charge.

    ``no_impression``: the charge names no impression.  ``not_delivered``: its
    advert was never delivered for the impression.  ``not_clicked``: the ad
    server saw no click on the impression.  ``charged_twice``: the same click was
    charged before.  Identical lines are one charge.  The earliest charge of each
    click comes from partial minima, so one click charged very often is no hot spot.
    """
    charges = good_rows(counters).where(F.col("type_id").isin(list(type_ids)) & (F.col("cost") != 0)).select(
        *CHARGE_COLUMNS, "line").distinct()
    click = ["impression_id", "advert_id", "type_id"]
    # Charges without an impression need no partner, and would all meet in one place.
    named = charges.where("impression_id != ''")
    first = named.groupBy(*click).agg(F.min(F.struct("time_text", "line")).alias("first"))
    delivered = good_rows(deliveries).select("impression_id", "advert_id").distinct().withColumn("delivered", F.lit(True))
    clicked = good_rows(hits).where("path = '/clk'").select(
        piece_value(first_piece("query", "iid")).alias("impression_id")).distinct().withColumn("clicked", F.lit(True))
    problem = (F.when(F.col("delivered").isNull(), "not_delivered").when(F.col("clicked").isNull(), "not_clicked")
               .when(F.struct("time_text", "line") != F.col("first"), "charged_twice"))
    checked = named.join(first, click).join(delivered, ["impression_id", "advert_id"], "left").join(
        clicked, "impression_id", "left").select(*CHARGE_COLUMNS, problem.alias("problem"))
    return checked.union(charges.where("impression_id = ''").select(*CHARGE_COLUMNS, F.lit("no_impression")))


def charge_totals(audited: DataFrame) -> DataFrame:
    """Charges and their cost per slot and problem; sound charges have a null problem."""
    return audited.groupBy("slot_id", "problem").agg(F.count("*").alias("charges"), F.sum("cost").cast("decimal(28,7)").alias("cost"))


def run_charged_click_audit(spark: SparkSession, root: str) -> DataFrame:
    """The charges with a problem, for refunds."""
    logs = LogFolder(spark, root)
    return audited_charges(logs.ingested("counters"), logs.ingested("show"), logs.ingested("ih_access")).where(
        "problem IS NOT NULL")


def missing_notification_causes(responses: DataFrame, notifications: DataFrame, errors: DataFrame,
                                deliveries: DataFrame) -> DataFrame:
    """Impressions with bids but no readable notification, and what the other logs say became of them.

    ``cause`` is the first that applies: ``unreadable`` (a rejected notification
    line mentions the impression), ``send_failed`` (sending is logged as failed),
    ``win_unreported`` (an advert of its bids was delivered), ``loss_unreported``
    (only other adverts were delivered) or ``not_delivered``.

    All logs give short rows that are merged by impression and advert, then by
    impression, so an impression with very many lines is no hot spot.
    """
    def seen(rows: DataFrame, what: str, advert=F.lit(None).cast("bigint")) -> DataFrame:
        return good_rows(rows).select("impression_id", advert.alias("advert_id"), F.lit(1).alias(what))

    # The first row of each bid's adverts stands for the bid itself.
    bids = good_rows(responses).select("impression_id", "log_time", F.posexplode_outer("advert_ids").alias("at", "advert_id")).select(
        "impression_id", "advert_id", F.lit(1).alias("named"), "log_time", F.when(F.coalesce("at", F.lit(0)) == 0, 1).alias("bid"))
    events = bids
    for other in (seen(notifications, "notified"), seen(errors, "failed"),
                  seen(deliveries, "delivered", F.col("advert_id").try_cast("bigint"))):
        events = events.unionByName(other, allowMissingColumns=True)
    by_advert = events.groupBy("impression_id", "advert_id").agg(
        F.min("log_time").alias("first_bid"), F.count("bid").alias("bids"),
        *(F.max(name).alias(name) for name in ("named", "notified", "failed", "delivered")))
    both = F.when(F.col("advert_id").isNotNull() & (F.col("named") == 1) & (F.col("delivered") == 1), 1)
    missing = by_advert.groupBy("impression_id").agg(
        F.min("first_bid").alias("first_bid"), F.sum("bids").alias("bids"), F.max("notified").alias("notified"),
        F.max("failed").alias("failed"), F.max("delivered").alias("delivered"), F.max(both).alias("won")).where(
        "bids > 0 AND notified IS NULL")
    rejected = notifications.where("reject_reason IS NOT NULL").select("line")
    unreadable = mentioned_ids(rejected, missing, id_col="impression_id").select(
        F.col("id").alias("impression_id"), F.lit(1).alias("unreadable"))
    cause = (F.when(F.col("unreadable") == 1, "unreadable").when(F.col("failed") == 1, "send_failed")
             .when(F.col("won") == 1, "win_unreported").when(F.col("delivered") == 1, "loss_unreported")
             .otherwise("not_delivered"))
    return missing.join(unreadable, "impression_id", "left").select("impression_id", "first_bid", "bids", cause.alias("cause"))


def cause_totals(causes: DataFrame) -> DataFrame:
    """Impressions per cause."""
    return causes.groupBy("cause").agg(F.count("*").alias("impressions"))


def run_missing_notification_causes(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return missing_notification_causes(logs.ingested("opt_responses"), logs.ingested("opt_notif"),
                                       logs.ingested("opt_notif_error"), logs.ingested("show"))


# Expected-result SQL for the tests (DuckDB, raw tables as views under their names).
CHARGED_CLICK_AUDIT_SQL = f"""
WITH charges AS (
  SELECT DISTINCT impression_id, slot_id, advert_id, user_id, ip, time_text, type_id, cost, line FROM ({INGEST_COUNTERS_SQL})
  WHERE type_id IN (0, 2, 4, 9, 30, 31) AND cost <> 0),
judged AS (
  SELECT *, CASE
    WHEN impression_id = '' THEN 'no_impression'
    WHEN (impression_id, advert_id) NOT IN (
      SELECT (impression_id, advert_id) FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL) THEN 'not_delivered'
    WHEN impression_id NOT IN (SELECT id FROM (
      SELECT {first_value_sql('query', 'iid')} AS id FROM ({INGEST_ACCESS_LOG_SQL}) WHERE path = '/clk') WHERE id IS NOT NULL) THEN 'not_clicked'
    WHEN row_number() OVER (PARTITION BY impression_id, advert_id, type_id ORDER BY time_text, line) > 1 THEN 'charged_twice' END AS problem
  FROM charges)
SELECT * EXCLUDE line FROM judged WHERE problem IS NOT NULL
"""

MISSING_NOTIFICATION_CAUSES_SQL = f"""
WITH notices AS (SELECT impression_id, line, reject_reason FROM ({INGEST_OPTIMISER_NOTIFICATIONS_SQL})),
missing AS (
  SELECT impression_id, MIN(log_time) AS first_bid, COUNT(*) AS bids, flatten(list(advert_ids)) AS adverts
  FROM ({INGEST_OPTIMISER_RESPONSES_SQL})
  WHERE reject_reason IS NULL AND impression_id NOT IN (SELECT impression_id FROM notices WHERE reject_reason IS NULL)
  GROUP BY impression_id),
delivered AS (
  SELECT impression_id, list(TRY_CAST(advert_id AS BIGINT)) AS shown FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL GROUP BY ALL)
SELECT impression_id, first_bid, bids, CASE
    WHEN EXISTS (SELECT 1 FROM notices n WHERE n.reject_reason IS NOT NULL AND contains(n.line, m.impression_id)) THEN 'unreadable'
    WHEN impression_id IN (SELECT impression_id FROM ({INGEST_NOTIFICATION_ERRORS_SQL}) WHERE reject_reason IS NULL) THEN 'send_failed'
    WHEN list_has_any(adverts, shown) THEN 'win_unreported' WHEN shown IS NOT NULL THEN 'loss_unreported' ELSE 'not_delivered' END
FROM missing m LEFT JOIN delivered USING (impression_id)
"""
