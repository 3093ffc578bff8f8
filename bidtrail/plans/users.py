"""Users across logs: the persons behind their ids, and the adverts that brought them to a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.functions.columns import impression_key
from bidtrail.ingest.common import good_rows
from bidtrail.operators.components import connected_components
from bidtrail.plans.delivery import delivery_user
from bidtrail.plans.ingestion import (INGEST_ACCESS_LOG_SQL, INGEST_DELIVERIES_SQL, INGEST_EXCHANGE_REQUESTS_SQL,
                                      INGEST_FIRST_HITS_SQL, INGEST_NATIVE_NOTIFICATIONS_SQL, INGEST_OPENRTB_REQUESTS_SQL,
                                      INGEST_PIXEL_LOG_SQL)
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.storage import cut_lineage

LOOK_BACK_HOURS = 24


def logged_ids(openrtb_requests: DataFrame, first_hits: DataFrame, native_notifications: DataFrame, hits: DataFrame,
               exchange_requests: DataFrame) -> DataFrame:
    """Distinct ``(space, id, impression_id)``: which user ids the logs give for which impression.

    Ids of the ad server are in space ``own``, those of a partner in a space of its
    own, and the exchange has two.  Empty ids and impressions are left out.
    """
    def ids(rows: DataFrame, space: Column, id_: str, impression: Column) -> DataFrame:
        return good_rows(rows).select(space.alias("space"), F.col(id_).alias("id"), impression.alias("impression_id"))

    own, impression, of_request = F.lit("own"), F.col("impression_id"), impression_key("request_id")
    return (ids(openrtb_requests, own, "user_id", impression)
            .union(ids(first_hits, own, "user_id", impression))
            .union(ids(native_notifications, own, "uid", of_request))
            .union(ids(native_notifications, F.concat(F.lit("partner-"), F.col("partner")), "tpuid", of_request))
            .union(ids(hits, own, "data_uid", F.col("data_iid")))
            .union(ids(exchange_requests, F.lit("exchange"), "an_user_id", of_request))
            .union(ids(exchange_requests, F.lit("exchange-ext"), "ext_user_id", of_request))
            .where("id != '' AND impression_id != ''").distinct())


def user_identity_graph(logged: DataFrame) -> DataFrame:
    """Per id its ``person``, the smallest ``space:id`` reachable over shared impressions, and its number of impressions.

    Each id is linked to the smallest one of each impression, not to all others,
    so links grow with the log even where an impression has very many ids.
    """
    logged = cut_lineage(logged.withColumn("node", F.concat_ws(":", "space", "id")))
    lowest = logged.groupBy("impression_id").agg(F.min("node").alias("low"))
    persons = connected_components(logged.join(lowest, "impression_id").where("node != low").select("node", "low").toDF("a", "b"))
    counted = logged.groupBy("space", "id", "node").agg(F.count("*").alias("impressions"))
    return counted.join(persons, "node", "left").select("space", "id", F.coalesce("component", "node").alias("person"), "impressions")


def run_user_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return user_identity_graph(logged_ids(*(logs.ingested(family) for family in (
        "openrtb_requests", "first_hits", "native_notifications", "ih_access", "exchange_requests"))))


def pixel_attribution(pixels: DataFrame, deliveries: DataFrame, openrtb_requests: DataFrame, first_hits: DataFrame,
                      look_back_hours: int = LOOK_BACK_HOURS) -> DataFrame:
    """Each pixel hit with the last delivery to the same user in the hours before it, if any.

    A hit's user is the lowest id that requests and first hits give for its
    impression.  Of deliveries at the same time the lowest impression, then the
    lowest advert counts.  Identical lines are one hit.

    Time is cut into stretches as long as the look-back; a delivery is filed in its
    own and the next one.  So a hit finds all it needs in one stretch, and a user
    with very many rows is spread over time.  Hits without a user stay by themselves.
    """
    stretch = look_back_hours * 3_600_000
    users = good_rows(openrtb_requests).select("impression_id", "user_id").union(
        good_rows(first_hits).select("impression_id", "user_id")).where("impression_id != '' AND user_id != ''").groupBy(
        "impression_id").agg(F.min("user_id").alias("user_id"))
    at = F.unix_millis("time")
    hits = good_rows(pixels).select(F.sha2("line", 256).alias("line_key"), "time", "pixel_id", "impression_id").distinct().join(
        users, "impression_id", "left").select(
        F.coalesce("user_id", "line_key").alias("who"), at.alias("at"), F.floor(at / stretch).alias("stretch"),
        F.struct("time", "pixel_id", "impression_id", "user_id").alias("hit"))
    shown_at = F.unix_millis("log_time")
    shown = good_rows(deliveries).select(
        delivery_user().alias("who"), shown_at.alias("at"), F.floor(shown_at / stretch).alias("own"),
        F.struct("advert_id", F.col("impression_id").alias("delivered_impression"), shown_at.alias("shown_at")).alias("delivery")).where(
        "who IS NOT NULL").withColumn("stretch", F.explode(F.array("own", F.col("own") + 1))).drop("own")
    in_time = Window.partitionBy("who", "stretch").orderBy(
        "at", F.col("hit").isNotNull(), F.desc("delivery.delivered_impression"), F.desc("delivery.advert_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = hits.unionByName(shown, allowMissingColumns=True).withColumn(
        "latest", F.last("delivery", ignorenulls=True).over(in_time)).where("hit IS NOT NULL")
    delay = F.col("at") - F.col("latest.shown_at")
    credit = lambda value: F.when(delay <= stretch, value)
    return latest.select("hit.*", credit(F.col("latest.advert_id")).alias("advert_id"),
                         credit(F.col("latest.delivered_impression")).alias("delivered_impression"), credit(delay).alias("delay_ms"))


def credited_hits(attributed: DataFrame) -> DataFrame:
    """Credited hits per pixel and advert."""
    return attributed.where("advert_id IS NOT NULL").groupBy("pixel_id", "advert_id").agg(F.count("*").alias("hits"))


def run_pixel_attribution(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return pixel_attribution(logs.ingested("rh_pixel"), logs.ingested("show"), logs.ingested("openrtb_requests"),
                             logs.ingested("first_hits"))


# Expected-result SQL for the tests (DuckDB, raw tables as views under their names).
USER_IDENTITY_GRAPH_SQL = f"""
WITH RECURSIVE logged AS (
  SELECT DISTINCT space, id, iid, space || ':' || id AS node FROM (
    SELECT 'own' AS space, user_id AS id, impression_id AS iid FROM ({INGEST_OPENRTB_REQUESTS_SQL})
    UNION ALL SELECT 'own', user_id, impression_id FROM ({INGEST_FIRST_HITS_SQL})
    UNION ALL SELECT 'own', uid, left(request_id, 18) FROM ({INGEST_NATIVE_NOTIFICATIONS_SQL})
    UNION ALL SELECT 'partner-' || partner, tpuid, left(request_id, 18) FROM ({INGEST_NATIVE_NOTIFICATIONS_SQL})
    UNION ALL SELECT 'own', data_uid, data_iid FROM ({INGEST_ACCESS_LOG_SQL})
    UNION ALL SELECT 'exchange', an_user_id, left(request_id, 18) FROM ({INGEST_EXCHANGE_REQUESTS_SQL})
    UNION ALL SELECT 'exchange-ext', ext_user_id, left(request_id, 18) FROM ({INGEST_EXCHANGE_REQUESTS_SQL}))
  WHERE id <> '' AND iid <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.node AS a, b.node AS b FROM logged a JOIN logged b USING (iid)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT space, id, (SELECT MIN(b) FROM reached WHERE a = node), COUNT(*) FROM logged GROUP BY space, id, node
"""

PIXEL_ATTRIBUTION_SQL = f"""
WITH users AS (
  SELECT impression_id, MIN(user_id) AS user_id FROM (
    SELECT impression_id, user_id FROM ({INGEST_OPENRTB_REQUESTS_SQL}) UNION ALL SELECT impression_id, user_id FROM ({INGEST_FIRST_HITS_SQL}))
  WHERE user_id <> '' AND impression_id <> '' GROUP BY ALL),
hits AS (
  SELECT h.*, user_id FROM (SELECT DISTINCT line, time, pixel_id, impression_id FROM ({INGEST_PIXEL_LOG_SQL}) WHERE reject_reason IS NULL) h
  LEFT JOIN users USING (impression_id)),
shown AS (
  SELECT log_time, advert_id, impression_id AS delivered, substr(piece, 5) AS who FROM (
    SELECT *, list_filter(string_split(regexp_extract(line, $$queryString='([^']*)'$$, 1), '&'), lambda p: split_part(p, '=', 1) = 'uid' AND p <> '')[1] AS piece
    FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL) WHERE substr(piece, 5) <> '')
SELECT time, pixel_id, impression_id, user_id, advert_id, delivered, epoch_ms(time) - epoch_ms(log_time)
FROM hits LEFT JOIN shown ON who = user_id AND log_time BETWEEN time - INTERVAL 24 HOURS AND time
QUALIFY row_number() OVER (PARTITION BY line ORDER BY log_time DESC NULLS LAST, delivered, advert_id) = 1
"""
