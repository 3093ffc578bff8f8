"""Delivery: reach and clicks of campaigns, their pacing, win rates, billing checks and hit sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.functions.columns import (auction_key, first_piece, impression_key, log_date_of_file, percent,
                                        piece_value, ratio)
from bidtrail.ingest.common import good_rows
from bidtrail.operators.bids import EXCHANGE_PARTNER, normalise_bids
from bidtrail.operators.joins import campaign_adverts
from bidtrail.plans.auctions import NORMALISED_WITH_SOURCE_SQL
from bidtrail.plans.ingestion import (INGEST_ACCESS_LOG_SQL, INGEST_DELIVERIES_SQL, INGEST_EXCHANGE_RESPONSES_SQL,
                                      INGEST_NATIVE_NOTIFICATIONS_SQL, INGEST_OPENRTB_NOTIFICATIONS_SQL,
                                      INGEST_OPTIMISER_NOTIFICATIONS_SQL, INGEST_OPTIMISER_RESPONSES_SQL)
from bidtrail.sources.folder import LogFolder

SESSION_GAP_MINUTES = 10
#: Deliveries are logged with six decimals, so smaller differences are rounding.
SMALLEST_DIFFERENCE = "0.000001"
TOTAL = "decimal(28,7)"


def _start_of(time: str, millis: int) -> Column:
    """Epoch milliseconds of ``time`` cut to whole steps of ``millis``, whatever the session's time zone."""
    at = F.unix_millis(time)
    return at - F.pmod(at, F.lit(millis))


def _identity() -> Column:
    """A short stand-in for the raw line, for finding identical lines without shuffling their text."""
    return F.sha2("line", 256).alias("line_key")


def partner_win_rate(bids_with_source: DataFrame, openrtb_notifications: DataFrame, native_notifications: DataFrame,
                     exchange_partner: int = EXCHANGE_PARTNER) -> DataFrame:
    """Per log day and partner: auctions bid on, those of them won, and the share won.

    A win counts on the day of its bid, however late its notice came.  The
    exchange sends no win notices, so its wins and rate are null.
    """
    placed = bids_with_source.where("status = 'bid'").select(
        log_date_of_file("source_file").alias("day"), "partner", "auction_id").distinct()
    won = (good_rows(openrtb_notifications).where("win").select(F.col("tpid").alias("partner"), "auction_id")
           .union(good_rows(native_notifications).where("win").select("partner", auction_key("request_id")))
           .distinct().withColumn("won", F.lit(True)))
    counts = placed.join(won, ["partner", "auction_id"], "left").groupBy("day", "partner").agg(
        F.count("*").alias("bids"), F.count("won").alias("wins"))
    has_notices = F.col("partner") != exchange_partner
    return counts.select("day", "partner", "bids", F.when(has_notices, F.col("wins")).alias("wins"),
                         F.when(has_notices, percent("wins", "bids")).alias("win_rate"))


def run_partner_win_rate(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    bids = normalise_bids(logs.ingested("native_responses"), logs.ingested("openrtb_responses"),
                          logs.ingested("exchange_responses"), keep_source=True)
    return partner_win_rate(bids, logs.ingested("openrtb_notifications"), logs.ingested("native_notifications"))


def campaign_pacing(responses: DataFrame, notifications: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and hour (UTC): bids, notified wins, their prices, and the campaign's spend so far.

    A win belongs to the campaigns of its advert; a win that names no advert
    belongs to the campaigns that bid for its impression.  Identical lines
    count once.
    """
    adverts = campaign_adverts(campaigns)
    hour = F.timestamp_millis(_start_of("log_time", 3_600_000)).alias("hour")
    bids = (good_rows(responses).select(_identity(), hour, "impression_id", F.explode("advert_ids").alias("advert_id"))
            .join(adverts, "advert_id").select("line_key", "hour", "impression_id", "campaign_id").distinct())
    wins = good_rows(notifications).where("win").select(
        _identity(), hour, "impression_id", "advert_id", "price").distinct()
    claimed = wins.join(adverts, "advert_id").select("campaign_id", "hour", "price").union(
        wins.where("advert_id IS NULL").join(bids.select("impression_id", "campaign_id").distinct(), "impression_id")
        .select("campaign_id", "hour", "price"))
    events = bids.select("campaign_id", "hour", F.lit(1).alias("bid"), F.lit(0).alias("win"),
                         F.lit(0).cast("decimal(18,7)").alias("price")).union(
        claimed.select("campaign_id", "hour", F.lit(0), F.lit(1), F.coalesce("price", F.lit(0).cast("decimal(18,7)"))))
    hours = events.groupBy("campaign_id", "hour").agg(
        F.sum("bid").alias("bids"), F.sum("win").alias("wins"), F.sum("price").cast(TOTAL).alias("spend"))
    # A campaign has one row for each hour of the period here.
    so_far = Window.partitionBy("campaign_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("spend_to_date", F.sum("spend").over(so_far).cast(TOTAL))


def run_campaign_pacing(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return campaign_pacing(logs.ingested("opt_responses"), logs.ingested("opt_notif"), logs.campaigns)


def delivery_user() -> Column:
    """The user that a delivery line names in its query string; null if it names none."""
    user = piece_value(first_piece(F.regexp_extract("line", "queryString='([^']*)'", 1), "uid"))
    return F.when(user != "", user)


def campaign_delivery(deliveries: DataFrame, hits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: delivered impressions, users reached, deliveries per user, click-through rate and cost.

    A delivery counts once in every campaign that holds its advert, and as
    clicked however often it was clicked.  Identical lines count once.
    Campaigns without deliveries get zeros.  Users are counted exactly: rows
    are first merged by campaign and user, so a very active user is one row.
    """
    delivered = good_rows(deliveries).select(
        _identity(), "impression_id", F.col("advert_id").try_cast("bigint").alias("advert_id"),
        delivery_user().alias("user"), "cost").distinct()
    clicked = good_rows(hits).where("path = '/clk'").select(
        piece_value(first_piece("query", "iid")).alias("impression_id")).distinct().withColumn("clicked", F.lit(1))
    by_user = (delivered.join(clicked, "impression_id", "left").join(campaign_adverts(campaigns), "advert_id")
               .groupBy("campaign_id", "user")
               .agg(F.count("*").alias("impressions"), F.count("clicked").alias("clicks"), F.sum("cost").alias("cost")))
    totals = by_user.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.count("user").alias("users"),
        F.sum(F.when(F.col("user").isNotNull(), F.col("impressions"))).alias("with_user"),
        F.sum("clicks").alias("clicks"), F.sum("cost").cast(TOTAL).alias("cost"))
    return campaigns.select("campaign_id").join(totals, "campaign_id", "left").na.fill(0).select(
        "campaign_id", "impressions", "users", ratio("with_user", "users").alias("frequency"), "clicks",
        percent("clicks", "impressions").alias("ctr"), F.coalesce("cost", F.lit(0)).cast(TOTAL).alias("cost"))


def run_campaign_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return campaign_delivery(logs.ingested("show"), logs.ingested("ih_access"), logs.campaigns)


def sessions_by_gap(hits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each impression's hits in sessions, a new one wherever hits are more than ``gap_minutes`` apart.

    Hits within one stretch of ``gap_minutes`` always share a session, so they
    are merged first, on the side of the scan.  An impression with very many
    hits then has at most one row for each stretch of the period.
    """
    gap = gap_minutes * 60_000
    of_query = piece_value(first_piece("query", "iid"))
    impression = F.when(of_query != "", of_query).otherwise(F.when(F.col("data_iid") != "", F.col("data_iid")))
    stretches = good_rows(hits).select(
        impression.alias("impression_id"), _start_of("time", gap).alias("stretch"), F.unix_millis("time").alias("at"),
        "path").where("impression_id IS NOT NULL").groupBy("impression_id", "stretch").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("hits"),
        F.count_if(F.col("path") == "/clk").alias("clicks"))
    in_time = Window.partitionBy("impression_id").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True)).cast("int")
    numbered = stretches.withColumn("opens", opens).withColumn("session_no", F.sum("opens").over(in_time).cast("int"))
    sessions = numbered.groupBy("impression_id", "session_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"),
        F.sum("clicks").alias("clicks"))
    return sessions.select("impression_id", "session_no", F.timestamp_millis("first").alias("first_time"),
                           F.timestamp_millis("last").alias("last_time"),
                           (F.col("last") - F.col("first")).alias("duration_ms"), "hits", "clicks")


def run_hit_log_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return sessions_by_gap(LogFolder(spark, root).ingested("ih_access"))


def billing_discrepancies(openrtb_notifications: DataFrame, native_notifications: DataFrame, deliveries: DataFrame,
                          exchange_responses: DataFrame) -> DataFrame:
    """Impressions whose win prices and delivered costs disagree, or that have only one of the two.

    Identical lines count once.  ``exchange_bid`` marks impressions that the
    exchange bid for: it sends no win notices, so its wins look not notified.
    """
    nothing = F.lit(None).cast("decimal(18,7)")

    def facts(df: DataFrame, kind: str, impression: Column, amount: Column, notice: Column = F.lit(0)) -> DataFrame:
        return good_rows(df).select(impression.alias("impression_id"), F.lit(kind).alias("kind"), _identity(),
                                    notice.alias("notice"), amount.alias("amount"))

    rows = (facts(openrtb_notifications.where("win"), "win", impression_key("request_id"), F.col("price"),
                  F.col("notice_index"))
            .union(facts(native_notifications.where("win"), "win", impression_key("request_id"), F.col("price")))
            .union(facts(deliveries, "delivery", F.col("impression_id"), F.col("cost")))
            .union(facts(exchange_responses.where("price > 0"), "exchange", F.col("impression_id"), nothing))
            .where("impression_id IS NOT NULL").distinct())
    of = lambda kind: F.col("kind") == kind
    total = lambda kind: F.coalesce(F.sum(F.when(of(kind), F.col("amount"))), F.lit(0)).cast(TOTAL)
    sums = rows.groupBy("impression_id").agg(
        F.count_if(of("win")).alias("wins"), total("win").alias("win_amount"),
        F.count_if(of("delivery")).alias("deliveries"), total("delivery").alias("cost"),
        F.bool_or(of("exchange")).alias("exchange_bid"))
    apart = F.abs(F.col("win_amount") - F.col("cost")) >= F.lit(SMALLEST_DIFFERENCE).cast("decimal(7,6)")
    status = (F.when((F.col("wins") > 0) & (F.col("deliveries") == 0), "not_delivered")
              .when((F.col("wins") == 0) & (F.col("deliveries") > 0), "not_notified")
              .when((F.col("wins") > 0) & apart, "amount"))
    return sums.withColumn("status", status).where("status IS NOT NULL").select(
        "impression_id", "status", "wins", "win_amount", "deliveries", "cost", "exchange_bid")


def discrepancy_totals(discrepancies: DataFrame) -> DataFrame:
    """Impressions and both sums for each status of :func:`billing_discrepancies`."""
    return discrepancies.groupBy("status").agg(
        F.count("*").alias("impressions"), F.sum("win_amount").alias("win_amount"), F.sum("cost").alias("cost"))


def run_billing_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return billing_discrepancies(logs.ingested("openrtb_notifications"), logs.ingested("native_notifications"),
                                 logs.ingested("show"), logs.ingested("exchange_responses"))


# Expected-result SQL for the tests (DuckDB, tables as views under their names).
PARTNER_WIN_RATE_SQL = f"""
WITH placed AS (
  SELECT DISTINCT CAST(regexp_extract(source_file, '--([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})--', 1) AS DATE) AS day,
         partner, auction_id
  FROM ({NORMALISED_WITH_SOURCE_SQL}) WHERE status = 'bid'),
won AS (
  SELECT tpid AS partner, substr(request_id, 1, 20) AS auction_id FROM ({INGEST_OPENRTB_NOTIFICATIONS_SQL}) WHERE win
  UNION SELECT partner, substr(request_id, 1, 20) FROM ({INGEST_NATIVE_NOTIFICATIONS_SQL}) WHERE win),
counted AS (
  SELECT day, partner, COUNT(*) AS bids, COUNT(*) FILTER (WHERE (partner, auction_id) IN (SELECT (partner, auction_id) FROM won)) AS wins
  FROM placed GROUP BY ALL)
SELECT day, partner, bids, CASE WHEN partner <> 45 THEN wins END,
       CASE WHEN partner <> 45 THEN floor((20000 * wins + bids) / (2 * bids)) / 100.0 END
FROM counted
"""

CAMPAIGN_PACING_SQL = f"""
WITH adverts AS (SELECT DISTINCT campaign_id, unnest(advert_ids) AS advert_id FROM campaigns),
responses AS (
  SELECT DISTINCT line, log_time, impression_id, advert_ids FROM ({INGEST_OPTIMISER_RESPONSES_SQL}) WHERE reject_reason IS NULL),
bids AS (
  SELECT DISTINCT line, date_trunc('hour', log_time) AS hour, impression_id, campaign_id
  FROM (SELECT * EXCLUDE advert_ids, unnest(advert_ids) AS advert_id FROM responses) JOIN adverts USING (advert_id)),
wins AS (
  SELECT DISTINCT line, date_trunc('hour', log_time) AS hour, impression_id, advert_id, price
  FROM ({INGEST_OPTIMISER_NOTIFICATIONS_SQL}) WHERE win),
events AS (
  SELECT campaign_id, hour, 1 AS bid, 0 AS win, 0 AS price FROM bids
  UNION ALL SELECT campaign_id, hour, 0, 1, coalesce(price, 0) FROM wins JOIN adverts USING (advert_id)
  UNION ALL SELECT campaign_id, hour, 0, 1, coalesce(price, 0) FROM wins
            JOIN (SELECT DISTINCT impression_id, campaign_id FROM bids) USING (impression_id) WHERE advert_id IS NULL)
SELECT campaign_id, hour, SUM(bid), SUM(win), SUM(price), SUM(SUM(price)) OVER (PARTITION BY campaign_id ORDER BY hour)
FROM events GROUP BY campaign_id, hour
"""

CAMPAIGN_DELIVERY_REPORT_SQL = f"""
WITH adverts AS (SELECT DISTINCT campaign_id, unnest(advert_ids) AS advert_id FROM campaigns),
delivered AS (
  SELECT DISTINCT line, impression_id, TRY_CAST(advert_id AS BIGINT) AS advert_id, cost,
         list_filter(string_split(regexp_extract(line, $$queryString='([^']*)'$$, 1), '&'), lambda p: split_part(p, '=', 1) = 'uid' AND p <> '')[1] AS piece
  FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL),
clicks AS (
  SELECT DISTINCT substr(piece, 5) AS impression_id
  FROM (SELECT list_filter(string_split(query, '&'), lambda p: split_part(p, '=', 1) = 'iid' AND p <> '')[1] AS piece
        FROM ({INGEST_ACCESS_LOG_SQL}) WHERE reject_reason IS NULL AND path = '/clk')
  WHERE starts_with(piece, 'iid=')),
claimed AS (
  SELECT campaign_id, cost, nullif(substr(piece, 5), '') AS who, impression_id IN (SELECT impression_id FROM clicks) AS clicked
  FROM delivered JOIN adverts USING (advert_id)),
totals AS (
  SELECT campaign_id, COUNT(*) AS n, COUNT(DISTINCT who) AS users, COUNT(who) AS with_user,
         COUNT(*) FILTER (WHERE clicked) AS clicks, SUM(cost) AS cost
  FROM claimed GROUP BY campaign_id)
SELECT campaign_id, coalesce(n, 0), coalesce(users, 0),
       CASE WHEN users > 0 THEN ((200 * with_user + users) // (2 * users)) / 100.0 ELSE 0 END, coalesce(clicks, 0),
       CASE WHEN n > 0 THEN ((20000 * clicks + n) // (2 * n)) / 100.0 ELSE 0 END, coalesce(cost, 0)
FROM campaigns LEFT JOIN totals USING (campaign_id)
"""

HIT_LOG_SESSIONS_BY_GAP_SQL = f"""
WITH hits AS (
  SELECT coalesce(nullif(regexp_extract(query, '(?:^|&)iid(?:=([^&]*))?(?:&|$)', 1), ''), nullif(data_iid, '')) AS iid, time, path
  FROM ({INGEST_ACCESS_LOG_SQL}) WHERE reject_reason IS NULL),
marked AS (
  SELECT *, coalesce(epoch_ms(time) - epoch_ms(lag(time) OVER (PARTITION BY iid ORDER BY time)) > 600000, TRUE) AS opens
  FROM hits WHERE iid IS NOT NULL),
numbered AS (
  SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY iid ORDER BY time ROWS UNBOUNDED PRECEDING) AS session_no FROM marked)
SELECT iid, session_no, MIN(time), MAX(time), epoch_ms(MAX(time)) - epoch_ms(MIN(time)), COUNT(*),
       COUNT(*) FILTER (WHERE path = '/clk')
FROM numbered GROUP BY iid, session_no
"""

BILLING_DISCREPANCIES_SQL = f"""
WITH wins AS (
  SELECT substr(request_id, 1, 18) AS iid, COUNT(*) AS wins, SUM(coalesce(price, 0)) AS amount
  FROM (SELECT DISTINCT line, notice_index, request_id, price FROM ({INGEST_OPENRTB_NOTIFICATIONS_SQL}) WHERE win
        UNION ALL SELECT DISTINCT line, 0, request_id, price FROM ({INGEST_NATIVE_NOTIFICATIONS_SQL}) WHERE win)
  WHERE request_id IS NOT NULL GROUP BY ALL),
delivered AS (
  SELECT impression_id AS iid, COUNT(*) AS deliveries, SUM(cost) AS cost
  FROM (SELECT DISTINCT line, impression_id, cost FROM ({INGEST_DELIVERIES_SQL}) WHERE reject_reason IS NULL) GROUP BY ALL),
both_sides AS (
  SELECT iid, coalesce(wins, 0) AS wins, coalesce(amount, 0) AS amount, coalesce(deliveries, 0) AS deliveries, coalesce(cost, 0) AS cost
  FROM wins FULL JOIN delivered USING (iid))
SELECT iid, CASE WHEN deliveries = 0 THEN 'not_delivered' WHEN wins = 0 THEN 'not_notified' ELSE 'amount' END,
       wins, amount, deliveries, cost,
       iid IN (SELECT impression_id FROM ({INGEST_EXCHANGE_RESPONSES_SQL}) WHERE price > 0 AND impression_id IS NOT NULL)
FROM both_sides WHERE deliveries = 0 OR wins = 0 OR abs(amount - cost) >= 0.000001
"""
