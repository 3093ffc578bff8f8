"""Private-marketplace deals: offers, floors, deal bids and deal competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import auction_time
from bidtrail.ingest.common import good_rows
from bidtrail.operators.bids import EXCHANGE_PARTNER
from bidtrail.operators.keys import bid_type
from bidtrail.plans.auctions import NATIVE_NOTIFICATIONS_SQL, NORMALISED_BIDS_SQL, bids_from_folder
from bidtrail.sinks import write_by_key, write_lines, write_report
from bidtrail.sources.folder import LogFolder

# Deal and partner of the deal reports.
DEAL_ID = "dl-1a2b-north"
DEAL_PARTNER = 38
PRICE_LOW = "1.0"
PRICE_HIGH = "2.0"


def request_deals(requests: DataFrame) -> DataFrame:
    """One row per deal offered in each impression of each request."""
    imps = good_rows(requests).select("request_id", "tpid", F.explode("impressions").alias("imp"))
    return imps.select("request_id", "tpid", F.col("imp")["id"].alias("imp_id"),
                       F.col("imp")["tagid"].alias("tagid"), F.explode(F.col("imp")["deals"]).alias("d")) \
        .select("request_id", "tpid", "imp_id", "tagid", F.col("d")["id"].alias("deal_id"),
                F.col("d")["bidfloor"].alias("bidfloor"))


def run_request_deals(spark: SparkSession, root: str) -> DataFrame:
    return request_deals(LogFolder(spark, root).ingested("openrtb_requests"))


def deal_bids_below_floor(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Bids on deal impressions priced below the lowest floor offered for the impression."""
    floors = (request_deals(requests).groupBy("request_id", "imp_id")
              .agg(F.min("bidfloor").alias("floor")))
    bids = (good_rows(responses).select("request_id", "tpid", F.explode("bids").alias("b"))
            .select("request_id", "tpid", F.col("b")["impid"].alias("impid"), F.col("b")["price"].alias("price")))
    joined = bids.join(floors, (bids["request_id"] == floors["request_id"]) & (bids["impid"] == floors["imp_id"]))
    return joined.where(F.col("price") < F.col("floor")).select(
        bids["request_id"], "tpid", "impid", "price", "floor")


def run_deal_bids_below_floor(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return deal_bids_below_floor(logs.ingested("openrtb_requests"), logs.ingested("openrtb_responses"))


def offers_deal(deal_id: str):
    """Request predicate: some impression lists the deal (exact id)."""
    return F.exists("impressions", lambda i: F.exists(i["deals"], lambda d: d["id"] == F.lit(deal_id)))


def deal_report(requests: DataFrame, responses: DataFrame, notifications: DataFrame,
                deal_id: str = DEAL_ID, partner: int = DEAL_PARTNER) -> DataFrame:
    """A partner's deal requests with its responses and any notification, flattened.

    ``bid_type`` is ``NB`` for an HTTP-status response, ``PD`` when the
    response names the deal and ``OA`` (open auction) otherwise.  A missing
    bid gives price 0 and empty texts.
    """
    req = (good_rows(requests).where((F.col("tpid") == partner) & offers_deal(deal_id))
           .select("request_id", "impression_id", "publisher_id", "site_id",
                   F.get(F.col("impressions"), 0)["tagid"].alias("slot_id"), "domain",
                   F.col("page").alias("page_url"), F.col("ref").alias("referrer")))
    resp = (good_rows(responses).where(F.col("tpid") == partner)
            .select("request_id", F.col("line").alias("response_line"), F.get(F.col("bids"), 0).alias("b")))
    notes = (good_rows(notifications).where(F.col("tpid") == partner)
             .select("request_id", "win", F.col("price").alias("notice_price"), F.col("reason").alias("lose_reason")))
    joined = req.join(resp, "request_id").join(notes, "request_id", "left")
    b = F.col("b")
    return joined.select(
        "request_id", "impression_id", "publisher_id", "site_id", "slot_id", "domain", "page_url", "referrer",
        bid_type("response_line", deal_id).alias("bid_type"),
        F.coalesce(b["price"], F.lit(0).cast("decimal(18,7)")).alias("bid"),
        F.coalesce(F.get(b["adomain"], 0), F.lit("")).alias("adomain"),
        F.coalesce(b["avn"], F.lit("")).alias("avn"),
        F.coalesce(b["crid"], F.lit("")).alias("crid"),
        "win", F.col("notice_price").alias("price"), "lose_reason")


def write_deal_report(report: DataFrame, path: str) -> None:
    """CSV with a header; values holding commas or quotes are quoted."""
    write_report(report, path, sep=",")


def run_deal_report(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return deal_report(logs.ingested("openrtb_requests"), logs.ingested("openrtb_responses"),
                       logs.ingested("openrtb_notifications"))


def deal_auctions(requests: DataFrame, deal_id: str = DEAL_ID) -> DataFrame:
    """Distinct auctions whose request (any partner) offers the deal."""
    return good_rows(requests).where(offers_deal(deal_id)).select("auction_id").distinct()


def deal_competition(requests: DataFrame, bids: DataFrame, deal_id: str = DEAL_ID,
                     partner: int = DEAL_PARTNER) -> DataFrame:
    """Per deal auction: the partner's OpenRTB bid beside other partners' native and exchange bids."""
    auctions = deal_auctions(requests, deal_id)
    chosen = (bids.where((F.col("status") == "bid") & (
        ((F.col("partner") == partner) & (F.col("format") == "openrtb"))
        | ((F.col("partner") != partner) & F.col("format").isin("native", "exchange"))))
        .join(auctions, "auction_id", "left_semi")
        .select("auction_id", "partner", "format", "price").distinct())
    listed = chosen.groupBy("auction_id").agg(
        F.array_sort(F.collect_list(F.struct("partner", "price", "format"))).alias("listed"))
    out = auctions.join(listed, "auction_id", "left")
    return out.select(
        "auction_id", auction_time("auction_id").alias("auction_time"),
        F.transform(F.coalesce("listed", F.array().cast("array<struct<partner:int,price:decimal(18,7),format:string>>")),
                    lambda s: F.struct(s["partner"].alias("partner"), s["format"].alias("format"),
                                       s["price"].alias("price"))).alias("bids"))


def write_deal_competition(competition: DataFrame, path: str) -> None:
    text = F.concat_ws("\t", "auction_id", F.col("auction_time").cast("string"),
                       F.array_join(F.transform("bids", lambda b: F.concat_ws(
                           ":", b["partner"].cast("string"), b["format"], b["price"].cast("string"))), ","))
    write_lines(competition.select(text.alias("line")), path, col="line")


def run_deal_competition(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return deal_competition(logs.ingested("openrtb_requests"), bids_from_folder(logs, EXCHANGE_PARTNER))


def deal_competition_notifications(requests: DataFrame, openrtb_notifications: DataFrame,
                                   native_notifications: DataFrame, deal_id: str = DEAL_ID) -> DataFrame:
    """Every win/loss notification of the auctions that offered the deal."""
    auctions = deal_auctions(requests, deal_id)
    ortb = good_rows(openrtb_notifications).select(
        "auction_id", F.lit("openrtb").alias("format"), F.col("tpid").alias("partner"), "win", "price")
    native = good_rows(native_notifications).select(
        F.substring("request_id", 1, 20).alias("auction_id"), F.lit("native").alias("format"),
        "partner", "win", "price")
    return ortb.unionByName(native).join(auctions, "auction_id", "left_semi")


def run_deal_competition_notifications(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return deal_competition_notifications(logs.ingested("openrtb_requests"),
                                          logs.ingested("openrtb_notifications"),
                                          logs.ingested("native_notifications"))


def private_market_traffic(requests: DataFrame, responses: DataFrame, partner: int = DEAL_PARTNER,
                           term: str = "pmp") -> DataFrame:
    """A partner's requests mentioning private-market deals, and the responses to them."""
    req = good_rows(requests).where((F.col("tpid") == partner) & F.col("line").contains(term)) \
        .select(F.lit("request").alias("kind"), "request_id", "line")
    resp = (good_rows(responses)
            .join(req.select("request_id").distinct(), "request_id", "left_semi")
            .select(F.lit("response").alias("kind"), "request_id", "line"))
    return req.unionByName(resp)


def write_private_market_traffic(traffic: DataFrame, folder: str) -> None:
    """Requests and responses to separate folders (``kind=request``, ``kind=response``)."""
    write_by_key(traffic.select("kind", "line"), folder, "kind", col="line")


def private_market_counts(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


def run_private_market_traffic(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return private_market_traffic(logs.ingested("openrtb_requests"), logs.ingested("openrtb_responses"))


def deal_bids_at_price(responses: DataFrame, deal_id: str = DEAL_ID, low: str = PRICE_LOW,
                       high: str = PRICE_HIGH) -> DataFrame:
    """Bids of responses naming the deal whose price lies in ``[low, high)`` (decimals)."""
    rows = good_rows(responses).where(F.col("line").contains(deal_id))
    bids = rows.select("impression_id", "request_id", F.explode("bids").alias("b"))
    price = F.col("b")["price"]
    return bids.where((price >= F.lit(low).cast("decimal(18,7)")) & (price < F.lit(high).cast("decimal(18,7)"))) \
        .select("impression_id", "request_id", price.alias("price"))


def run_deal_bids_at_price(spark: SparkSession, root: str) -> DataFrame:
    return deal_bids_at_price(LogFolder(spark, root).ingested("openrtb_responses"))


# Expected-result SQL for the tests (DuckDB, tables as views under their names).
_GOOD_REQUESTS = """
  SELECT line, json_extract_string(line, '$.request.id') AS request_id,
         TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) AS tpid
  FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_requests-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
    AND json_extract_string(line, '$.request.id') IS NOT NULL
"""

_GOOD_RESPONSES = """
  SELECT line, coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id'))
           AS request_id, TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) AS tpid
  FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_responses-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
    AND coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id')) IS NOT NULL
"""

REQUEST_DEALS_SQL = f"""
WITH imps AS (SELECT request_id, tpid, unnest(json_extract(line, '$.request.imp[*]')) AS imp
              FROM ({_GOOD_REQUESTS})),
deals AS (SELECT request_id, tpid, json_extract_string(imp, '$.id') AS imp_id,
                 json_extract_string(imp, '$.tagid') AS tagid, unnest(json_extract(imp, '$.pmp.deals[*]')) AS d
          FROM imps)
SELECT request_id, tpid, imp_id, tagid, json_extract_string(d, '$.id') AS deal_id,
       TRY_CAST(json_extract_string(d, '$.bidfloor') AS DECIMAL(18,7)) AS bidfloor
FROM deals
"""

DEAL_BIDS_AT_PRICE_SQL = f"""
WITH b AS (SELECT request_id, unnest(json_extract(line, '$.response.seatbid[*].bid[*]')) AS bid
           FROM ({_GOOD_RESPONSES}) WHERE contains(line, 'dl-1a2b-north'))
SELECT left(request_id, 18) AS impression_id, request_id,
       TRY_CAST(json_extract_string(bid, '$.price') AS DECIMAL(18,7)) AS price
FROM b
WHERE TRY_CAST(json_extract_string(bid, '$.price') AS DECIMAL(18,7)) >= 1.0
  AND TRY_CAST(json_extract_string(bid, '$.price') AS DECIMAL(18,7)) < 2.0
"""

PRIVATE_MARKET_TRAFFIC_SQL = f"""
WITH req AS (SELECT request_id, line FROM ({_GOOD_REQUESTS}) WHERE tpid = 38 AND contains(line, 'pmp'))
SELECT 'request' AS kind, request_id, line FROM req
UNION ALL
SELECT 'response', request_id, line FROM ({_GOOD_RESPONSES})
WHERE request_id IN (SELECT request_id FROM req)
"""

DEAL_BIDS_BELOW_FLOOR_SQL = f"""
WITH floors AS (SELECT request_id, imp_id, MIN(bidfloor) AS floor FROM ({REQUEST_DEALS_SQL}) GROUP BY 1, 2),
bids AS (SELECT request_id, tpid, unnest(json_extract(line, '$.response.seatbid[*].bid[*]')) AS b
         FROM ({_GOOD_RESPONSES}))
SELECT bids.request_id, tpid, json_extract_string(b, '$.impid') AS impid,
       TRY_CAST(json_extract_string(b, '$.price') AS DECIMAL(18,7)) AS price, floor
FROM bids JOIN floors ON bids.request_id = floors.request_id AND json_extract_string(b, '$.impid') = floors.imp_id
WHERE TRY_CAST(json_extract_string(b, '$.price') AS DECIMAL(18,7)) < floor
"""

_DEAL_AUCTIONS = f"""
  SELECT DISTINCT left(request_id, 20) AS auction_id FROM ({_GOOD_REQUESTS})
  WHERE list_contains(json_extract_string(line, '$.request.imp[*].pmp.deals[*].id'), 'dl-1a2b-north')
"""

_ORTB_NOTICES = """
  SELECT tpid, unnest(notices) AS n FROM (
    SELECT TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) AS tpid,
           json_extract(line, '$.notifications.notifications[*]') AS notices
    FROM openrtb_log
    WHERE starts_with(source_file, 'openrtb_notifications-') AND json_valid(line) AND starts_with(ltrim(line), '{')
      AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
      AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL)
  WHERE len(notices) > 0
"""


DEAL_COMPETITION_NOTIFICATIONS_SQL = f"""
SELECT * FROM (
  SELECT left(json_extract_string(n, '$.id'), 20) AS auction_id, 'openrtb' AS format, tpid AS partner,
         CASE json_extract_string(n, '$.win') WHEN 'true' THEN true WHEN 'false' THEN false END AS win,
         TRY_CAST(json_extract_string(n, '$.p') AS DECIMAL(18,7)) AS price
  FROM ({_ORTB_NOTICES})
  UNION ALL
  SELECT left(request_id, 20), 'native', partner, win, price FROM ({NATIVE_NOTIFICATIONS_SQL}))
WHERE auction_id IN (SELECT auction_id FROM ({_DEAL_AUCTIONS}))
"""

DEAL_REPORT_SQL = f"""
WITH req AS (
  SELECT request_id, left(request_id, 18) AS impression_id,
         json_extract_string(line, '$.request.site.publisher.id') AS publisher_id,
         json_extract_string(line, '$.request.site.id') AS site_id,
         json_extract_string(line, '$.request.imp[0].tagid') AS slot_id,
         json_extract_string(line, '$.request.site.domain') AS domain,
         json_extract_string(line, '$.request.site.page') AS page_url,
         json_extract_string(line, '$.request.site.ref') AS referrer
  FROM ({_GOOD_REQUESTS})
  WHERE tpid = 38 AND list_contains(json_extract_string(line, '$.request.imp[*].pmp.deals[*].id'), 'dl-1a2b-north')),
resp AS (
  SELECT request_id, line, json_extract(line, '$.response.seatbid[*].bid[*]')[1] AS b
  FROM ({_GOOD_RESPONSES}) WHERE tpid = 38),
notes AS (
  SELECT json_extract_string(n, '$.id') AS request_id,
         CASE json_extract_string(n, '$.win') WHEN 'true' THEN true WHEN 'false' THEN false END AS win,
         TRY_CAST(json_extract_string(n, '$.p') AS DECIMAL(18,7)) AS price, json_extract_string(n, '$.r') AS lose_reason
  FROM ({_ORTB_NOTICES}) WHERE tpid = 38)
SELECT req.request_id, impression_id, publisher_id, site_id, slot_id, domain, page_url, referrer,
       CASE WHEN contains(resp.line, 'http-status') THEN 'NB' WHEN contains(resp.line, 'dl-1a2b-north') THEN 'PD'
            ELSE 'OA' END AS bid_type,
       coalesce(TRY_CAST(json_extract_string(b, '$.price') AS DECIMAL(18,7)), 0) AS bid,
       coalesce(json_extract_string(b, '$.adomain[0]'), '') AS adomain,
       coalesce(json_extract_string(b, '$.ext.avn'), '') AS avn, coalesce(json_extract_string(b, '$.crid'), '') AS crid,
       notes.win, notes.price, notes.lose_reason
FROM req JOIN resp ON req.request_id = resp.request_id LEFT JOIN notes ON notes.request_id = req.request_id
"""

DEAL_COMPETITION_SQL = f"""
WITH nb AS ({NORMALISED_BIDS_SQL}),
a AS ({_DEAL_AUCTIONS}),
chosen AS (
  SELECT DISTINCT auction_id, partner, format, price FROM nb
  WHERE status = 'bid' AND ((partner = 38 AND format = 'openrtb')
                            OR (partner <> 38 AND format IN ('native', 'exchange')))
    AND auction_id IN (SELECT auction_id FROM a)),
listed AS (SELECT auction_id, list({{'partner': partner, 'format': format, 'price': price}}
                                   ORDER BY partner, price, format) AS bids
           FROM chosen GROUP BY auction_id)
SELECT a.auction_id,
       CASE WHEN regexp_matches(a.auction_id, '^[0-9]{{20}}')
            THEN epoch_ms(CAST(substr(a.auction_id, 6, 13) AS BIGINT)) END AS auction_time,
       coalesce(listed.bids, []) AS bids
FROM a LEFT JOIN listed USING (auction_id)
"""
