"""OpenRTB and native traffic extracts: timelines, slots, traces and response times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import iso_millis_text, utc
from bidtrail.ingest.common import good_rows
from bidtrail.operators.filters import time_window
from bidtrail.sinks import write_by_key, write_lines
from bidtrail.sources.folder import LogFolder

VIDEO_TERM = '"video":'
TIMELINE_START = "2026-03-04 00:00:00"
TIMELINE_END = "2026-03-04 06:00:00"
SLOTS = [70000, 70007, 70017, 70045, 70199, 70500]
TRACE_USER = "100000000"
TRACE_IMPRESSION = "400001772409600000"
NATIVE_PARTNER = 40


def responses_for_requests(requests: DataFrame, responses: DataFrame, term: str = VIDEO_TERM) -> DataFrame:
    """Responses to the requests whose line holds ``term``; an inner join, so repeats multiply."""
    req = good_rows(requests).where(F.col("line").contains(term)).select("request_id")
    return good_rows(responses).select("request_id", "line").join(req, "request_id")


def run_responses_for_requests(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return responses_for_requests(logs.ingested("openrtb_requests"), logs.ingested("openrtb_responses"))


def _timeline(rows: DataFrame, start, end, columns) -> DataFrame:
    window = rows.where(time_window("time", start, end, closed="left"))
    out = window.select(iso_millis_text("time").alias("ts"), F.unix_millis("time").alias("millis"), *columns)
    return out.orderBy("millis", "id", *[c for c in out.columns if c not in ("millis", "id")])


def auction_timeline_requests(requests: DataFrame, start=TIMELINE_START, end=TIMELINE_END) -> DataFrame:
    """Requests of ``[start, end)`` in time order with user, publisher and site."""
    return _timeline(good_rows(requests), start, end,
                     [F.col("request_id").alias("id"), "user_id", "publisher_id", "site_id"])


def auction_timeline_responses(responses: DataFrame, start=TIMELINE_START, end=TIMELINE_END) -> DataFrame:
    """Responses of ``[start, end)`` in time order with the first bid's id and price."""
    first = F.get(F.col("bids"), 0)
    return _timeline(good_rows(responses), start, end,
                     [F.col("request_id").alias("id"), first["id"].alias("bid_id"), first["price"].alias("price")])


def timeline_counts(rows: DataFrame, start=TIMELINE_START, end=TIMELINE_END) -> DataFrame:
    """Rows before, inside and after the window, in one pass."""
    good = good_rows(rows)
    return good.agg(F.count_if(F.col("time") < utc(start)).alias("before"),
                    F.count_if(time_window("time", start, end, closed="left")).alias("inside"),
                    F.count_if(F.col("time") >= utc(end)).alias("after"))


def write_timeline(timeline: DataFrame, path: str) -> None:
    """Sorted rows as tab-separated lines (a global sort, written in order)."""
    write_lines(timeline, path)


def run_auction_timeline_requests(spark: SparkSession, root: str) -> DataFrame:
    return auction_timeline_requests(LogFolder(spark, root).ingested("openrtb_requests"))


def run_auction_timeline_responses(spark: SparkSession, root: str) -> DataFrame:
    return auction_timeline_responses(LogFolder(spark, root).ingested("openrtb_responses"))


def requests_by_slot(requests: DataFrame, slots: Sequence[int] = SLOTS) -> DataFrame:
    """Requests offering each listed slot (any impression's tagid, exact); zeros for unused slots.

    A request with two impressions on one slot counts once.  The slot list is
    a parameter of a few values, joined as a small literal table.
    """
    spark = requests.sparkSession
    wanted = spark.createDataFrame([(int(s), str(s)) for s in slots], "slot_id bigint, tagid string")
    offered = good_rows(requests).select(
        F.explode(F.array_distinct(F.transform("impressions", lambda i: i["tagid"]))).alias("tagid"))
    counted = offered.join(F.broadcast(wanted), "tagid").groupBy("slot_id").agg(F.count(F.lit(1)).alias("n"))
    return wanted.join(counted, "slot_id", "left").select(
        "slot_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("requests"))


def slot_request_lines(requests: DataFrame, slots: Sequence[int] = SLOTS) -> DataFrame:
    """``(slot_id, line)`` for each request offering a listed slot, for per-slot export."""
    tags = [str(s) for s in slots]
    rows = good_rows(requests).select(
        "line", F.explode(F.array_distinct(F.transform("impressions", lambda i: i["tagid"]))).alias("tagid"))
    return rows.where(F.col("tagid").isin(tags)).select(F.col("tagid").cast("bigint").alias("slot_id"), "line")


def write_requests_by_slot(requests: DataFrame, folder: str, slots: Sequence[int] = SLOTS) -> None:
    write_by_key(slot_request_lines(requests, slots), folder, "slot_id", col="line")


def run_requests_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_slot(LogFolder(spark, root).ingested("openrtb_requests"))


def trace_impression(openrtb_requests: DataFrame, native_requests: DataFrame, native_responses: DataFrame,
                     user_id: str = TRACE_USER, impression_id: str = TRACE_IMPRESSION) -> DataFrame:
    """One user's impression through OpenRTB requests, native requests and native responses."""
    seeds = good_rows(openrtb_requests).where(
        F.col("line").contains(user_id) & F.col("line").contains(impression_id))
    seed_ids = seeds.select("impression_id").distinct()
    user_param = F.col("params").rlike(r"uid=" + _regex_literal(user_id) + r"(&|$)")
    native_req = (good_rows(native_requests).where(user_param)
                  .join(seed_ids, "impression_id", "left_semi"))
    native_resp = good_rows(native_responses).join(seed_ids, "impression_id", "left_semi")
    return (seeds.select(F.lit("openrtb_request").alias("source"), "impression_id", "line")
            .unionByName(native_req.select(F.lit("native_request").alias("source"), "impression_id", "line"))
            .unionByName(native_resp.select(F.lit("native_response").alias("source"), "impression_id", "line")))


def _regex_literal(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def run_trace_impression(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return trace_impression(logs.ingested("openrtb_requests"), logs.ingested("native_requests"),
                            logs.ingested("native_responses"))


def partner_responses(responses: DataFrame, partner: int = NATIVE_PARTNER) -> DataFrame:
    """One partner's native responses, compared as a number (40 never matches 400)."""
    return good_rows(responses).where(F.col("partner") == partner).select("request_id", "line")


def run_partner_responses(spark: SparkSession, root: str) -> DataFrame:
    return partner_responses(LogFolder(spark, root).ingested("native_responses"))


def response_time_range(responses: DataFrame) -> DataFrame:
    """Slowest and fastest response time of each partner."""
    return (good_rows(responses).where(F.col("response_time").isNotNull())
            .groupBy(F.col("tpid").alias("partner"))
            .agg(F.max("response_time").alias("max_ms"), F.min("response_time").alias("min_ms")))


def partner_id_range(responses: DataFrame) -> DataFrame:
    """Smallest and largest partner id seen in the responses."""
    return good_rows(responses).agg(F.min("tpid").alias("min_partner"), F.max("tpid").alias("max_partner"))


def run_response_time_range(spark: SparkSession, root: str) -> DataFrame:
    return response_time_range(LogFolder(spark, root).ingested("openrtb_responses"))


def response_time_percentiles(responses: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile response time per partner, exactly.

    ``percentile_disc`` returns the smallest time whose cumulative share
    reaches the quantile, i.e. the time at rank ``ceil(q * n)``.  Spark keeps
    one count per distinct time and merges them map-side, so memory grows with
    the number of distinct millisecond values, not with the number of
    responses, and no partner's times are sorted in one task.
    """
    rows = good_rows(responses).where(F.col("response_time").isNotNull())
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return rows.groupBy(F.col("tpid").alias("partner")).agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY response_time)").cast("int").alias(name)
          for name, q in quantiles.items()])


def run_response_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return response_time_percentiles(LogFolder(spark, root).ingested("openrtb_responses"))


# Expected-result SQL for the tests (DuckDB, tables as views under their names).
PARTNER_RESPONSES_SQL = """
SELECT split_part(line, ', ', 1) AS request_id, line FROM native_log
WHERE starts_with(source_file, 'native_responses-')
  AND len(string_split(line, ', ')) >= 4
  AND TRY_CAST(split_part(line, ', ', 2) AS INTEGER) = 40
  AND json_valid(regexp_extract(line, '^[^,]*, [^,]*, [^,]*, (.*)$', 1))
  AND starts_with(regexp_extract(line, '^[^,]*, [^,]*, [^,]*, (.*)$', 1), '{')
"""

RESPONSE_TIME_RANGE_SQL = """
SELECT CAST(json_extract(line, '$.tpid') AS INTEGER) AS partner,
       CAST(MAX(CAST(json_extract(line, '$.responseTime') AS INTEGER)) AS INTEGER) AS max_ms,
       CAST(MIN(CAST(json_extract(line, '$.responseTime') AS INTEGER)) AS INTEGER) AS min_ms
FROM openrtb_log
WHERE starts_with(source_file, 'openrtb_responses-') AND json_valid(line) AND starts_with(line, '{')
  AND json_extract(line, '$.time') IS NOT NULL AND json_extract(line, '$.tpid') IS NOT NULL
  AND coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id')) IS NOT NULL
  AND json_extract(line, '$.responseTime') IS NOT NULL
GROUP BY 1
"""

REQUESTS_BY_SLOT_SQL = """
WITH r AS (
  SELECT list_distinct(json_extract_string(line, '$.request.imp[*].tagid')) AS tags
  FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_requests-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}')
    AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
    AND json_extract_string(line, '$.request.id') IS NOT NULL),
s AS (SELECT CAST(slot_id AS BIGINT) AS slot_id
      FROM (VALUES (70000), (70007), (70017), (70045), (70199), (70500)) v(slot_id))
SELECT s.slot_id, CAST(COUNT(r.tags) AS BIGINT) AS requests
FROM s LEFT JOIN r ON list_contains(r.tags, CAST(s.slot_id AS VARCHAR))
GROUP BY s.slot_id
"""

RESPONSES_FOR_REQUESTS_SQL = """
WITH req AS (
  SELECT json_extract_string(line, '$.request.id') AS request_id FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_requests-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
    AND json_extract_string(line, '$.request.id') IS NOT NULL AND contains(line, '"video":')),
resp AS (
  SELECT coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id'))
           AS request_id, line
  FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_responses-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL)
SELECT resp.request_id, resp.line FROM req JOIN resp ON req.request_id = resp.request_id
"""

_WINDOW = ("t >= epoch_ms(TIMESTAMP '2026-03-04 00:00:00') AND t < epoch_ms(TIMESTAMP '2026-03-04 06:00:00')")

AUCTION_TIMELINE_REQUESTS_SQL = f"""
SELECT strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS ts, t AS millis, id, user_id, publisher_id, site_id
FROM (SELECT TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS t,
             json_extract_string(line, '$.request.id') AS id, json_extract_string(line, '$.request.user.id') AS user_id,
             json_extract_string(line, '$.request.site.publisher.id') AS publisher_id,
             json_extract_string(line, '$.request.site.id') AS site_id
      FROM openrtb_log
      WHERE starts_with(source_file, 'openrtb_requests-') AND json_valid(line) AND starts_with(ltrim(line), '{{')
        AND ends_with(rtrim(line), '}}') AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
        AND json_extract_string(line, '$.request.id') IS NOT NULL)
WHERE {_WINDOW}
"""

AUCTION_TIMELINE_RESPONSES_SQL = f"""
SELECT strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS ts, t AS millis, id,
       json_extract_string(bids[1], '$.id') AS bid_id, TRY_CAST(json_extract_string(bids[1], '$.price') AS DECIMAL(18,7))
         AS price
FROM (SELECT TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS t,
             coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id')) AS id,
             json_extract(line, '$.response.seatbid[*].bid[*]') AS bids
      FROM openrtb_log
      WHERE starts_with(source_file, 'openrtb_responses-') AND json_valid(line) AND starts_with(ltrim(line), '{{')
        AND ends_with(rtrim(line), '}}') AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL)
WHERE id IS NOT NULL AND {_WINDOW}
"""

TRACE_IMPRESSION_SQL = """
WITH seeds AS (
  SELECT line, left(json_extract_string(line, '$.request.id'), 18) AS impression_id FROM openrtb_log
  WHERE starts_with(source_file, 'openrtb_requests-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
    AND json_extract_string(line, '$.request.id') IS NOT NULL
    AND contains(line, '100000000') AND contains(line, '400001772409600000')),
ids AS (SELECT DISTINCT impression_id FROM seeds),
nreq AS (
  SELECT line, regexp_extract(line, '^(.*?), (.*?), (.*)$', 1) AS request_id,
         regexp_extract(line, '^(.*?), (.*?), (.*)$', 3) AS params,
         TRY_CAST(regexp_extract(line, '^(.*?), (.*?), (.*)$', 2) AS INTEGER) AS partner
  FROM native_log WHERE starts_with(source_file, 'native_requests-') AND regexp_matches(line, '^(.*?), (.*?), (.*)$')),
nresp AS (
  SELECT line, regexp_extract(line, '^(.*?), (.*?), (.*?), (.*)$', 1) AS request_id,
         TRY_CAST(regexp_extract(line, '^(.*?), (.*?), (.*?), (.*)$', 2) AS INTEGER) AS partner,
         regexp_extract(line, '^(.*?), (.*?), (.*?), (.*)$', 4) AS payload
  FROM native_log
  WHERE starts_with(source_file, 'native_responses-') AND regexp_matches(line, '^(.*?), (.*?), (.*?), (.*)$'))
SELECT 'openrtb_request' AS source, impression_id, line FROM seeds
UNION ALL
SELECT 'native_request', left(request_id, 18), line FROM nreq
WHERE request_id <> '' AND partner IS NOT NULL AND regexp_matches(params, 'uid=100000000(&|$)')
  AND left(request_id, 18) IN (SELECT impression_id FROM ids)
UNION ALL
SELECT 'native_response', left(request_id, 18), line FROM nresp
WHERE partner IS NOT NULL AND json_valid(payload) AND starts_with(ltrim(payload), '{') AND ends_with(rtrim(payload), '}')
  AND left(request_id, 18) IN (SELECT impression_id FROM ids)
"""

# Ranks ceil(q * n) for q = 0.5, 0.95 and 0.99, in integer arithmetic.
RESPONSE_TIME_PERCENTILES_SQL = """
WITH v AS (
  SELECT line, json_valid(line) AND starts_with(ltrim(line), '{') AND ends_with(rtrim(line), '}') AS ok
  FROM openrtb_log WHERE starts_with(source_file, 'openrtb_responses-')),
g AS (
  SELECT CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) END AS partner,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.responseTime') AS INTEGER) END AS rt,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
                           AND coalesce(json_extract_string(line, '$.requestId'),
                                        json_extract_string(line, '$.response.id')) IS NOT NULL
              ELSE false END AS good
  FROM v),
r AS (SELECT partner, rt, row_number() OVER (PARTITION BY partner ORDER BY rt) AS k,
             COUNT(*) OVER (PARTITION BY partner) AS n
      FROM g WHERE good AND partner IS NOT NULL AND rt IS NOT NULL)
SELECT partner, CAST(MAX(n) AS BIGINT) AS responses,
       CAST(MAX(rt) FILTER (WHERE k = (n + 1) // 2) AS INTEGER) AS p50,
       CAST(MAX(rt) FILTER (WHERE k = (95 * n + 99) // 100) AS INTEGER) AS p95,
       CAST(MAX(rt) FILTER (WHERE k = (99 * n + 99) // 100) AS INTEGER) AS p99
FROM r GROUP BY partner
"""
