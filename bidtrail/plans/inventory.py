"""Inventory quality: rejected pages, blocked terms, and the site parameter of ad-server hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import device_class, url_decoded, ws_state, ws_value
from bidtrail.ingest.common import good_rows
from bidtrail.operators.aggregates import share_by
from bidtrail.operators.filters import contains_any, popup_by_query
from bidtrail.operators.keys import session_key
from bidtrail.sinks import write_grouped, write_lines
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.logs import family_lines

# Parameters of the inventory reports.
ERROR_ID = 8
BLOCKED_TERMS = ["warez", "spin-win", "free-crack", "xx-stream"]
SLOT_TOKEN = "T7BF05269"
MIN_SESSION_HITS = 5
OWN_DOMAIN = "adserver.example"
NO_WS_VALUE = "no ws value"
NO_WS_PARAM = "no ws param"


def rejected_request_payloads(requests: DataFrame, responses: DataFrame, error_id: int = ERROR_ID) -> DataFrame:
    """Exchange requests answered with the request error code (a number, so 8 never matches 18)."""
    failed = good_rows(responses).where(F.col("request_error_id") == error_id).select("request_id")
    return good_rows(requests).join(failed, "request_id")


def rejected_pages(requests: DataFrame, responses: DataFrame, error_id: int = ERROR_ID) -> DataFrame:
    """Distinct page URLs of the rejected requests, sorted by code point."""
    return (rejected_request_payloads(requests, responses, error_id)
            .where(F.col("page_url").isNotNull()).select("page_url").distinct().orderBy("page_url"))


def write_rejected_requests(requests: DataFrame, responses: DataFrame, path: str, error_id: int = ERROR_ID) -> None:
    write_lines(rejected_request_payloads(requests, responses, error_id), path, col="line")


def run_rejected_pages(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return rejected_pages(logs.ingested("exchange_requests"), logs.ingested("exchange_responses"))


def blocklisted_requests(exchange_lines: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Exchange request lines, parsed or not, holding any blocked term (literal, case-sensitive)."""
    return family_lines(exchange_lines, "exchange_requests").where(contains_any("line", terms)) \
        .select("line", "source_file")


def blocklist_counts(exchange_lines: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    rows = family_lines(exchange_lines, "exchange_requests")
    return rows.agg(F.count_if(contains_any("line", terms)).alias("matching"), F.count(F.lit(1)).alias("lines"))


def run_blocklisted_requests(spark: SparkSession, root: str) -> DataFrame:
    return blocklisted_requests(LogFolder(spark, root).log("exchange_log"))


def slot_hits(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """Good hits whose line holds the slot token, with session key and ``ws`` state."""
    return good_rows(hits).where(F.col("line").contains(slot_token)).select(
        "*", session_key().alias("session_key"), ws_state("query").alias("ws_state"))


def sessions(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """One row per session of the slot: hits, flag, device of the first hit, first and last time.

    Only partial aggregates are used (``count``, ``bool_or``, ``min_by``,
    ``min``, ``max``), so a session holding a large share of all hits is
    combined map-side and never gathered as a list.
    """
    rows = slot_hits(hits, slot_token)
    grouped = rows.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("hits"),
        F.bool_or(F.col("ws_state") != "absent").alias("_passes_ws"),
        F.bool_or(F.col("ws_state") == "set").alias("_has_value"),
        F.min_by("ua", F.struct("time", "line")).alias("_first_ua"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return grouped.select("session_key", "hits", (F.col("_passes_ws") & ~F.col("_has_value")).alias("flagged"),
                          device_class("_first_ua").alias("device"), "first_time", "last_time")


def sessions_missing_site(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """Flagged sessions (a ``ws`` parameter but never a value) per first-hit device."""
    flagged = sessions(hits, slot_token).where("flagged")
    return share_by(flagged, "device", count_name="sessions", pct_name="pct")


def long_session_count(hits: DataFrame, slot_token: str = SLOT_TOKEN, min_hits: int = MIN_SESSION_HITS) -> DataFrame:
    return sessions(hits, slot_token).agg(F.count_if(F.col("hits") >= min_hits).alias("long_sessions"))


def run_sessions_missing_site(spark: SparkSession, root: str) -> DataFrame:
    return sessions_missing_site(LogFolder(spark, root).ingested("ih_access"))


def long_flagged_sessions(hits: DataFrame, slot_token: str = SLOT_TOKEN,
                          min_hits: int = MIN_SESSION_HITS) -> DataFrame:
    """Flagged sessions with at least ``min_hits`` hits."""
    return (sessions(hits, slot_token).where(F.col("flagged") & (F.col("hits") >= min_hits))
            .select("session_key", "hits", "device", "first_time", "last_time"))


def write_long_flagged_sessions(hits: DataFrame, path: str, slot_token: str = SLOT_TOKEN,
                                min_hits: int = MIN_SESSION_HITS) -> None:
    """Each long flagged session key with its hit lines, written as sorted rows (no per-key list)."""
    keys = long_flagged_sessions(hits, slot_token, min_hits).select("session_key")
    lines = slot_hits(hits, slot_token).join(keys, "session_key", "left_semi").select("session_key", "line")
    write_grouped(lines, path, "session_key", ["line"])


def run_long_flagged_sessions(spark: SparkSession, root: str) -> DataFrame:
    return long_flagged_sessions(LogFolder(spark, root).ingested("ih_access"))


def decoded_ws(query) -> F.Column:
    """Decoded ``ws`` value (``+`` as space); kept undecoded when an escape is invalid."""
    raw = ws_value(query)
    return F.coalesce(url_decoded(raw), raw)


def site_param_funnel(hits: DataFrame, own_domain: str = OWN_DOMAIN) -> DataFrame:
    """All hits, pop-up impressions (by referrer), and those with, with valid and without ``ws``."""
    rows = good_rows(hits).select(
        (F.coalesce(F.col("path") == "/impr", F.lit(False))
         & F.coalesce(F.col("ref").contains("/pup"), F.lit(False))).alias("popup"),
        ws_state("query").alias("state"), decoded_ws("query").alias("site"))
    popup, state = F.col("popup"), F.col("state")
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(popup).alias("popup"),
        F.count_if(popup & state.isin("set", "empty")).alias("with_ws"),
        F.count_if(popup & (state == "set") & ~F.coalesce(F.col("site").contains(own_domain), F.lit(False)))
        .alias("valid_ws"),
        F.count_if(popup & (state == "absent")).alias("no_ws"))


def run_site_param_funnel(spark: SparkSession, root: str) -> DataFrame:
    return site_param_funnel(LogFolder(spark, root).ingested("ih_access"))


def no_site_user_agents(hits: DataFrame) -> DataFrame:
    """User agents of referrer-marked pop-up impressions without a ``ws`` parameter."""
    rows = good_rows(hits).where(
        F.coalesce(F.col("path") == "/impr", F.lit(False)) & F.coalesce(F.col("ref").contains("/pup"), F.lit(False))
        & (ws_state("query") == "absent"))
    return rows.groupBy(F.col("ua").alias("user_agent")).agg(F.count(F.lit(1)).alias("hits"))


def run_no_site_user_agents(spark: SparkSession, root: str) -> DataFrame:
    return no_site_user_agents(LogFolder(spark, root).ingested("ih_access"))


def slot_popups(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """Query-marked pop-up impressions of the slot (line holds the token)."""
    return good_rows(hits).where(
        F.col("line").contains(slot_token) & F.coalesce(F.col("path") == "/impr", F.lit(False))
        & F.coalesce(popup_by_query("query"), F.lit(False)))


def agents_missing_site(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """The slot's pop-up impressions lacking a ``ws`` value, per user agent, largest first."""
    rows = slot_popups(hits, slot_token).where(ws_state("query") != "set")
    return (rows.groupBy(F.col("ua").alias("user_agent")).agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.col("hits").desc(), F.col("user_agent").asc_nulls_first()))


def run_agents_missing_site(spark: SparkSession, root: str) -> DataFrame:
    return agents_missing_site(LogFolder(spark, root).ingested("ih_access"))


def slot_sites(hits: DataFrame, slot_token: str = SLOT_TOKEN) -> DataFrame:
    """Distinct decoded sites of the slot's pop-up impressions, with labels for empty and absent ``ws``."""
    state = ws_state("query")
    site = (F.when(state == "set", decoded_ws("query"))
            .when(state == "empty", F.lit(NO_WS_VALUE)).otherwise(F.lit(NO_WS_PARAM)))
    return slot_popups(hits, slot_token).select(site.alias("site")).distinct().orderBy("site")


def run_slot_sites(spark: SparkSession, root: str) -> DataFrame:
    return slot_sites(LogFolder(spark, root).ingested("ih_access"))


def device_share(hits: DataFrame) -> DataFrame:
    """Share of all hits by device class of the user agent."""
    rows = good_rows(hits).select(device_class("ua").alias("device"))
    return share_by(rows, "device", count_name="hits", pct_name="pct")


def run_device_share(spark: SparkSession, root: str) -> DataFrame:
    return device_share(LogFolder(spark, root).ingested("ih_access"))




# Expected-result SQL for the tests (DuckDB, tables as views under their names).
BLOCKLISTED_REQUESTS_SQL = """
SELECT line, source_file FROM exchange_log
WHERE starts_with(source_file, 'exchange_requests-')
  AND (contains(line, 'warez') OR contains(line, 'spin-win') OR contains(line, 'free-crack')
       OR contains(line, 'xx-stream'))
"""

DEVICE_SHARE_SQL = """
WITH h AS (
  SELECT json_extract_string(line, '$.ua') AS ua FROM hit_log
  WHERE starts_with(source_file, 'ih_access-') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
    AND json_extract_string(line, '$.query') IS NOT NULL),
d AS (
  SELECT CASE WHEN ua IS NULL THEN 'no user agent' WHEN contains(ua, 'iPad;') THEN 'iPad'
              WHEN contains(ua, 'iPhone;') THEN 'iPhone' WHEN contains(ua, 'Macintosh;') THEN 'Macintosh'
              WHEN contains(ua, 'Linux;') THEN 'Android' WHEN contains(ua, 'BB10;') THEN 'BB10'
              WHEN contains(ua, 'X11;') THEN 'X11' WHEN contains(ua, 'PlayStation') THEN 'PlayStation'
              WHEN contains(ua, 'Windows NT') THEN 'Windows' ELSE 'other user agents' END AS device
  FROM h),
c AS (SELECT device, COUNT(*) AS hits FROM d GROUP BY device)
SELECT device, CAST(hits AS BIGINT) AS hits, ((20000 * hits + t) // (2 * t)) / 100.0 AS pct
FROM c, (SELECT SUM(hits) AS t FROM c)
"""

_HITS_WS_SQL = """
  SELECT line, path, ref, ua, query, piece,
         CASE WHEN piece IS NULL THEN 'absent'
              WHEN NOT contains(piece, '=') OR substr(piece, instr(piece, '=') + 1) = '' THEN 'empty'
              ELSE 'set' END AS state,
         url_decode(replace(CASE WHEN contains(piece, '=') THEN substr(piece, instr(piece, '=') + 1) END, '+', ' '))
           AS site
  FROM (
    SELECT line, json_extract_string(line, '$.path') AS path, json_extract_string(line, '$.ref') AS ref,
           json_extract_string(line, '$.ua') AS ua, json_extract_string(line, '$.query') AS query,
           list_filter(string_split(json_extract_string(line, '$.query'), '&'),
                       lambda x: x <> '' AND split_part(x, '=', 1) = 'ws')[1] AS piece
    FROM hit_log
    WHERE starts_with(source_file, 'ih_access-') AND json_valid(line) AND starts_with(ltrim(line), '{')
      AND ends_with(rtrim(line), '}') AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
      AND json_extract_string(line, '$.query') IS NOT NULL)
"""

SITE_PARAM_FUNNEL_SQL = f"""
WITH h AS (SELECT *, coalesce(path = '/impr', false) AND coalesce(contains(ref, '/pup'), false) AS popup
           FROM ({_HITS_WS_SQL}))
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(COUNT(*) FILTER (WHERE popup) AS BIGINT) AS popup,
       CAST(COUNT(*) FILTER (WHERE popup AND state IN ('set', 'empty')) AS BIGINT) AS with_ws,
       CAST(COUNT(*) FILTER (WHERE popup AND state = 'set' AND NOT contains(site, 'adserver.example')) AS BIGINT)
         AS valid_ws,
       CAST(COUNT(*) FILTER (WHERE popup AND state = 'absent') AS BIGINT) AS no_ws
FROM h
"""

NO_SITE_USER_AGENTS_SQL = f"""
SELECT ua AS user_agent, CAST(COUNT(*) AS BIGINT) AS hits FROM ({_HITS_WS_SQL})
WHERE coalesce(path = '/impr', false) AND coalesce(contains(ref, '/pup'), false) AND state = 'absent'
GROUP BY ua
"""

_SLOT_POPUPS_SQL = f"""
  SELECT * FROM ({_HITS_WS_SQL})
  WHERE contains(line, 'T7BF05269') AND coalesce(path = '/impr', false)
    AND list_contains(string_split(query, '&'), 'pup=true')
"""

AGENTS_MISSING_SITE_SQL = f"""
SELECT ua AS user_agent, CAST(COUNT(*) AS BIGINT) AS hits FROM ({_SLOT_POPUPS_SQL})
WHERE state <> 'set' GROUP BY ua
"""

SLOT_SITES_SQL = f"""
SELECT DISTINCT CASE state WHEN 'set' THEN site WHEN 'empty' THEN 'no ws value' ELSE 'no ws param' END AS site
FROM ({_SLOT_POPUPS_SQL})
"""

_SESSIONS_SQL = f"""
  SELECT session_key, COUNT(*) AS hits,
         bool_or(state <> 'absent') AND NOT bool_or(state = 'set') AS flagged,
         arg_min_null(ua, (t, line)) AS first_ua, epoch_ms(MIN(t)) AS first_time, epoch_ms(MAX(t)) AS last_time
  FROM (SELECT *, TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS t,
               coalesce(json_extract_string(line, '$.data.iid'),
                        CASE WHEN contains(string_split(query, '&')[2], '=')
                             THEN substr(string_split(query, '&')[2], instr(string_split(query, '&')[2], '=') + 1)
                        END) AS session_key
        FROM ({_HITS_WS_SQL}) WHERE contains(line, 'T7BF05269'))
  GROUP BY session_key
"""

_DEVICE_OF_FIRST_UA = """
  CASE WHEN first_ua IS NULL THEN 'no user agent' WHEN contains(first_ua, 'iPad;') THEN 'iPad'
       WHEN contains(first_ua, 'iPhone;') THEN 'iPhone' WHEN contains(first_ua, 'Macintosh;') THEN 'Macintosh'
       WHEN contains(first_ua, 'Linux;') THEN 'Android' WHEN contains(first_ua, 'BB10;') THEN 'BB10'
       WHEN contains(first_ua, 'X11;') THEN 'X11' WHEN contains(first_ua, 'PlayStation') THEN 'PlayStation'
       WHEN contains(first_ua, 'Windows NT') THEN 'Windows' ELSE 'other user agents' END
"""

SESSIONS_MISSING_SITE_SQL = f"""
WITH c AS (SELECT {_DEVICE_OF_FIRST_UA} AS device, COUNT(*) AS sessions FROM ({_SESSIONS_SQL})
           WHERE flagged GROUP BY 1)
SELECT device, CAST(sessions AS BIGINT) AS sessions, ((20000 * sessions + t) // (2 * t)) / 100.0 AS pct
FROM c, (SELECT SUM(sessions) AS t FROM c)
"""

LONG_FLAGGED_SESSIONS_SQL = f"""
SELECT session_key, CAST(hits AS BIGINT) AS hits, {_DEVICE_OF_FIRST_UA} AS device, first_time, last_time
FROM ({_SESSIONS_SQL}) WHERE flagged AND hits >= 5
"""

_EXCHANGE_REQUESTS_SQL = """
  SELECT request_id, CASE WHEN regexp_matches(payload, '^(\\{[^{}]*\\})\\s*,\\s*(\\{.*)$')
                           AND json_extract_string(regexp_extract(payload, '^(\\{[^{}]*\\})\\s*,\\s*(\\{.*)$', 1),
                                                   '$.request_error_id') = '5'
                          THEN regexp_extract(payload, '^(\\{[^{}]*\\})\\s*,\\s*(\\{.*)$', 2) ELSE payload END AS used
  FROM (SELECT substr(line, 1, instr(line, ', {') - 1) AS request_id,
               '{' || substr(line, instr(line, ', {') + 3) AS payload
        FROM exchange_log WHERE starts_with(source_file, 'exchange_requests-') AND contains(line, ', {'))
"""

REJECTED_PAGES_SQL = f"""
WITH failed AS (
  SELECT regexp_extract(line, '^(.*?), (.*?), (.*)$', 1) AS request_id,
         regexp_extract(line, '^(.*?), (.*?), (.*)$', 3) AS payload
  FROM exchange_log
  WHERE starts_with(source_file, 'exchange_responses-') AND regexp_matches(line, '^(.*?), (.*?), (.*)$')),
bad AS (SELECT request_id FROM failed
        WHERE json_valid(payload) AND starts_with(ltrim(payload), '{{') AND ends_with(rtrim(payload), '}}')
          AND json_extract_string(payload, '$.no_bid') IN ('true', 'false')
          AND TRY_CAST(json_extract_string(payload, '$.request_error_id') AS INTEGER) = 8),
req AS (SELECT request_id, json_extract_string(used, '$.page_url') AS page_url FROM ({_EXCHANGE_REQUESTS_SQL})
        WHERE json_valid(used) AND starts_with(ltrim(used), '{{') AND ends_with(rtrim(used), '}}'))
SELECT DISTINCT page_url FROM req JOIN bad USING (request_id) WHERE page_url IS NOT NULL
"""
