"""Ingestion jobs run over a folder of landed raw-log tables (all rows, rejects marked)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.sources.folder import LogFolder


def run_ingest_optimiser_responses(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("opt_responses")


def run_ingest_optimiser_notifications(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("opt_notif")


def run_ingest_notification_errors(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("opt_notif_error")


def run_ingest_openrtb_requests(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("openrtb_requests")


def run_ingest_openrtb_responses(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("openrtb_responses")


def run_ingest_openrtb_notifications(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("openrtb_notifications")


def run_ingest_supply_responses(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("ssp_responses")


def run_ingest_native_requests(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("native_requests")


def run_ingest_native_responses(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("native_responses")


def run_ingest_native_notifications(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("native_notifications")


def run_ingest_exchange_requests(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("exchange_requests")


def run_ingest_exchange_responses(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("exchange_responses")


def run_ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("ih_access")


def run_ingest_pixel_log(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("rh_pixel")


def run_ingest_first_hits(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("first_hits")


def run_ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("counters")


def run_ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("show")


def run_ingest_profile_targeting(spark: SparkSession, root: str) -> DataFrame:
    return LogFolder(spark, root).ingested("profile")


# Expected-result SQL for the tests (DuckDB, tables as views under their names); reject reasons use
# the same wording as the jobs.
INGEST_PIXEL_LOG_SQL = """
SELECT CASE WHEN r IS NULL THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') END AS time,
       CASE WHEN r IS NULL THEN f[2] END AS pixel_id, CASE WHEN r IS NULL THEN f[3] END AS referrer,
       CASE WHEN r IS NULL THEN f[4] END AS user_agent, CASE WHEN r IS NULL THEN f[5] END AS impression_id,
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file, f,
             CASE WHEN len(f) <> 5 THEN 'not five fields'
                  WHEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'bad time' END AS r
      FROM (SELECT line, source_file, string_split(line, '|||') AS f FROM tracking_log
            WHERE starts_with(source_file, 'rh_pixel-')))
"""

INGEST_COUNTERS_SQL = """
SELECT CASE WHEN r IS NULL THEN f[1] END AS slot_id, CASE WHEN r IS NULL THEN f[2] END AS advert_id,
       CASE WHEN r IS NULL THEN f[3] END AS time_text, CASE WHEN r IS NULL THEN f[4] END AS ip,
       CASE WHEN r IS NULL THEN f[5] END AS user_id,
       CASE WHEN r IS NULL THEN TRY_CAST(f[6] AS DECIMAL(18,7)) END AS cost, CASE WHEN r IS NULL THEN f[6] END AS cost_text,
       CASE WHEN r IS NULL THEN TRY_CAST(f[7] AS INTEGER) END AS type_id, CASE WHEN r IS NULL THEN f[8] END AS new_user,
       CASE WHEN r IS NULL THEN f[9] END AS impression_id, line, source_file, r AS reject_reason
FROM (SELECT line, source_file, f,
             CASE WHEN len(f) <> 9 THEN 'not nine fields'
                  WHEN TRY_CAST(f[7] AS INTEGER) IS NULL THEN 'type_id is not an integer'
                  WHEN TRY_CAST(f[6] AS DECIMAL(18,7)) IS NULL THEN 'cost is not a number' END AS r
      FROM (SELECT line, source_file, string_split(line, ',') AS f FROM tracking_log
            WHERE starts_with(source_file, 'counters-')))
"""

INGEST_NATIVE_REQUESTS_SQL = """
SELECT CASE WHEN r IS NULL THEN request_id END AS request_id, CASE WHEN r IS NULL THEN TRY_CAST(partner AS INTEGER) END
         AS partner,
       CASE WHEN r IS NULL THEN params END AS params, CASE WHEN r IS NULL THEN left(request_id, 18) END AS impression_id,
       CASE WHEN r IS NULL THEN left(request_id, 20) END AS auction_id, line, source_file, r AS reject_reason
FROM (SELECT *, CASE WHEN NOT ok THEN 'fewer than three fields' WHEN request_id = '' THEN 'empty request id'
                     WHEN TRY_CAST(partner AS INTEGER) IS NULL THEN 'partner is not an integer' END AS r
      FROM (SELECT line, source_file, regexp_matches(line, '^(.*?), (.*?), (.*)$') AS ok,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 1) AS request_id,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 2) AS partner,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 3) AS params
            FROM native_log WHERE starts_with(source_file, 'native_requests-')))
"""


def _typed(columns: list[tuple[str, str]]) -> str:
    """Typed columns, null on rejected rows."""
    return ", ".join(f"CASE WHEN r IS NULL THEN {expr} END AS {name}" for name, expr in columns)


def _valid_object(t: str) -> str:
    return f"(json_valid({t}) AND starts_with(ltrim({t}), '{{') AND ends_with(rtrim({t}), '}}'))"


def _json(t: str, path: str) -> str:
    """A JSON member as text, read only from valid objects."""
    return f"CASE WHEN {_valid_object(t)} THEN json_extract_string({t}, '{path}') END"


_NR = "regexp_extract(line, '^(.*?), (.*?), (.*?), (.*)$', {})"
_CPM = _json(_NR.format(4), "$.bid.cpm")

INGEST_NATIVE_RESPONSES_SQL = f"""
SELECT {_typed([("request_id", _NR.format(1)), ("partner", f"TRY_CAST({_NR.format(2)} AS INTEGER)"),
                ("price", f"CASE WHEN TRY_CAST({_CPM} AS DECIMAL(18,7)) IS NOT NULL "
                          f"THEN TRY_CAST({_CPM} AS DECIMAL(18,7)) END"),
                ("status", f"CASE WHEN {_CPM} IS NULL THEN 'no_bid' WHEN TRY_CAST({_CPM} AS DECIMAL(18,7)) "
                           "IS NOT NULL THEN 'bid' ELSE 'invalid' END"),
                ("impression_id", f"left({_NR.format(1)}, 18)"), ("auction_id", f"left({_NR.format(1)}, 20)")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT regexp_matches(line, '^(.*?), (.*?), (.*?), (.*)$') THEN 'fewer than four fields'
                  WHEN TRY_CAST({_NR.format(2)} AS INTEGER) IS NULL THEN 'partner is not an integer'
                  WHEN NOT {_valid_object(_NR.format(4))} THEN 'invalid json' END AS r
      FROM native_log WHERE starts_with(source_file, 'native_responses-'))
"""

_XR = "regexp_extract(line, '^(.*?), (.*?), (.*)$', {})"


def _strict(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


INGEST_EXCHANGE_RESPONSES_SQL = f"""
SELECT {_typed([("request_id", _XR.format(1)), ("no_bid", _strict(_json(_XR.format(3), '$.no_bid'))),
                ("price", f"TRY_CAST({_json(_XR.format(3), '$.bid')} AS DECIMAL(18,7))"),
                ("request_error", _strict(_json(_XR.format(3), '$.request_error'))),
                ("request_error_id", f"TRY_CAST({_json(_XR.format(3), '$.request_error_id')} AS INTEGER)"),
                ("impression_id", f"left({_XR.format(1)}, 18)"), ("auction_id", f"left({_XR.format(1)}, 20)")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT regexp_matches(line, '^(.*?), (.*?), (.*)$') THEN 'fewer than three fields'
                  WHEN NOT {_valid_object(_XR.format(3))} THEN 'invalid json'
                  WHEN ({_strict(_json(_XR.format(3), '$.no_bid'))}) IS NULL THEN 'no_bid absent' END AS r
      FROM exchange_log WHERE starts_with(source_file, 'exchange_responses-'))
"""

_SHOW = {
    "slot": ("slotId=([0-9]+)", "slotId=[0-9]"),
    "advert": ("advertId=([0-9]+)", "advertId=[0-9]"),
    "impression": ("impressionId='([^']*)'", "impressionId='[^']*'"),
    "cost": ("queryString='(?:[^']*[&?])?cst=(-?[0-9]+(?:\\.[0-9]+)?)", "queryString='(?:[^']*[&?])?cst=-?[0-9]"),
}


def _show(name: str, i: int) -> str:
    pattern = _SHOW[name][i].replace("'", "''")
    return f"regexp_extract(line, '{pattern}', 1)" if i == 0 else f"regexp_matches(line, '{pattern}')"


INGEST_DELIVERIES_SQL = f"""
SELECT {_typed([("log_time", "try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g')"),
                ("slot_id", _show("slot", 0)), ("advert_id", _show("advert", 0)),
                ("impression_id", _show("impression", 0)),
                ("cost", f"TRY_CAST({_show('cost', 0)} AS DECIMAL(18,7))")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') IS NULL THEN 'bad log time'
                  WHEN NOT {_show('slot', 1)} THEN 'missing slotId' WHEN NOT {_show('advert', 1)} THEN 'missing advertId'
                  WHEN NOT {_show('impression', 1)} THEN 'missing impressionId'
                  WHEN NOT {_show('cost', 1)} THEN 'missing cst' END AS r
      FROM tracking_log WHERE starts_with(source_file, 'show-'))
"""

_ON = "regexp_extract(line, '^[^|]*\\|[^|]*\\|(.*)$', 1)"

INGEST_OPTIMISER_NOTIFICATIONS_SQL = f"""
SELECT {_typed([("log_time", "try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g')"),
                ("impression_id", "split_part(line, '|', 2)"), ("iid", _json(_ON, '$.iid')),
                ("uid", _json(_ON, '$.uid')), ("advert_id", f"TRY_CAST({_json(_ON, '$.aid')} AS BIGINT)"),
                ("price", f"TRY_CAST({_json(_ON, '$.p')} AS DECIMAL(18,7))"), ("notice_time", _json(_ON, '$.time')),
                ("type", _json(_ON, '$.type')),
                ("win", f"CASE {_json(_ON, '$.type')} WHEN 'win' THEN true WHEN 'loss' THEN false END"),
                ("reason", _json(_ON, '$.r'))])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT regexp_matches(line, '^[^|]*\\|[^|]*\\|') THEN 'fewer than three fields'
                  WHEN try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NULL THEN 'bad log time'
                  WHEN split_part(line, '|', 2) = '' THEN 'empty impression id'
                  WHEN NOT {_valid_object(_ON)} THEN 'invalid json' END AS r
      FROM optimiser_log WHERE starts_with(source_file, 'opt_notif-'))
"""

INGEST_ACCESS_LOG_SQL = f"""
SELECT {_typed([("time", f"epoch_ms(TRY_CAST({_json('line', '$.time')} AS BIGINT))"), ("path", _json('line', '$.path')),
                ("ref", _json('line', '$.ref')), ("ua", _json('line', '$.ua')), ("query", _json('line', '$.query')),
                ("ip", _json('line', '$.ip')), ("data_uid", _json('line', '$.data.uid')),
                ("data_iid", _json('line', '$.data.iid')), ("data_iidx", _json('line', '$.data.iidx')),
                ("data_sid", f"TRY_CAST({_json('line', '$.data.sid')} AS BIGINT)"),
                ("iframe", _strict(_json('line', '$.data.iFrame'))),
                ("new_user", _strict(_json('line', '$.data.newUser')))])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT {_valid_object('line')} THEN 'invalid json'
                  WHEN TRY_CAST({_json('line', '$.time')} AS BIGINT) IS NULL THEN 'missing time'
                  WHEN {_json('line', '$.query')} IS NULL THEN 'missing query' END AS r
      FROM hit_log WHERE starts_with(source_file, 'ih_access-'))
"""

_EPAIRS = "regexp_extract(line, '\\[([^\\]]*)\\]', 1)"


def _named(name: str) -> str:
    value = f"regexp_extract({_EPAIRS}, '(?:^|, ){name}=(.*?)(?:, |$)', 1)"
    return f"(CASE WHEN regexp_matches({_EPAIRS}, '(^|, ){name}=') AND {value} <> 'null' THEN {value} END)"


INGEST_NOTIFICATION_ERRORS_SQL = f"""
SELECT {_typed([("log_time", "try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g')"),
                ("impression_id", _named('impressionId')), ("user_id", _named('userId')),
                ("winning_price", f"TRY_CAST({_named('winningPrice')} AS DECIMAL(18,7))"),
                ("win", _strict(_named('win'))), ("reason", _named('reason')),
                ("winning_advert_id", f"TRY_CAST({_named('winningAdvertId')} AS BIGINT)"),
                ("tpuid", _named('tpuid')), ("attempt", _strict(_named('attempt')))])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT regexp_matches(line, '\\[[^\\]]*\\]') THEN 'no bracketed field list'
                  WHEN try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NULL THEN 'bad log time'
                  WHEN {_named('impressionId')} IS NULL THEN 'missing impressionId'
                  WHEN TRY_CAST({_named('winningPrice')} AS DECIMAL(18,7)) IS NULL THEN 'winningPrice is not a number'
                  WHEN ({_strict(_named('win'))}) IS NULL THEN 'win is not true/false' END AS r
      FROM optimiser_log WHERE starts_with(source_file, 'opt_notif_error-'))
"""

_EX_PAYLOAD = "('{' || substr(line, instr(line, ', {') + 3))"
_EX_LEAD = "'^(\\{[^{}]*\\})\\s*,\\s*(\\{.*)$'"
_EX_USED = (f"(CASE WHEN regexp_matches({_EX_PAYLOAD}, {_EX_LEAD}) AND "
            f"CASE WHEN json_valid(regexp_extract({_EX_PAYLOAD}, {_EX_LEAD}, 1)) THEN json_extract_string("
            f"regexp_extract({_EX_PAYLOAD}, {_EX_LEAD}, 1), '$.request_error_id') = '5' ELSE false END "
            f"THEN regexp_extract({_EX_PAYLOAD}, {_EX_LEAD}, 2) ELSE {_EX_PAYLOAD} END)")
_EX_FIELDS = ["an_user_id", "ext_user_id", "ext_auction_id", "width", "height", "ad_format", "ext_pub_code",
              "ext_site_code", "ext_placement_code", "ip_address", "user_agent", "page_url"]

INGEST_EXCHANGE_REQUESTS_SQL = f"""
SELECT {_typed([("request_id", "substr(line, 1, instr(line, ', {') - 1)")]
               + [(f, _json('used', '$.' + f)) for f in _EX_FIELDS])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file, used,
             CASE WHEN NOT contains(line, ', {{') THEN 'no '', {{'' separator'
                  WHEN NOT {_valid_object('used')} THEN 'invalid json' END AS r
      FROM (SELECT line, source_file, CASE WHEN contains(line, ', {{') THEN {_EX_USED} END AS used
            FROM exchange_log WHERE starts_with(source_file, 'exchange_requests-')))
"""

_BAD_ESCAPE = "regexp_matches({}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')"
_FH = ["user_id", "impression_id", "time", "referrer_url", "agent_name", "agent_version", "agent_os", "source_ip",
       "iframe", "new_user", "slot_id", "request_uri", "query_string"]


def _first_hit_column(i: int, name: str) -> tuple[str, str]:
    if name == "time":
        return name, f"epoch_ms(TRY_CAST(f[{i + 1}] AS BIGINT))"
    if name == "query_string":
        return name, f"url_decode(replace(f[{i + 1}], '+', ' '))"
    return name, f"f[{i + 1}]"


INGEST_FIRST_HITS_SQL = f"""
SELECT {_typed([_first_hit_column(i, n) for i, n in enumerate(_FH)])}, line, source_file, r AS reject_reason
FROM (SELECT line, source_file, f,
             CASE WHEN len(f) <> 13 THEN 'not thirteen fields'
                  WHEN TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'time is not an integer'
                  WHEN {_BAD_ESCAPE.format('f[13]')} THEN 'invalid percent escape in query string' END AS r
      FROM (SELECT line, source_file, string_split(line, ',') AS f FROM tracking_log
            WHERE starts_with(source_file, 'first_hits-')))
"""

_PT = "substr(line, instr(line, ': ') + 2)"
_PT_VALUE = _json(_PT, "$.value")

INGEST_PROFILE_TARGETING_SQL = f"""
SELECT CASE WHEN r IS NULL THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') END AS log_time,
       {_typed([("user", _json(_PT, '$.uu')), ("publisher_id", _json(_PT, '$.publisherId')),
                ("slot_id", _json(_PT, '$.slotId')), ("key", _json(_PT, '$.key')),
                ("value", f"url_decode(replace({_PT_VALUE}, '+', ' '))")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT contains(line, ': ') THEN 'no '': '' separator'
                  WHEN NOT {_valid_object(_PT)} THEN 'invalid json'
                  WHEN {_json(_PT, '$.key')} IS NULL THEN 'missing key'
                  WHEN coalesce({_BAD_ESCAPE.format(_PT_VALUE)}, false) THEN 'value fails to decode' END AS r
      FROM tracking_log WHERE starts_with(source_file, 'profile-'))
"""


def _param(name: str) -> str:
    pieces = "list_filter(string_split(q, '&'), lambda x: x <> '')"
    hits = f"list_filter({pieces}, lambda x: split_part(x, '=', 1) = '{name}')"
    value = f"substr({hits}[1], instr({hits}[1], '=') + 1)"
    return f"(CASE WHEN len({hits}) = 1 AND contains({hits}[1], '=') AND {value} <> '' THEN {value} END)"


_NN_REQUIRED = ["iid", "uid", "tpuid", "t", "win", "p"]

INGEST_NATIVE_NOTIFICATIONS_SQL = f"""
SELECT {_typed([("request_id", "rid"), ("partner", "TRY_CAST(partner AS INTEGER)"), ("iid", _param('iid')),
                ("uid", _param('uid')), ("tpuid", _param('tpuid')), ("t", _param('t')), ("cid", _param('cid')),
                ("rid", _param('rid')), ("win", _strict(_param('win'))),
                ("price", f"TRY_CAST({_param('p')} AS DECIMAL(18,7))"), ("reason", _param('r'))])},
       line, source_file, r AS reject_reason
FROM (SELECT *, CASE WHEN NOT ok THEN 'fewer than three fields'
                     WHEN TRY_CAST(partner AS INTEGER) IS NULL THEN 'partner is not an integer'
                     {' '.join(f"WHEN {_param(n)} IS NULL THEN 'missing {n}'" for n in _NN_REQUIRED)}
                     WHEN ({_strict(_param('win'))}) IS NULL THEN 'win is not true/false'
                     WHEN TRY_CAST({_param('p')} AS DECIMAL(18,7)) IS NULL THEN 'p is not a number' END AS r
      FROM (SELECT line, source_file, regexp_matches(line, '^(.*?), (.*?), (.*)$') AS ok,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 1) AS rid,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 2) AS partner,
                   regexp_extract(line, '^(.*?), (.*?), (.*)$', 3) AS q
            FROM native_log WHERE starts_with(source_file, 'native_notifications-')))
"""

_OJ = "regexp_extract(line, '^[^|]*\\|(.*)$', 1)"
_BIDS = (f"coalesce(list_transform(CAST(CASE WHEN {_valid_object(_OJ)} THEN json_extract({_OJ}, '$.response.bids[*]') END "
         "AS JSON[]), lambda b: {'aid': TRY_CAST(json_extract_string(b, '$.aid') AS BIGINT), "
         "'ecpm': TRY_CAST(json_extract_string(b, '$.ecpm') AS DECIMAL(18,7)), "
         "'first_price': CASE json_extract_string(b, '$.firstPrice') WHEN 'true' THEN true "
         "WHEN 'false' THEN false END}), [])")

INGEST_OPTIMISER_RESPONSES_SQL = f"""
SELECT {_typed([("log_time", "try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g')"),
                ("impression_id", _json(_OJ, '$.impression_id')),
                ("time_remaining", f"TRY_CAST({_json(_OJ, '$.time_remaining')} AS INTEGER)"),
                ("timestamp_text", _json(_OJ, '$.timestamp')), ("response_iid", _json(_OJ, '$.response.iid')),
                ("bids", _BIDS), ("advert_ids", f"list_transform({_BIDS}, lambda b: b.aid)")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT contains(line, '|') THEN 'no ''|'' separator'
                  WHEN try_strptime(split_part(line, '|', 1), '%Y-%m-%d %H:%M:%S,%g') IS NULL THEN 'bad log time'
                  WHEN NOT {_valid_object(_OJ)} THEN 'invalid json'
                  WHEN CASE WHEN {_valid_object(_OJ)} THEN json_type({_OJ}, '$.impression_id') END
                       NOT IN ('BIGINT', 'UBIGINT') OR {_json(_OJ, '$.impression_id')} IS NULL
                  THEN 'missing or non-integer impression_id' END AS r
      FROM optimiser_log WHERE starts_with(source_file, 'opt_responses-'))
"""


def _j(path: str, t: str = "line") -> str:
    return f"json_extract_string({t}, '{path}')"


_ORTB_CHECKS = ("CASE WHEN NOT {valid} THEN 'invalid json' "
                "WHEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NULL THEN 'missing time' "
                "WHEN TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NULL THEN 'missing tpid' {more} END")

_SUPPLY_BIDS = ("coalesce(list_transform(CAST(json_extract(line, '$.response.seatbid[*].bid[*]') AS JSON[]), "
                "lambda b: {'impression_id': json_extract_string(b, '$.id'), 'impid': json_extract_string(b, '$.impid'), "
                "'price': TRY_CAST(json_extract_string(b, '$.price') AS DECIMAL(18,7)), "
                "'advert_id': json_extract_string(b, '$.adid')}), [])")

INGEST_SUPPLY_RESPONSES_SQL = f"""
SELECT {_typed([("time", f"epoch_ms(TRY_CAST({_j('$.time')} AS BIGINT))"), ("request_id", _j('$.requestId')),
                ("partner", _j('$.tpid')), ("http_status", f"TRY_CAST({_j('$.response.\"http-status\"')} AS INTEGER)"),
                ("response_id", _j('$.response.id')), ("bids", _SUPPLY_BIDS)])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             CASE WHEN NOT {_valid_object('line')} THEN 'invalid json'
                  WHEN TRY_CAST({_j('$.time')} AS BIGINT) IS NULL THEN 'missing time'
                  WHEN {_j('$.requestId')} IS NULL THEN 'missing requestId' END AS r
      FROM openrtb_log WHERE starts_with(source_file, 'ssp_responses-'))
"""

_RID = f"coalesce({_j('$.requestId')}, {_j('$.response.id')})"
_ORTB_BIDS = ("coalesce(list_transform(CAST(json_extract(line, '$.response.seatbid[*].bid[*]') AS JSON[]), "
              "lambda b: {'id': json_extract_string(b, '$.id'), 'impid': json_extract_string(b, '$.impid'), "
              "'price': TRY_CAST(json_extract_string(b, '$.price') AS DECIMAL(18,7)), "
              "'crid': json_extract_string(b, '$.crid'), "
              "'adomain': CASE WHEN json_type(b, '$.adomain') = 'ARRAY' THEN json_extract_string(b, '$.adomain[*]') END, "
              "'avn': json_extract_string(b, '$.ext.avn'), 'agn': json_extract_string(b, '$.ext.agn')}), [])")
_STATUS = f"TRY_CAST({_j('$.response.\"http-status\"')} AS INTEGER)"

INGEST_OPENRTB_RESPONSES_SQL = f"""
SELECT {_typed([("time", f"epoch_ms(TRY_CAST({_j('$.time')} AS BIGINT))"),
                ("tpid", f"TRY_CAST({_j('$.tpid')} AS INTEGER)"), ("request_id", _RID),
                ("impression_id", f"left({_RID}, 18)"), ("auction_id", f"left({_RID}, 20)"),
                ("response_time", f"TRY_CAST({_j('$.responseTime')} AS INTEGER)"), ("http_status", _STATUS),
                ("no_bid", f"coalesce({_STATUS} = 204, false) OR len({_ORTB_BIDS}) = 0"), ("bids", _ORTB_BIDS)])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             {_ORTB_CHECKS.format(valid=_valid_object('line'), more=f"WHEN {_RID} IS NULL THEN 'no request id'")} AS r
      FROM openrtb_log WHERE starts_with(source_file, 'openrtb_responses-'))
"""

_IMPRESSIONS = ("coalesce(list_transform(CAST(json_extract(line, '$.request.imp[*]') AS JSON[]), "
                "lambda i: {'id': json_extract_string(i, '$.id'), 'tagid': json_extract_string(i, '$.tagid'), "
                "'deals': coalesce(list_transform(CAST(json_extract(i, '$.pmp.deals[*]') AS JSON[]), "
                "lambda d: {'id': json_extract_string(d, '$.id'), "
                "'bidfloor': TRY_CAST(json_extract_string(d, '$.bidfloor') AS DECIMAL(18,7))}), [])}), [])")
_REQ_ID = _j("$.request.id")

INGEST_OPENRTB_REQUESTS_SQL = f"""
SELECT {_typed([("time", f"epoch_ms(TRY_CAST({_j('$.time')} AS BIGINT))"),
                ("tpid", f"TRY_CAST({_j('$.tpid')} AS INTEGER)"), ("request_id", _REQ_ID),
                ("impression_id", f"left({_REQ_ID}, 18)"), ("auction_id", f"left({_REQ_ID}, 20)"),
                ("impressions", _IMPRESSIONS), ("site_id", _j('$.request.site.id')),
                ("domain", _j('$.request.site.domain')), ("ref", _j('$.request.site.ref')),
                ("page", _j('$.request.site.page')), ("publisher_id", _j('$.request.site.publisher.id')),
                ("user_id", _j('$.request.user.id')), ("device_ip", _j('$.request.device.ip')),
                ("device_ua", _j('$.request.device.ua')), ("language", _j('$.request.device.language')),
                ("tmax", f"TRY_CAST(coalesce({_j('$.request.tmax')}, {_j('$.tmax')}) AS INTEGER)")])},
       line, source_file, r AS reject_reason
FROM (SELECT line, source_file,
             {_ORTB_CHECKS.format(valid=_valid_object('line'), more=f"WHEN {_REQ_ID} IS NULL THEN 'missing request.id'")}
               AS r
      FROM openrtb_log WHERE starts_with(source_file, 'openrtb_requests-'))
"""

_NOTICES = "CAST(json_extract(line, '$.notifications.notifications[*]') AS JSON[])"

INGEST_OPENRTB_NOTIFICATIONS_SQL = f"""
SELECT CASE WHEN r IS NULL THEN epoch_ms(TRY_CAST({_j('$.time')} AS BIGINT)) END AS time,
       CASE WHEN r IS NULL THEN TRY_CAST({_j('$.tpid')} AS INTEGER) END AS tpid,
       CAST(i AS INTEGER) AS notice_index,
       {_j('$.id', 'n')} AS request_id, left({_j('$.id', 'n')}, 18) AS impression_id,
       left({_j('$.id', 'n')}, 20) AS auction_id, {_j('$.impid', 'n')} AS impid, {_j('$.dealid', 'n')} AS deal_id,
       {_strict(_j('$.win', 'n'))} AS win, TRY_CAST({_j('$.p', 'n')} AS DECIMAL(18,7)) AS price,
       {_j('$.r', 'n')} AS reason, line, source_file, r AS reject_reason
FROM (SELECT *, CASE WHEN r IS NULL THEN notices[i + 1] END AS n
      FROM (SELECT *, unnest(CASE WHEN r IS NULL THEN range(len(notices)) ELSE [NULL::BIGINT] END) AS i
            FROM (SELECT line, source_file, r, CASE WHEN r IS NULL THEN {_NOTICES} END AS notices
                  FROM (SELECT line, source_file,
                               {_ORTB_CHECKS.format(valid=_valid_object('line'),
                                                    more=f"WHEN coalesce(len({_NOTICES}), 0) = 0 THEN 'no notices'")}
                                 AS r
                        FROM openrtb_log WHERE starts_with(source_file, 'openrtb_notifications-')))))
"""
