"""Whole-log jobs: volumes, file catalogue, duplicates, schema drift, word counts and SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import family_of_file
from bidtrail.ingest import INGEST_JOBS
from bidtrail.plans.landing import landed_tables
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.logs import FAMILY_TABLE, LOG_TABLES, all_log_lines, with_file_parts
from bidtrail.sources.storage import shared_folder

JSON_FAMILIES = ["openrtb_requests", "openrtb_responses", "openrtb_notifications", "ssp_responses", "ih_access"]


def word_count(lines: DataFrame) -> DataFrame:
    """Tokens split on single spaces, case-sensitive.

    Leading and inner empty tokens count as the empty word, trailing ones do
    not, and an empty line gives one empty word (Java ``String.split``).
    """
    line = F.col("line")
    trimmed = F.rtrim(line)
    words = (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ")))
    return lines.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(LogFolder(spark, root).log("tracking_log"))


def log_volume(lines: DataFrame) -> DataFrame:
    """Rows per table and family (input has ``table_name, line, source_file``)."""
    return (lines.select("table_name", family_of_file("source_file").alias("family"))
            .groupBy("table_name", "family").agg(F.count(F.lit(1)).alias("lines")))


def run_log_volume(spark: SparkSession, root: str) -> DataFrame:
    return log_volume(all_log_lines(spark, root))


def archive_inventory(lines: DataFrame) -> DataFrame:
    """Rotated files with their name parts, line count and byte count (UTF-8 plus newline)."""
    per_file = lines.groupBy("table_name", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
    return with_file_parts(per_file).select("table_name", "source_file", "family", "handler", "instance",
                                            "log_date", "rotation", "lines", "bytes")


def run_archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    return archive_inventory(all_log_lines(spark, root))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines occurring two or more times in the same file, with their number of copies.

    Copies are first counted by a 64-bit hash of the line, which shuffles only
    small rows; lines whose hash group has two or more rows (duplicates and
    the rare hash collision) are then counted exactly by their text.
    """
    hashed = lines.select("table_name", "source_file", "line", F.xxhash64("line").alias("_h"))
    candidates = (hashed.groupBy("table_name", "source_file", "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= 2).drop("_n"))
    repeated = hashed.join(candidates, ["table_name", "source_file", "_h"], "left_semi")
    return (repeated.groupBy("table_name", "source_file", "line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def run_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines(all_log_lines(spark, root))


ITEM_TYPE = "array<struct<path:string,v:variant>>"


def _as_object(value):
    """The members of a VARIANT object as a map, null for any other value (a string stays a string)."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _members(item):
    """``(path, child objects)`` of each member of one JSON object item.

    Values stay VARIANT from the single parse of the line, so no level
    re-serialises or re-parses its subtree; a repeated key keeps its last value.
    """
    def member(entry):
        key, value = entry["key"], entry["value"]
        elements = F.try_variant_get(value, "$", "array<variant>")
        objects = F.filter(elements, lambda e: _as_object(e).isNotNull())
        has_objects = F.coalesce(F.size(objects) > 0, F.lit(False))
        base = F.when(item["path"] == "", key).otherwise(F.concat(item["path"], F.lit("."), key))
        path = F.when(has_objects, F.concat(base, F.lit("[]"))).otherwise(base)
        children = (F.when(_as_object(value).isNotNull(), F.array(F.struct(path.alias("path"), value.alias("v"))))
                    .when(has_objects, F.transform(objects, lambda e: F.struct(path.alias("path"), e.alias("v"))))
                    .otherwise(F.array().cast(ITEM_TYPE)))
        return F.struct(path.alias("path"), children.alias("children"))
    return F.coalesce(F.transform(F.map_entries(_as_object(item["v"])), member),
                      F.array().cast(f"array<struct<path:string,children:{ITEM_TYPE}>>"))


def _nesting(line: Column) -> Column:
    """How deep the braces of a JSON text nest, those inside strings aside."""
    braces = F.regexp_extract_all(F.regexp_replace(line, r'"(?:[^"\\]|\\.)*+"', ""), F.lit("[{}]"), 0)
    return F.aggregate(braces, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda seen, brace: F.struct(
        (seen.now + F.when(brace == "{", 1).otherwise(-1)).alias("now"),
        F.greatest(seen.most, seen.now + F.when(brace == "{", 1).otherwise(0)).alias("most")), lambda seen: seen.most)


def _parsed_leniently(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``text`` as a VARIANT; an object that repeats a key keeps its last value instead of being refused.

    Spark reads this setting when the expression is made, so it is set for that moment only.
    """
    settings, key = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = settings.get(key)
    settings.set(key, "true")
    try:
        return df.withColumn(name, F.try_parse_json(text))
    finally:
        settings.set(key, before)


def json_field_inventory(lines: DataFrame, families=JSON_FAMILIES) -> DataFrame:
    """Every key path of the JSON families and the number of lines carrying it.

    Each line stays one row: it is parsed once into a VARIANT, and its
    objects are unfolded level by level with array expressions (members of
    each pending object, and the objects found inside them), so the plan is
    a chain of narrow projections ending in one aggregation of (family, path)
    counts, and only small rows are shuffled.  A member whose value is an
    array of objects gets ``[]`` and its elements are unfolded too; a string
    holding JSON text is a string, not an object.  One pass before tells how
    many levels the plan needs.
    """
    fam = family_of_file("source_file")
    rows = lines.select(fam.alias("family"), "line", F.lit(1).cast("bigint").alias("weight")) \
        .where(F.col("family").isin(list(families)))
    valid = rows.where(F.ltrim("line").startswith("{") & F.rtrim("line").endswith("}")
                       & F.json_object_keys("line").isNotNull())
    state = _parsed_leniently(valid, "line", "v").select(
                         "family", "weight", F.array(F.struct(F.lit("").alias("path"), "v")).alias("frontier"),
                         F.array().cast("array<string>").alias("paths"))
    depth = valid.agg(F.max(_nesting(F.col("line")))).first()[0] or 0
    for _ in range(depth):
        members = F.flatten(F.transform("frontier", _members))
        state = state.select("family", "weight", members.alias("m"), "paths").select(
            "family", "weight",
            F.flatten(F.transform("m", lambda x: x["children"])).alias("frontier"),
            F.concat("paths", F.transform("m", lambda x: x["path"])).alias("paths"))
    per_line = state.select("family", "weight", F.explode(F.array_distinct("paths")).alias("path"))
    return per_line.groupBy("family", "path").agg(F.sum("weight").cast("bigint").alias("lines"))


def run_json_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    return json_field_inventory(logs.log("openrtb_log").unionByName(logs.log("hit_log")))


def sql_over_logs(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each table as a temporary view and run a SQL query over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# Default query of the SQL job: response-time extremes per partner.
RESPONSE_TIMES_SQL = """
SELECT tpid AS partner, COUNT(*) AS responses, MAX(response_time) AS max_ms, MIN(response_time) AS min_ms
FROM openrtb_responses
GROUP BY tpid
"""


def family_views(logs: LogFolder, target: str) -> dict[str, DataFrame]:
    """The landed table of every family under the family's name, plus the raw tables."""
    views = landed_tables(logs, target)
    views.update({table: logs.log(table) for table in LOG_TABLES})
    return views


def run_sql_over_logs(spark: SparkSession, root: str, query: str = RESPONSE_TIMES_SQL) -> DataFrame:
    return sql_over_logs(spark, family_views(LogFolder(spark, root), shared_folder(spark, "landing", root)), query)


def reject_summary(logs: LogFolder) -> DataFrame:
    """Lines read, good rows and rejected lines of every ingestion job.

    Each family is reduced to one row before the union; a rejected line gives
    exactly one rejected row, so ``rejected`` counts lines.
    """
    out = None
    for family, job in INGEST_JOBS.items():
        rows = job(logs.log(FAMILY_TABLE[family]))
        counted = rows.agg(F.count(F.lit(1)).alias("_rows"),
                           F.count_if(F.col("reject_reason").isNull()).alias("good"),
                           F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
        if family == "openrtb_notifications":
            read = logs.log(FAMILY_TABLE[family]).where(F.col("source_file").startswith(family + "-")) \
                .agg(F.count(F.lit(1)).alias("lines"))
            counted = counted.crossJoin(read)
        else:
            counted = counted.withColumn("lines", F.col("_rows"))
        counted = counted.select(F.lit(family).alias("family"), F.col("lines").cast("bigint").alias("lines"),
                                 F.col("good").cast("bigint").alias("good"),
                                 F.col("rejected").cast("bigint").alias("rejected"))
        out = counted if out is None else out.unionByName(counted)
    return out


def run_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return reject_summary(LogFolder(spark, root))


# Expected-result SQL for the tests (DuckDB, tables as views under their names) for the whole-log jobs.
_ALL_LOG_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, line, source_file FROM {t}" for t in LOG_TABLES)

LOG_VOLUME_SQL = f"""
SELECT table_name, regexp_extract(source_file, '^(.*)-[A-Za-z]+[0-9]{{2}}--', 1) AS family,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM ({_ALL_LOG_LINES_SQL}) GROUP BY ALL
"""

DUPLICATE_LINES_SQL = f"""
SELECT table_name, source_file, line, CAST(COUNT(*) AS BIGINT) AS copies
FROM ({_ALL_LOG_LINES_SQL}) GROUP BY ALL HAVING COUNT(*) >= 2
"""

ARCHIVE_INVENTORY_SQL = f"""
SELECT table_name, source_file,
       regexp_extract(source_file, '^(.*)-[A-Za-z]+[0-9]{{2}}--', 1) AS family,
       regexp_extract(source_file, '^(.*)-([A-Za-z]+)([0-9]{{2}})--', 2) AS handler,
       CAST(regexp_extract(source_file, '^(.*)-([A-Za-z]+)([0-9]{{2}})--', 3) AS INTEGER) AS instance,
       CAST(regexp_extract(source_file, '--([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})--', 1) AS DATE) AS log_date,
       regexp_extract(source_file, '--[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}--(.*?)(\\.log\\.gz|\\.log)?$', 1) AS rotation,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(strlen(line) + 1) AS BIGINT) AS bytes
FROM ({_ALL_LOG_LINES_SQL}) GROUP BY table_name, source_file
"""

WORD_COUNT_SQL = """
SELECT word, CAST(COUNT(*) AS BIGINT) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM tracking_log)
GROUP BY word
"""


def _good_json(t: str) -> str:
    return f"(json_valid({t}) AND starts_with(ltrim({t}), '{{') AND ends_with(rtrim({t}), '}}'))"


def _when_json(t: str, rest: str) -> str:
    """``rest`` evaluated only for rows whose ``t`` is one JSON object (DuckDB's CASE is lazy, AND is not)."""
    return f"CASE WHEN {_good_json(t)} THEN ({rest}) ELSE false END"


def _bad_escape(t: str) -> str:
    return f"regexp_matches({t}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')"


def _time(t: str, fmt: str) -> str:
    return f"try_strptime({t}, '{fmt}') IS NOT NULL"


def _native_value(name: str, query: str) -> str:
    pieces = f"list_filter(string_split({query}, '&'), lambda x: x <> '')"
    hits = f"list_filter({pieces}, lambda x: split_part(x, '=', 1) = '{name}')"
    value = f"substr({hits}[1], instr({hits}[1], '=') + 1)"
    return f"(CASE WHEN len({hits}) = 1 AND contains({hits}[1], '=') AND {value} <> '' THEN {value} END)"


_PAIRS = "regexp_extract(line, '\\[([^\\]]*)\\]', 1)"


def _error_value(name: str) -> str:
    value = f"regexp_extract({_PAIRS}, '(?:^|, ){name}=(.*?)(?:, |$)', 1)"
    return f"(CASE WHEN regexp_matches({_PAIRS}, '(^|, ){name}=') AND {value} <> 'null' THEN {value} END)"


def _exchange_used(payload: str) -> str:
    """The request object of an exchange payload, after a leading error-5 object."""
    lead = "'^(\\{[^{}]*\\})\\s*,\\s*(\\{.*)$'"
    first = f"regexp_extract({payload}, {lead}, 1)"
    return (f"CASE WHEN regexp_matches({payload}, {lead}) AND CASE WHEN json_valid({first}) "
            f"THEN json_extract_string({first}, '$.request_error_id') = '5' ELSE false END "
            f"THEN regexp_extract({payload}, {lead}, 2) ELSE {payload} END")


_J1 = "regexp_extract(line, '^[^|]*\\|(.*)$', 1)"
_J2 = "regexp_extract(line, '^[^|]*\\|[^|]*\\|(.*)$', 1)"
_P3 = "regexp_extract(line, '^(.*?), (.*?), (.*)$', {})"
_P4 = "regexp_extract(line, '^(.*?), (.*?), (.*?), (.*)$', {})"
_OPT_TIME = _time("split_part(line, '|', 1)", "%Y-%m-%d %H:%M:%S,%g")
_JSON_TIME = "TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL"
_JSON_TPID = "TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL"
_NQ = _P3.format(3)
_EXCHANGE_PAYLOAD = "('{' || substr(line, instr(line, ', {') + 3))"
_PIXEL = "string_split(line, '|||')"
_FIRST = "string_split(line, ',')"
_PROFILE = "substr(line, instr(line, ': ') + 2)"
_USED = "(" + _exchange_used(_EXCHANGE_PAYLOAD) + ")"
_SHOW_FIELDS = ("regexp_matches(line, 'slotId=[0-9]') AND regexp_matches(line, 'advertId=[0-9]') "
                "AND regexp_matches(line, 'impressionId=''[^'']*''') "
                "AND regexp_matches(line, 'queryString=''(?:[^'']*[&?])?cst=-?[0-9]')")

# Good-row rule of each family, over the raw ``line``.
_GOOD_RULES = {
    "opt_responses": (f"contains(line, '|') AND {_OPT_TIME} AND "
                      + _when_json(_J1, f"json_type({_J1}, '$.impression_id') IN ('BIGINT', 'UBIGINT')")),
    "opt_notif": (f"regexp_matches(line, '^[^|]*\\|[^|]*\\|') AND {_OPT_TIME} AND split_part(line, '|', 2) <> '' "
                  f"AND {_good_json(_J2)}"),
    "opt_notif_error": (f"regexp_matches(line, '\\[[^\\]]*\\]') AND {_OPT_TIME} AND {_error_value('impressionId')} "
                        f"IS NOT NULL AND TRY_CAST({_error_value('winningPrice')} AS DECIMAL(18,7)) IS NOT NULL "
                        f"AND {_error_value('win')} IN ('true', 'false')"),
    "openrtb_requests": _when_json("line", f"{_JSON_TIME} AND {_JSON_TPID} "
                                   "AND json_extract_string(line, '$.request.id') IS NOT NULL"),
    "openrtb_responses": _when_json("line", f"{_JSON_TIME} AND {_JSON_TPID} AND coalesce("
                                    "json_extract_string(line, '$.requestId'), "
                                    "json_extract_string(line, '$.response.id')) IS NOT NULL"),
    "openrtb_notifications": _when_json("line", f"{_JSON_TIME} AND {_JSON_TPID} AND coalesce("
                                        "len(json_extract(line, '$.notifications.notifications[*]')), 0) > 0"),
    "ssp_responses": _when_json("line", f"{_JSON_TIME} AND json_extract_string(line, '$.requestId') IS NOT NULL"),
    "native_requests": (f"regexp_matches(line, '^(.*?), (.*?), (.*)$') AND {_P3.format(1)} <> '' "
                        f"AND TRY_CAST({_P3.format(2)} AS INTEGER) IS NOT NULL"),
    "native_responses": (f"regexp_matches(line, '^(.*?), (.*?), (.*?), (.*)$') "
                         f"AND TRY_CAST({_P4.format(2)} AS INTEGER) IS NOT NULL AND {_good_json(_P4.format(4))}"),
    "native_notifications": (f"regexp_matches(line, '^(.*?), (.*?), (.*)$') AND TRY_CAST({_P3.format(2)} AS INTEGER) "
                             f"IS NOT NULL AND " + " AND ".join(f"{_native_value(n, _NQ)} IS NOT NULL"
                                                               for n in ["iid", "uid", "tpuid", "t", "win", "p"])
                             + f" AND {_native_value('win', _NQ)} IN ('true', 'false') "
                             f"AND TRY_CAST({_native_value('p', _NQ)} AS DECIMAL(18,7)) IS NOT NULL"),
    "exchange_requests": f"contains(line, ', {{') AND {_good_json(_USED)}",
    "exchange_responses": (f"regexp_matches(line, '^(.*?), (.*?), (.*)$') AND "
                           + _when_json(_P3.format(3), f"json_extract_string({_P3.format(3)}, '$.no_bid') "
                                                       "IN ('true', 'false')")),
    "ih_access": _when_json("line", f"{_JSON_TIME} AND json_extract_string(line, '$.query') IS NOT NULL"),
    "show": f"{_time('substr(line, 1, 23)', '%Y-%m-%d %H:%M:%S,%g')} AND {_SHOW_FIELDS}",
    "rh_pixel": f"len({_PIXEL}) = 5 AND {_time(_PIXEL + '[1]', '%Y-%m-%d %H:%M:%S.%g')}",
    "first_hits": (f"len({_FIRST}) = 13 AND TRY_CAST({_FIRST}[3] AS BIGINT) IS NOT NULL "
                   f"AND NOT {_bad_escape(_FIRST + '[13]')}"),
    "counters": (f"len({_FIRST}) = 9 AND TRY_CAST({_FIRST}[7] AS INTEGER) IS NOT NULL "
                 f"AND TRY_CAST({_FIRST}[6] AS DECIMAL(18,7)) IS NOT NULL"),
    "profile": (f"contains(line, ': ') AND "
                + _when_json(_PROFILE, f"json_extract_string({_PROFILE}, '$.key') IS NOT NULL AND NOT coalesce("
                                       + _bad_escape(f"json_extract_string({_PROFILE}, '$.value')") + ", false)")),
}


def _reject_summary_sql() -> str:
    parts = []
    for family, rule in _GOOD_RULES.items():
        table = FAMILY_TABLE[family]
        good = ("SUM(CASE WHEN good THEN len(json_extract(line, '$.notifications.notifications[*]')) END)"
                if family == "openrtb_notifications" else "COUNT(*) FILTER (WHERE good)")
        parts.append(f"SELECT '{family}' AS family, CAST(COUNT(line) AS BIGINT) AS lines, "
                     f"CAST(coalesce({good}, 0) AS BIGINT) AS good, "
                     f"CAST(COUNT(line) FILTER (WHERE NOT good) AS BIGINT) AS rejected "
                     f"FROM (SELECT line, coalesce({rule}, false) AS good FROM {table} "
                     f"WHERE starts_with(source_file, '{family}-'))")
    return "\nUNION ALL\n".join(parts)


REJECT_SUMMARY_SQL = _reject_summary_sql()


def _land_logs_sql() -> str:
    parts = []
    for family, rule in _GOOD_RULES.items():
        good = ("coalesce(SUM(CASE WHEN good THEN len(json_extract(line, '$.notifications.notifications[*]')) END), 0)"
                if family == "openrtb_notifications" else "COUNT(*) FILTER (WHERE good)")
        parts.append(f"SELECT '{family}' AS family, "
                     "CAST(regexp_extract(source_file, '--([0-9]{4}-[0-9]{2}-[0-9]{2})--', 1) AS DATE) AS log_date, "
                     f"CAST({good} AS BIGINT) AS good_rows, CAST(COUNT(*) FILTER (WHERE NOT good) AS BIGINT) "
                     f"AS rejected_rows FROM (SELECT line, source_file, coalesce({rule}, false) AS good "
                     f"FROM {FAMILY_TABLE[family]} WHERE starts_with(source_file, '{family}-')) GROUP BY 1, 2")
    return "\nUNION ALL\n".join(parts)


# Rows per family and log date of the landed tables and their quarantine.
LAND_LOGS_SQL = _land_logs_sql()

# The default SQL job restated over the raw table: good OpenRTB responses per partner.
SQL_OVER_LOGS_SQL = """
SELECT CAST(json_extract_string(line, '$.tpid') AS INTEGER) AS partner, CAST(COUNT(*) AS BIGINT) AS responses,
       MAX(TRY_CAST(json_extract_string(line, '$.responseTime') AS INTEGER)) AS max_ms,
       MIN(TRY_CAST(json_extract_string(line, '$.responseTime') AS INTEGER)) AS min_ms
FROM openrtb_log
WHERE starts_with(source_file, 'openrtb_responses-')
  AND CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{') AND ends_with(rtrim(line), '}')
           THEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL
                AND TRY_CAST(json_extract_string(line, '$.tpid') AS INTEGER) IS NOT NULL
                AND coalesce(json_extract_string(line, '$.requestId'), json_extract_string(line, '$.response.id'))
                    IS NOT NULL
           ELSE false END
GROUP BY 1
"""

_MEMBER = "json_extract({o}, '$.\"' || replace({k}, '\"', '\\\\\"') || '\"')"
_OBJECT_ELEMENTS = "list_filter(json_extract({v}, '$[*]'), lambda e: json_type(e) = 'OBJECT')"
_ARRAY_SUFFIX = ("CASE WHEN json_type({v}) = 'ARRAY' AND len(" + _OBJECT_ELEMENTS + ") > 0 THEN '[]' ELSE '' END")

JSON_FIELD_INVENTORY_SQL = f"""
WITH RECURSIVE
src AS (
  SELECT regexp_extract(source_file, '^(.*)-[A-Za-z]+[0-9]{{2}}--', 1) AS family, line,
         row_number() OVER () AS rid
  FROM (SELECT line, source_file FROM openrtb_log UNION ALL SELECT line, source_file FROM hit_log)),
valid AS (
  SELECT * FROM src
  WHERE family IN ({", ".join(f"'{f}'" for f in JSON_FAMILIES)})
    AND CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') AND ends_with(rtrim(line), '}}')
             THEN json_type(line) = 'OBJECT' ELSE false END),
base AS (
  SELECT rid, family, k, {_MEMBER.format(o='line', k='k')} AS v
  FROM (SELECT rid, family, line, unnest(json_keys(line)) AS k FROM valid)),
m(rid, family, path, v) AS (
  SELECT rid, family, k || {_ARRAY_SUFFIX.format(v='v')}, v FROM base
  UNION ALL
  SELECT rid, family, path || '.' || k || {_ARRAY_SUFFIX.format(v='cv')}, cv
  FROM (SELECT rid, family, path, k, {_MEMBER.format(o='o', k='k')} AS cv
        FROM (SELECT rid, family, path, o, unnest(json_keys(o)) AS k
              FROM (SELECT rid, family, path,
                           unnest(CASE WHEN json_type(v) = 'OBJECT' THEN [v]
                                       WHEN json_type(v) = 'ARRAY' THEN {_OBJECT_ELEMENTS.format(v='v')}
                                       ELSE []::JSON[] END) AS o
                    FROM m))))
SELECT family, path, CAST(COUNT(DISTINCT rid) AS BIGINT) AS lines FROM m GROUP BY family, path
"""
