"""Audience and tracking: pixels, first hits, charged clicks and profile attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.ingest.common import good_rows
from bidtrail.operators.filters import contains_any
from bidtrail.sinks import write_report
from bidtrail.sources.folder import LogFolder

PIXEL_TEXT = "/rh/3/"
ID_PREFIX = "400"
SLOT_TEXTS = ["sid=T7BF05269", "sid=TE594C7CA"]
CHARGED_TYPES = [0, 2, 4, 9, 30, 31]
MAKE_KEY = "ads20"
MODEL_KEY = "ads21"
MISSING_MAKE = "missing car make"
OTHER_KEY_GROUP = "key"


def pixel_hit_counts(pixels: DataFrame, pixel: str = PIXEL_TEXT, id_prefix: str = ID_PREFIX) -> DataFrame:
    """All pixel hits, and those of the pixel whose impression id has the prefix."""
    rows = good_rows(pixels)
    matched = F.col("pixel_id").contains(pixel) & F.col("impression_id").startswith(id_prefix)
    return rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(matched).alias("matched"))


def run_pixel_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return pixel_hit_counts(LogFolder(spark, root).ingested("rh_pixel"))


def first_hit_targeting(first_hits: DataFrame, slot_texts: Sequence[str] = SLOT_TEXTS) -> DataFrame:
    """Profile-targeted (``pt=``) first hits of the slots, with the decoded request."""
    rows = good_rows(first_hits).where(contains_any("line", slot_texts) & F.col("line").contains("pt="))
    return rows.select("slot_id", "referrer_url",
                       F.concat_ws("/", "request_uri", "query_string").alias("request"))


def first_hit_counts(first_hits: DataFrame, slot_texts: Sequence[str] = SLOT_TEXTS) -> DataFrame:
    rows = good_rows(first_hits).where(contains_any("line", slot_texts))
    return rows.agg(F.count(F.lit(1)).alias("slot_lines"), F.count_if(F.col("line").contains("pt=")).alias("pt_lines"),
                    F.count_if(F.col("line").contains("pi=")).alias("pi_lines"))


def write_first_hit_targeting(targeting: DataFrame, path: str) -> None:
    write_report(targeting, path, sep="\t")


def run_first_hit_targeting(spark: SparkSession, root: str) -> DataFrame:
    return first_hit_targeting(LogFolder(spark, root).ingested("first_hits"))


def charged_clicks(counters: DataFrame, type_ids: Sequence[int] = CHARGED_TYPES) -> DataFrame:
    """Counter records of chargeable types whose cost, as a decimal, is not zero."""
    rows = good_rows(counters).where(F.col("type_id").isin(list(type_ids)) & (F.col("cost") != 0))
    return rows.select("slot_id", "advert_id", "time_text", "ip", "user_id", "cost", "type_id", "new_user",
                       "impression_id")


def run_charged_clicks(spark: SparkSession, root: str) -> DataFrame:
    return charged_clicks(LogFolder(spark, root).ingested("counters"))


def attribute_catalogue(profile: DataFrame, make_key: str = MAKE_KEY, model_key: str = MODEL_KEY) -> DataFrame:
    """Distinct models per car make, pairing the two keys per (user, publisher, slot).

    Each entity takes the smallest make and model value; an entity with only
    a model goes under ``missing car make``; one with neither goes under
    ``key`` with its first ``key=value``.
    """
    rows = good_rows(profile)
    entities = rows.groupBy("user", "publisher_id", "slot_id").agg(
        F.min(F.when(F.col("key") == make_key, F.col("value"))).alias("make"),
        F.min(F.when(F.col("key") == model_key, F.col("value"))).alias("model"),
        F.min(F.struct("key", "value")).alias("first"))
    first_pair = F.concat(F.col("first")["key"], F.lit("="), F.col("first")["value"])
    grouped = entities.select(
        F.when(F.col("make").isNotNull(), F.col("make"))
        .when(F.col("model").isNotNull(), F.lit(MISSING_MAKE)).otherwise(F.lit(OTHER_KEY_GROUP)).alias("group"),
        F.when(F.col("make").isNotNull(), F.coalesce("model", F.lit("")))
        .when(F.col("model").isNotNull(), F.col("model")).otherwise(first_pair).alias("m"))
    return grouped.groupBy(F.col("group").alias("make")).agg(F.array_sort(F.collect_set("m")).alias("models"))


def run_attribute_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return attribute_catalogue(LogFolder(spark, root).ingested("profile"))


# Expected-result SQL for the tests (DuckDB, tables as views under their names).
PIXEL_HIT_COUNTS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE contains(f[2], '/rh/3/') AND starts_with(f[5], '400')) AS BIGINT) AS matched
FROM (SELECT string_split(line, '|||') AS f FROM tracking_log WHERE starts_with(source_file, 'rh_pixel-'))
WHERE len(f) = 5 AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
"""

CHARGED_CLICKS_SQL = """
SELECT f[1] AS slot_id, f[2] AS advert_id, f[3] AS time_text, f[4] AS ip, f[5] AS user_id,
       CAST(f[6] AS DECIMAL(18,7)) AS cost, CAST(f[7] AS INTEGER) AS type_id, f[8] AS new_user,
       f[9] AS impression_id
FROM (SELECT string_split(line, ',') AS f FROM tracking_log WHERE starts_with(source_file, 'counters-'))
WHERE len(f) = 9 AND TRY_CAST(f[7] AS INTEGER) IN (0, 2, 4, 9, 30, 31)
  AND TRY_CAST(f[6] AS DECIMAL(18,7)) <> 0
"""

FIRST_HIT_TARGETING_SQL = """
WITH f AS (
  SELECT line, string_split(line, ',') AS p FROM tracking_log WHERE starts_with(source_file, 'first_hits-'))
SELECT p[11] AS slot_id, p[4] AS referrer_url, p[12] || '/' || url_decode(replace(p[13], '+', ' ')) AS request
FROM f
WHERE len(p) = 13 AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
  AND (contains(line, 'sid=T7BF05269') OR contains(line, 'sid=TE594C7CA')) AND contains(line, 'pt=')
"""

ATTRIBUTE_CATALOGUE_SQL = """
WITH p AS (
  SELECT substr(line, instr(line, ': ') + 2) AS j FROM tracking_log
  WHERE starts_with(source_file, 'profile-') AND contains(line, ': ')),
good AS (
  SELECT json_extract_string(j, '$.uu') AS uu, json_extract_string(j, '$.publisherId') AS pub,
         json_extract_string(j, '$.slotId') AS slot, json_extract_string(j, '$.key') AS k,
         url_decode(replace(json_extract_string(j, '$.value'), '+', ' ')) AS v
  FROM p WHERE json_valid(j) AND starts_with(ltrim(j), '{') AND ends_with(rtrim(j), '}')
    AND json_extract_string(j, '$.key') IS NOT NULL),
e AS (
  SELECT MIN(v) FILTER (WHERE k = 'ads20') AS make, MIN(v) FILTER (WHERE k = 'ads21') AS model,
         MIN({'k': k, 'v': v}) AS first
  FROM good GROUP BY uu, pub, slot),
g AS (
  SELECT CASE WHEN make IS NOT NULL THEN make WHEN model IS NOT NULL THEN 'missing car make' ELSE 'key' END AS grp,
         CASE WHEN make IS NOT NULL THEN coalesce(model, '') WHEN model IS NOT NULL THEN model
              ELSE first.k || '=' || first.v END AS m
  FROM e)
SELECT grp AS make, list_sort(list_distinct(list(m))) AS models FROM g GROUP BY grp
"""
