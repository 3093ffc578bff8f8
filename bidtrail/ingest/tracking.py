"""Tracking logs: deliveries, retargeting pixels, first hits, counters and profile keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.columns import epoch_ms_time, log_time, money, parse_utc_time, url_decoded
from bidtrail.ingest.common import finish, json_invalid, json_schema, part, select_family, text_fields, with_json

PIXEL_FIELDS = ["time", "pixel_id", "referrer", "user_agent", "impression_id"]
FIRST_HIT_FIELDS = ["user_id", "impression_id", "time", "referrer_url", "agent_name", "agent_version",
                    "agent_os", "source_ip", "iframe", "new_user", "slot_id", "request_uri",
                    "query_string"]
COUNTER_FIELDS = ["slot_id", "advert_id", "time_text", "ip", "user_id", "cost", "type_id", "new_user",
                  "impression_id"]
PROFILE_SCHEMA = json_schema(*text_fields("uu", "publisherId", "slotId", "key", "value"))


def _fields(lines: DataFrame, family: str, separator: str) -> DataFrame:
    df = select_family(lines, family)
    return df.select("line", "source_file", F.split("line", separator).alias("parts"))


def ingest_pixel_log(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Five fields separated by ``|||``; empty fields stay empty strings."""
    staged = _fields(lines, "rh_pixel", r"\|\|\|")
    p = F.col("parts")
    ts = parse_utc_time(part(p, 0), "yyyy-MM-dd HH:mm:ss.SSS")
    columns = [("time", ts)] + [(name, part(p, i)) for i, name in enumerate(PIXEL_FIELDS) if i > 0]
    rejects = [
        (F.size(p) != 5, "not five fields"),
        (ts.isNull(), "bad time"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_first_hits(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Thirteen comma-separated fields; only the query string is URL-decoded."""
    staged = _fields(lines, "first_hits", ",")
    p = F.col("parts")
    ts = epoch_ms_time(part(p, 2))
    query = url_decoded(part(p, 12))
    columns = []
    for i, name in enumerate(FIRST_HIT_FIELDS):
        value = ts if name == "time" else query if name == "query_string" else part(p, i)
        columns.append((name, value))
    rejects = [
        (F.size(p) != 13, "not thirteen fields"),
        (ts.isNull(), "time is not an integer"),
        (query.isNull(), "invalid percent escape in query string"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_counters(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Nine comma-separated fields with a numeric type id and a decimal cost."""
    staged = _fields(lines, "counters", ",")
    p = F.col("parts")
    cost = money(part(p, 5))
    type_id = part(p, 6).try_cast("int")
    columns = [
        ("slot_id", part(p, 0)),
        ("advert_id", part(p, 1)),
        ("time_text", part(p, 2)),
        ("ip", part(p, 3)),
        ("user_id", part(p, 4)),
        ("cost", cost),
        ("cost_text", part(p, 5)),
        ("type_id", type_id),
        ("new_user", part(p, 7)),
        ("impression_id", part(p, 8)),
    ]
    rejects = [
        (F.size(p) != 9, "not nine fields"),
        (type_id.isNull(), "type_id is not an integer"),
        (cost.isNull(), "cost is not a number"),
    ]
    return finish(staged, columns, rejects, strict)


def _extract(pattern: str):
    return F.when(F.col("line").rlike(pattern), F.regexp_extract("line", pattern, 1))


def ingest_deliveries(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Show-handler dumps; fields are found by name, not by position."""
    df = select_family(lines, "show")
    ts = log_time(F.substring("line", 1, 23))
    staged = df.select(
        "line", "source_file", ts.alias("ts"),
        _extract(r"slotId=([0-9]+)").alias("slot_id"),
        _extract(r"advertId=([0-9]+)").alias("advert_id"),
        _extract(r"impressionId='([^']*)'").alias("impression_id"),
        _extract(r"queryString='(?:[^']*[&?])?cst=(-?[0-9]+(?:\.[0-9]+)?)").alias("cost_text"))
    columns = [
        ("log_time", F.col("ts")),
        ("slot_id", F.col("slot_id")),
        ("advert_id", F.col("advert_id")),
        ("impression_id", F.col("impression_id")),
        ("cost", money("cost_text")),
    ]
    rejects = [
        (F.col("ts").isNull(), "bad log time"),
        (F.col("slot_id").isNull(), "missing slotId"),
        (F.col("advert_id").isNull(), "missing advertId"),
        (F.col("impression_id").isNull(), "missing impressionId"),
        (money("cost_text").isNull(), "missing cst"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_profile_targeting(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``time"message: json`` lines with one unmapped profile key and its decoded value."""
    df = select_family(lines, "profile")
    at = F.instr("line", ": ")
    staged = df.select(
        "line", "source_file",
        parse_utc_time(F.substring("line", 1, 23), "yyyy-MM-dd HH:mm:ss.SSS").alias("ts"),
        F.when(at > 0, F.expr("substr(line, instr(line, ': ') + 2)")).alias("payload"))
    staged = with_json(staged, F.col("payload"), PROFILE_SCHEMA)
    j = F.col("j")
    value = url_decoded(j["value"])
    columns = [
        ("log_time", F.col("ts")),
        ("user", j["uu"]),
        ("publisher_id", j["publisherId"]),
        ("slot_id", j["slotId"]),
        ("key", j["key"]),
        ("value", value),
    ]
    rejects = [
        (F.col("payload").isNull(), "no ': ' separator"),
        (json_invalid(j, F.col("payload")), "invalid json"),
        (j["key"].isNull(), "missing key"),
        (j["value"].isNotNull() & value.isNull(), "value fails to decode"),
    ]
    return finish(staged, columns, rejects, strict)
