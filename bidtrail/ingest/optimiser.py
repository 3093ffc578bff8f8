"""Optimiser logs: bid responses, win/loss notifications and failed notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidtrail.functions.columns import log_time, money, null_text, strict_bool
from bidtrail.ingest.common import (finish, json_invalid, json_schema, part, select_family, text_fields,
                                    with_json)

RESPONSE_SCHEMA = json_schema(
    *text_fields("timestamp", "impression_id", "time_remaining"),
    T.StructField("response", T.StructType([
        T.StructField("bids", T.ArrayType(T.StructType(text_fields("aid", "ecpm", "firstPrice")))),
        T.StructField("iid", T.StringType()),
    ])),
)

NOTIFICATION_SCHEMA = json_schema(*text_fields("iid", "uid", "aid", "p", "time", "type", "r"))


def ingest_optimiser_responses(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``log time|json`` bid responses with their advert bids.

    The impression id stays text so that no digit is lost.  Filters should use
    ``log_time`` (the line's time), not the JSON ``timestamp``, which can be
    invalid and is kept as text.
    """
    df = select_family(lines, "opt_responses")
    parts = F.split("line", r"\|", 2)
    staged = with_json(df.select("line", "source_file", parts.alias("parts"),
                                 log_time(part(parts, 0)).alias("ts")),
                       part(F.col("parts"), 1), RESPONSE_SCHEMA)
    j = F.col("j")
    bids = F.coalesce(F.transform(j["response"]["bids"], lambda b: F.struct(
        b["aid"].try_cast("bigint").alias("aid"),
        money(b["ecpm"]).alias("ecpm"),
        strict_bool(b["firstPrice"]).alias("first_price"))),
        F.array().cast("array<struct<aid:bigint,ecpm:decimal(18,7),first_price:boolean>>"))
    columns = [
        ("log_time", F.col("ts")),
        ("impression_id", j["impression_id"]),
        ("time_remaining", j["time_remaining"].try_cast("int")),
        ("timestamp_text", j["timestamp"]),
        ("response_iid", j["response"]["iid"]),
        ("bids", bids),
        ("advert_ids", F.transform(bids, lambda b: b["aid"])),
    ]
    rejects = [
        (F.size("parts") < 2, "no '|' separator"),
        (F.col("ts").isNull(), "bad log time"),
        (json_invalid(j, part(F.col("parts"), 1)), "invalid json"),
        (~F.coalesce(j["impression_id"].rlike(r"^-?[0-9]+$"), F.lit(False)),
         "missing or non-integer impression_id"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_optimiser_notifications(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``log time|impression id|json`` win/loss notifications keyed by field 1."""
    df = select_family(lines, "opt_notif")
    parts = F.split("line", r"\|", 3)
    staged = with_json(df.select("line", "source_file", parts.alias("parts"),
                                 log_time(part(parts, 0)).alias("ts")),
                       part(F.col("parts"), 2), NOTIFICATION_SCHEMA)
    j = F.col("j")
    columns = [
        ("log_time", F.col("ts")),
        ("impression_id", part(F.col("parts"), 1)),
        ("iid", j["iid"]),
        ("uid", j["uid"]),
        ("advert_id", j["aid"].try_cast("bigint")),
        ("price", money(j["p"])),
        ("notice_time", j["time"]),
        ("type", j["type"]),
        ("win", F.when(j["type"] == "win", True).when(j["type"] == "loss", False)),
        ("reason", j["r"]),
    ]
    rejects = [
        (F.size("parts") < 3, "fewer than three fields"),
        (F.col("ts").isNull(), "bad log time"),
        (part(F.col("parts"), 1) == "", "empty impression id"),
        (json_invalid(j, part(F.col("parts"), 2)), "invalid json"),
    ]
    return finish(staged, columns, rejects, strict)


# Named fields of a failed win/loss notice, as written in the error line.
ERROR_FIELDS = ["impressionId", "userId", "winningPrice", "win", "reason",
                "winningAdvertId", "tpuid", "attempt"]


def _named_value(pairs, name: str):
    """Value of ``name=...`` in a ``k=v, k=v`` list, up to the next ``, `` or the end."""
    present = pairs.rlike(rf"(^|, ){name}=")
    value = F.regexp_extract(pairs, rf"(?:^|, ){name}=(.*?)(?:, |$)", 1)
    return F.when(present, value)


def ingest_notification_errors(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``log time|Error sending notification ... [k=v, ...] ...`` lines.

    Values come from the first bracketed list; the text ``null`` becomes SQL
    null and an empty value stays an empty string.
    """
    df = select_family(lines, "opt_notif_error")
    staged = df.select(
        "line", "source_file",
        log_time(F.substring_index("line", "|", 1)).alias("ts"),
        F.when(F.col("line").rlike(r"\[[^\]]*\]"),
               F.regexp_extract("line", r"\[([^\]]*)\]", 1)).alias("pairs"))
    pairs = F.col("pairs")
    raw = {name: _named_value(pairs, name) for name in ERROR_FIELDS}
    staged = staged.select("line", "source_file", "ts", "pairs",
                           *[null_text(v).alias(k) for k, v in raw.items()])
    columns = [
        ("log_time", F.col("ts")),
        ("impression_id", F.col("impressionId")),
        ("user_id", F.col("userId")),
        ("winning_price", money("winningPrice")),
        ("win", strict_bool("win")),
        ("reason", F.col("reason")),
        ("winning_advert_id", F.col("winningAdvertId").try_cast("bigint")),
        ("tpuid", F.col("tpuid")),
        ("attempt", strict_bool("attempt")),
    ]
    rejects = [
        (pairs.isNull(), "no bracketed field list"),
        (F.col("ts").isNull(), "bad log time"),
        (F.col("impressionId").isNull(), "missing impressionId"),
        (money("winningPrice").isNull(), "winningPrice is not a number"),
        (strict_bool("win").isNull(), "win is not true/false"),
    ]
    return finish(staged, columns, rejects, strict)
