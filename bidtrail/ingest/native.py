"""Native-format logs: ``request_id, partner, ...`` requests, responses and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidtrail.functions.columns import (auction_key, impression_key, money, strict_bool,
                                        unique_param)
from bidtrail.ingest.common import finish, json_invalid, json_schema, part, select_family, with_json

RESPONSE_SCHEMA = json_schema(
    T.StructField("bid", T.StructType([T.StructField("cpm", T.VariantType())])),
)

# Query-string names of a native notification: required, then optional.
NOTIFICATION_REQUIRED = ["iid", "uid", "tpuid", "t", "win", "p"]
NOTIFICATION_OPTIONAL = ["cid", "rid", "r"]


def _envelope(lines: DataFrame, family: str, n: int) -> DataFrame:
    """Split at the first ``n - 1`` separators ``', '``; the last part keeps the rest."""
    df = select_family(lines, family)
    return df.select("line", "source_file", F.split("line", ", ", n).alias("parts"))


def ingest_native_requests(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``request_id, partner, params`` with auction keys; params are kept as text."""
    staged = _envelope(lines, "native_requests", 3)
    p = F.col("parts")
    request_id = part(p, 0)
    partner = part(p, 1).try_cast("int")
    columns = [
        ("request_id", request_id),
        ("partner", partner),
        ("params", part(p, 2)),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
    ]
    rejects = [
        (F.size(p) < 3, "fewer than three fields"),
        (request_id == "", "empty request id"),
        (partner.isNull(), "partner is not an integer"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_native_responses(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``request_id, partner, ?, json``; the price is ``bid.cpm``.

    ``status`` is ``bid`` with a numeric price, ``no_bid`` when the bid or its
    price is absent or null, and ``invalid`` for a price such as ``"n/a"``.
    """
    staged = _envelope(lines, "native_responses", 4)
    p = F.col("parts")
    staged = with_json(staged, part(p, 3), RESPONSE_SCHEMA)
    j = F.col("j")
    cpm = j["bid"]["cpm"]
    # A number in quotes is a text, not a price.
    price = F.when(F.schema_of_variant(cpm) != "STRING", money(F.try_variant_get(cpm, "$", "string")))
    status = (F.when(cpm.isNull() | F.is_variant_null(cpm), F.lit("no_bid"))
              .when(price.isNotNull(), F.lit("bid"))
              .otherwise(F.lit("invalid")))
    request_id = part(p, 0)
    partner = part(p, 1).try_cast("int")
    columns = [
        ("request_id", request_id),
        ("partner", partner),
        ("price", F.when(status == "bid", price)),
        ("status", status),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
    ]
    rejects = [
        (F.size(p) < 4, "fewer than four fields"),
        (partner.isNull(), "partner is not an integer"),
        (json_invalid(j, part(p, 3)), "invalid json"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_native_notifications(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``request_id, partner, querystring`` win/loss notices.

    A name repeated in the query, or given an empty value, counts as absent.
    """
    staged = _envelope(lines, "native_notifications", 3)
    p = F.col("parts")
    query = part(p, 2)
    staged = staged.select("line", "source_file", "parts",
                           *[unique_param(query, name).alias(f"q_{name}")
                             for name in NOTIFICATION_REQUIRED + NOTIFICATION_OPTIONAL])
    q = {name: F.col(f"q_{name}") for name in NOTIFICATION_REQUIRED + NOTIFICATION_OPTIONAL}
    partner = part(p, 1).try_cast("int")
    columns = [
        ("request_id", part(p, 0)),
        ("partner", partner),
        ("iid", q["iid"]),
        ("uid", q["uid"]),
        ("tpuid", q["tpuid"]),
        ("t", q["t"]),
        ("cid", q["cid"]),
        ("rid", q["rid"]),
        ("win", strict_bool(q["win"])),
        ("price", money(q["p"])),
        ("reason", q["r"]),
    ]
    rejects = [
        (F.size(p) < 3, "fewer than three fields"),
        (partner.isNull(), "partner is not an integer"),
        *[(q[name].isNull(), f"missing {name}") for name in NOTIFICATION_REQUIRED],
        (strict_bool(q["win"]).isNull(), "win is not true/false"),
        (money(q["p"]).isNull(), "p is not a number"),
    ]
    return finish(staged, columns, rejects, strict)
