"""Exchange logs: ``request_id, json`` requests and ``request_id, ?, json`` responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.columns import auction_key, impression_key, money, strict_bool
from bidtrail.ingest.common import (finish, json_invalid, json_schema, part, select_family, text_fields, with_json,
                                    with_json_objects)

# Text fields of an exchange bid request.
REQUEST_FIELDS = ["an_user_id", "ext_user_id", "ext_auction_id", "width", "height", "ad_format",
                  "ext_pub_code", "ext_site_code", "ext_placement_code", "ip_address",
                  "user_agent", "page_url"]

REQUEST_SCHEMA = json_schema(*text_fields(*REQUEST_FIELDS, "request_error_id"))
RESPONSE_SCHEMA = json_schema(*text_fields("no_bid", "bid", "request_error", "request_error_id"))

# A request that failed with error 5 is logged as that error object, a comma
# and then the request object.
SKIPPED_ERROR_ID = "5"


def ingest_exchange_requests(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Request id and the twelve text fields of the first object that isn't a leading error 5."""
    df = select_family(lines, "exchange_requests")
    at = F.instr("line", ", {")
    staged = df.select(
        "line", "source_file",
        F.when(at > 0, F.substring_index("line", ", {", 1)).alias("request_id"),
        F.when(at > 0, F.expr("substr(line, instr(line, ', {') + 2)")).alias("payload"))
    staged = with_json_objects(staged, F.col("payload"), REQUEST_SCHEMA, "objects")
    skipped = (F.size("objects") > 1) & (F.get("objects", F.lit(0))["request_error_id"] == SKIPPED_ERROR_ID)
    staged = staged.withColumn("j", F.get("objects", F.when(skipped, 1).otherwise(0)))
    j = F.col("j")
    columns = [("request_id", F.col("request_id"))] + [(name, j[name]) for name in REQUEST_FIELDS]
    rejects = [
        (F.col("request_id").isNull(), "no ', {' separator"),
        (json_invalid(j, F.col("payload")), "invalid json"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_exchange_responses(lines: DataFrame, strict: bool = False) -> DataFrame:
    """No-bid flag, price and request error code of exchange responses."""
    df = select_family(lines, "exchange_responses")
    staged = df.select("line", "source_file", F.split("line", ", ", 3).alias("parts"))
    p = F.col("parts")
    staged = with_json(staged, part(p, 2), RESPONSE_SCHEMA)
    j = F.col("j")
    request_id = part(p, 0)
    columns = [
        ("request_id", request_id),
        ("no_bid", strict_bool(j["no_bid"])),
        ("price", money(j["bid"])),
        ("request_error", strict_bool(j["request_error"])),
        ("request_error_id", j["request_error_id"].try_cast("int")),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
    ]
    rejects = [
        (F.size(p) < 3, "fewer than three fields"),
        (json_invalid(j, part(p, 2)), "invalid json"),
        (strict_bool(j["no_bid"]).isNull(), "no_bid absent"),
    ]
    return finish(staged, columns, rejects, strict)
