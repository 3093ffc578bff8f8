"""OpenRTB logs: bid requests, bid responses, win/loss notifications and supply responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidtrail.functions.columns import (auction_key, epoch_ms_time, impression_key, money,
                                        strict_bool)
from bidtrail.ingest.common import finish, json_invalid, json_schema, select_family, text_fields, with_json


def _struct(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


REQUEST_SCHEMA = json_schema(
    *text_fields("time", "tpid"),
    T.StructField("request", _struct(
        T.StructField("id", T.StringType()),
        T.StructField("imp", T.ArrayType(_struct(
            *text_fields("id", "tagid"),
            T.StructField("pmp", _struct(
                T.StructField("deals", T.ArrayType(_struct(*text_fields("id", "bidfloor")))))),
        ))),
        T.StructField("site", _struct(
            *text_fields("id", "domain", "ref", "page"),
            T.StructField("publisher", _struct(*text_fields("id"))))),
        T.StructField("user", _struct(*text_fields("id"))),
        T.StructField("device", _struct(*text_fields("ip", "ua", "language"))),
        T.StructField("tmax", T.StringType()),
    )),
    # Some partners send tmax next to the request rather than inside it.
    T.StructField("tmax", T.StringType()),
)

RESPONSE_SCHEMA = json_schema(
    *text_fields("time", "tpid", "requestId", "responseTime"),
    T.StructField("response", _struct(
        *text_fields("id", "http-status"),
        T.StructField("seatbid", T.ArrayType(_struct(
            T.StructField("bid", T.ArrayType(_struct(
                *text_fields("id", "impid", "price", "crid"),
                T.StructField("adomain", T.ArrayType(T.StringType())),
                T.StructField("ext", _struct(*text_fields("avn", "agn"))),
            ))),
        ))),
    )),
)

NOTIFICATION_SCHEMA = json_schema(
    *text_fields("time", "tpid"),
    T.StructField("notifications", _struct(
        T.StructField("notifications", T.ArrayType(_struct(
            *text_fields("id", "impid", "dealid", "win", "p", "r")))),
    )),
)

SUPPLY_SCHEMA = json_schema(
    *text_fields("time", "requestId", "tpid"),
    T.StructField("response", _struct(
        *text_fields("http-status", "id"),
        T.StructField("seatbid", T.ArrayType(_struct(
            T.StructField("bid", T.ArrayType(_struct(*text_fields("id", "impid", "price", "adid")))),
        ))),
    )),
)

DEAL_TYPE = "array<struct<id:string,bidfloor:decimal(18,7)>>"
BID_TYPE = ("array<struct<id:string,impid:string,price:decimal(18,7),crid:string,"
            "adomain:array<string>,avn:string,agn:string>>")
SUPPLY_BID_TYPE = "array<struct<impression_id:string,impid:string,price:decimal(18,7),advert_id:string>>"


def _seat_bids(seatbid, make, empty_type: str):
    """Every bid of every seat, in order; empty when there is none."""
    empty = F.array().cast(empty_type)
    per_seat = F.transform(seatbid, lambda s: F.coalesce(F.transform(s["bid"], make), empty))
    return F.coalesce(F.flatten(per_seat), empty)


def ingest_openrtb_requests(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Bid requests with impressions and their private deals, site, user and device."""
    df = select_family(lines, "openrtb_requests")
    staged = with_json(df, F.col("line"), REQUEST_SCHEMA)
    j = F.col("j")
    r = j["request"]
    impressions = F.coalesce(F.transform(r["imp"], lambda i: F.struct(
        i["id"].alias("id"), i["tagid"].alias("tagid"),
        F.coalesce(F.transform(i["pmp"]["deals"], lambda d: F.struct(
            d["id"].alias("id"), money(d["bidfloor"]).alias("bidfloor"))),
            F.array().cast(DEAL_TYPE)).alias("deals"))),
        F.array().cast(f"array<struct<id:string,tagid:string,deals:{DEAL_TYPE}>>"))
    request_id = r["id"]
    columns = [
        ("time", epoch_ms_time(j["time"])),
        ("tpid", j["tpid"].try_cast("int")),
        ("request_id", request_id),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
        ("impressions", impressions),
        ("site_id", r["site"]["id"]),
        ("domain", r["site"]["domain"]),
        ("ref", r["site"]["ref"]),
        ("page", r["site"]["page"]),
        ("publisher_id", r["site"]["publisher"]["id"]),
        ("user_id", r["user"]["id"]),
        ("device_ip", r["device"]["ip"]),
        ("device_ua", r["device"]["ua"]),
        ("language", r["device"]["language"]),
        ("tmax", F.coalesce(r["tmax"], j["tmax"]).try_cast("int")),
    ]
    rejects = [
        (json_invalid(j, F.col("line")), "invalid json"),
        (epoch_ms_time(j["time"]).isNull(), "missing time"),
        (j["tpid"].try_cast("int").isNull(), "missing tpid"),
        (request_id.isNull(), "missing request.id"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_openrtb_responses(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Bid responses with status, response time and every seat's bids.

    The request id is ``requestId``, or ``response.id`` for older lines
    without it.  A record spread over several lines gives rejected fragments.
    """
    df = select_family(lines, "openrtb_responses")
    staged = with_json(df, F.col("line"), RESPONSE_SCHEMA)
    j = F.col("j")
    resp = j["response"]
    bids = _seat_bids(resp["seatbid"], lambda b: F.struct(
        b["id"].alias("id"), b["impid"].alias("impid"), money(b["price"]).alias("price"),
        b["crid"].alias("crid"), b["adomain"].alias("adomain"),
        b["ext"]["avn"].alias("avn"), b["ext"]["agn"].alias("agn")), BID_TYPE)
    request_id = F.coalesce(j["requestId"], resp["id"])
    http_status = resp["http-status"].try_cast("int")
    columns = [
        ("time", epoch_ms_time(j["time"])),
        ("tpid", j["tpid"].try_cast("int")),
        ("request_id", request_id),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
        ("response_time", j["responseTime"].try_cast("int")),
        ("http_status", http_status),
        ("no_bid", F.coalesce(http_status == 204, F.lit(False)) | (F.size(bids) == 0)),
        ("bids", bids),
    ]
    rejects = [
        (json_invalid(j, F.col("line")), "invalid json"),
        (epoch_ms_time(j["time"]).isNull(), "missing time"),
        (j["tpid"].try_cast("int").isNull(), "missing tpid"),
        (request_id.isNull(), "no request id"),
    ]
    return finish(staged, columns, rejects, strict)


def ingest_openrtb_notifications(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One row per notice of the wrapped list; a bad line gives one rejected row."""
    df = select_family(lines, "openrtb_notifications")
    staged = with_json(df, F.col("line"), NOTIFICATION_SCHEMA)
    j = F.col("j")
    notices = j["notifications"]["notifications"]
    reason = F.coalesce(
        F.when(json_invalid(j, F.col("line")), F.lit("invalid json")),
        F.when(epoch_ms_time(j["time"]).isNull(), F.lit("missing time")),
        F.when(j["tpid"].try_cast("int").isNull(), F.lit("missing tpid")),
        F.when(F.coalesce(F.size(notices), F.lit(0)) <= 0, F.lit("no notices")))
    lined = staged.select("line", "source_file", "j", reason.alias("line_reason"))
    exploded = lined.select(
        "line", "source_file", "j", "line_reason",
        F.posexplode(F.when(F.col("line_reason").isNull(), F.col("j")["notifications"]["notifications"])
                     .otherwise(F.array(F.lit(None)))).alias("pos", "n"))
    n = F.col("n")
    j = F.col("j")
    request_id = n["id"]
    columns = [
        ("time", epoch_ms_time(j["time"])),
        ("tpid", j["tpid"].try_cast("int")),
        ("notice_index", F.col("pos").cast("int")),
        ("request_id", request_id),
        ("impression_id", impression_key(request_id)),
        ("auction_id", auction_key(request_id)),
        ("impid", n["impid"]),
        ("deal_id", n["dealid"]),
        ("win", strict_bool(n["win"])),
        ("price", money(n["p"])),
        ("reason", n["r"]),
    ]
    return finish(exploded, columns, reason=F.col("line_reason"), strict=strict)


def ingest_supply_responses(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Supply-side bid responses; each bid's ``id`` names the impression it is for."""
    df = select_family(lines, "ssp_responses")
    staged = with_json(df, F.col("line"), SUPPLY_SCHEMA)
    j = F.col("j")
    resp = j["response"]
    bids = _seat_bids(resp["seatbid"], lambda b: F.struct(
        b["id"].alias("impression_id"), b["impid"].alias("impid"),
        money(b["price"]).alias("price"), b["adid"].alias("advert_id")), SUPPLY_BID_TYPE)
    columns = [
        ("time", epoch_ms_time(j["time"])),
        ("request_id", j["requestId"]),
        ("partner", j["tpid"]),
        ("http_status", resp["http-status"].try_cast("int")),
        ("response_id", resp["id"]),
        ("bids", bids),
    ]
    rejects = [
        (json_invalid(j, F.col("line")), "invalid json"),
        (epoch_ms_time(j["time"]).isNull(), "missing time"),
        (j["requestId"].isNull(), "missing requestId"),
    ]
    return finish(staged, columns, rejects, strict)
