"""Ad-server access hits (impressions, views, clicks, pop-ups) as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidtrail.functions.columns import epoch_ms_time, strict_bool
from bidtrail.ingest.common import finish, json_invalid, json_schema, select_family, text_fields, with_json

HIT_SCHEMA = json_schema(
    *text_fields("time", "path", "ref", "ua", "query", "ip"),
    T.StructField("data", T.StructType(text_fields("uid", "iid", "iidx", "sid", "iFrame", "newUser"))),
)


def ingest_access_log(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed hits; text (including percent escapes and case) is kept exactly."""
    df = select_family(lines, "ih_access")
    staged = with_json(df, F.col("line"), HIT_SCHEMA)
    j = F.col("j")
    d = j["data"]
    columns = [
        ("time", epoch_ms_time(j["time"])),
        ("path", j["path"]),
        ("ref", j["ref"]),
        ("ua", j["ua"]),
        ("query", j["query"]),
        ("ip", j["ip"]),
        ("data_uid", d["uid"]),
        ("data_iid", d["iid"]),
        ("data_iidx", d["iidx"]),
        ("data_sid", d["sid"].try_cast("bigint")),
        ("iframe", strict_bool(d["iFrame"])),
        ("new_user", strict_bool(d["newUser"])),
    ]
    rejects = [
        (json_invalid(j, F.col("line")), "invalid json"),
        (epoch_ms_time(j["time"]).isNull(), "missing time"),
        (j["query"].isNull(), "missing query"),
    ]
    return finish(staged, columns, rejects, strict)
