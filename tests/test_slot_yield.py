import datetime as dt

from pyspark.sql import functions as F

from bidtrail.functions.columns import log_date_of_file
from bidtrail.plans.slot_yield import IMPRESSION, slot_yield, update_slot_yield
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.logs import FAMILY_TABLE


def test_late_files_renew_only_the_days_they_touch(spark, data_dir, scratch):
    tables = sorted({FAMILY_TABLE[family] for family in IMPRESSION})
    late = log_date_of_file("source_file") > F.lit(dt.date(2026, 3, 7))
    for table in tables:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.where(~late).write.parquet(f"{scratch}/logs/{table}.parquet")
    update = lambda: update_slot_yield(LogFolder(spark, f"{scratch}/logs"), f"{scratch}/landed", f"{scratch}/yield")
    before = {r.day for r in update().select("day").distinct().collect()}
    files = lambda: {r.day: r.f for r in spark.read.parquet(f"{scratch}/yield/report").groupBy("day").agg(
        F.sort_array(F.collect_set("_metadata.file_path")).alias("f")).collect()}
    first = files()
    for table in tables:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.where(late).write.mode("append").parquet(f"{scratch}/logs/{table}.parquet")
    logs = LogFolder(spark, f"{scratch}/logs")
    expected = sorted(map(tuple, slot_yield({family: logs.good(family) for family in IMPRESSION}).collect()))
    assert sorted(map(tuple, update().collect())) == expected and len({r[0] for r in expected}) > len(before)
    second = files()
    kept = [day for day in first if second[day] == first[day]]
    assert kept and second.keys() - first.keys()
    assert sorted(map(tuple, update().collect())) == expected and files() == second
