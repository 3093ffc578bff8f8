import gzip
import os


from bidtrail.ingest import ingest_optimiser_notifications
from bidtrail.sinks import write_by_key, write_grouped, write_lines, write_report
from bidtrail.sources.logs import scan_archive, scan_json, scan_logs

# Invented notification lines for rotated files; ids are made up.
LINES = ['2026-03-04 10:00:01,000|1|{"iid":"1","uid":"7","p":0.9,"type":"win"}',
         '2026-03-04 10:00:02,000|2|{"iid":"2","uid":"7","p":0.5,"type":"loss"}',
         "2026-03-04 10:00:03,000|3|{cut"]


def _write(folder, name, lines, compress):
    path = os.path.join(folder, name)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_plain_and_gzip_logs_give_the_same_rows(spark, scratch):
    _write(scratch, "opt_notif-bo01--2026-03-04--000.log.gz", LINES, True)
    _write(scratch, "opt_notif-bo02--2026-03-04--000.log", LINES, False)
    _write(scratch, "opt_notif-bo01--2026-03-05--001.log.gz", LINES[:1], True)
    _write(scratch, "opt_responses-bo01--2026-03-04--000.log.gz", ["x"], True)
    rows = scan_logs(spark, [f"{scratch}/opt_notif-bo01--2026-03-04--000.log.gz",
                             f"{scratch}/opt_notif-bo02--2026-03-04--000.log"])
    out = ingest_optimiser_notifications(rows).collect()
    assert len(out) == 6
    assert sum(r.reject_reason is None for r in out) == 4
    assert {r.source_file for r in out} == {"opt_notif-bo01--2026-03-04--000.log.gz",
                                            "opt_notif-bo02--2026-03-04--000.log"}


def test_archive_selection_by_name_parts(spark, scratch):
    for name, lines in [("opt_notif-bo01--2026-03-04--000.log.gz", LINES),
                        ("opt_notif-bo02--2026-03-04--000.log.gz", LINES[:2]),
                        ("opt_notif-bo01--2026-03-05--001.log.gz", LINES[:1]),
                        ("opt_responses-bo01--2026-03-04--000.log.gz", ["x"])]:
        _write(scratch, name, lines, True)
    picked = scan_archive(spark, scratch, "opt_notif", dates=["2026-03-04"], instances=[1])
    rows = picked.select("source_file", "family", "handler", "instance", "log_date", "rotation",
                         "file_size").distinct().collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.family, r.handler, r.instance, str(r.log_date), r.rotation) == ("opt_notif", "bo", 1, "2026-03-04", "000")
    assert r.file_size == os.path.getsize(os.path.join(scratch, "opt_notif-bo01--2026-03-04--000.log.gz"))
    assert scan_archive(spark, scratch, "opt_notif").count() == 6
    assert scan_archive(spark, scratch, "opt_notif", parts=["001"]).count() == 1


def test_scan_json_infers_a_schema(spark, scratch):
    _write(scratch, "rows.json", ['{"a":1,"b":{"c":"x"}}', '{"a":2}'], False)
    df = scan_json(spark, f"{scratch}/rows.json")
    assert sorted(df.columns) == ["a", "b"] and df.count() == 2


def test_writers(spark, scratch):
    df = spark.createDataFrame([("k1", "a,b", "q\"x", ["1", "2"]), ("k2", None, "", [])],
                               "k string, url string, t string, ids array<string>")
    write_report(df, f"{scratch}/report", sep=",")
    text = "".join(open(os.path.join(f"{scratch}/report", f)).read()
                   for f in sorted(os.listdir(f"{scratch}/report")) if f.endswith(".csv"))
    assert text.splitlines()[0] == "k,url,t,ids"
    assert 'k1,"a,b","q""x","1,2"' in text
    write_by_key(df.select("k", "t"), f"{scratch}/by_key", "k", col="t")
    assert sorted(d for d in os.listdir(f"{scratch}/by_key") if d.startswith("k=")) == ["k=k1", "k=k2"]
    write_lines(df.select("k"), f"{scratch}/lines", col="k")
    assert sorted(spark.read.text(f"{scratch}/lines").collect()) == sorted(spark.createDataFrame(
        [("k1",), ("k2",)], "value string").collect())
    hits = spark.createDataFrame([("s", f"line{i}") for i in range(5)] + [("a", "z")], "key string, line string")
    write_grouped(hits, f"{scratch}/grouped", "key", ["line"])
    got = [r.value for r in spark.read.text(f"{scratch}/grouped").collect()]
    assert sorted(got) == sorted(["a\tz"] + [f"s\tline{i}" for i in range(5)])
