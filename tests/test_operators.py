import datetime as dt
import random

from pyspark.sql import functions as F

from bidtrail.operators.aggregates import (first_by, groups_matching, match_rate, pair_attributes, share_by,
                                           top_k, union_logs)
from bidtrail.operators.filters import filter_any_term, filter_time, popup_impressions
from bidtrail.operators.joins import anti_join_ids, clean_ids, intersect_ids, semi_join_mentions
from bidtrail.operators.keys import bid_type, with_auction_keys, with_param_state


def test_keys_and_params(spark):
    df = spark.createDataFrame([("40107158309792658601T040", "a=1&ws=x%2Fy&ws=z"), ("short", "ws")],
                               "request_id string, query string")
    rows = with_param_state(with_auction_keys(df), "ws").orderBy("request_id").collect()
    assert rows[0].impression_id == "401071583097926586" and rows[0].auction_id == "40107158309792658601"
    assert rows[0].auction_time is not None and rows[1].auction_time is None
    assert (rows[0].ws_state, rows[0].ws_value) == ("set", "x/y")
    assert (rows[1].ws_state, rows[1].ws_value) == ("empty", None)
    lines = spark.createDataFrame([('{"response":{"http-status":204}}',), ('{"deal":"d1"}',), ("{}",)], "line string")
    assert [r[0] for r in lines.select(bid_type("line", "d1")).collect()] == ["NB", "PD", "OA"]


def test_group_operators(spark):
    df = spark.createDataFrame([("s1", 2, "b", True), ("s1", 1, "a", False), ("s2", 1, "c", True),
                                ("s2", 3, "d", True)], "k string, t int, v string, flag boolean")
    assert sorted(r.k for r in groups_matching(df, "k", F.col("flag"), F.col("v") == "d").collect()) == ["s1"]
    assert {r.k: r.v for r in first_by(df, "k", "v", ["t"]).collect()} == {"s1": "a", "s2": "c"}
    shares = {r.k: (r.hits, r.pct) for r in share_by(df, "k").collect()}
    assert shares == {"s1": (2, 50.0), "s2": (2, 50.0)}
    assert [r.t for r in top_k(df, ["t"], 2).collect()] == [3, 2]
    assert union_logs(df, df).count() == 8


def test_pairs_match_rate_and_sets(spark):
    attrs = spark.createDataFrame([("u", "ads20", "B"), ("u", "ads20", "A"), ("u", "ads21", "X")],
                                  "user string, key string, value string")
    row = pair_attributes(attrs, ["user"], "ads20", "ads21").collect()[0]
    assert (row.ads20, row.ads21) == ("A", "X")
    expected = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "id string")
    observed = spark.createDataFrame([("1",), ("1",), ("9",)], "id string")
    r = match_rate(expected, observed, "id").collect()[0]
    assert (r.expected, r.matched, r.unmatched, r.pct_lost) == (4, 1, 2, 75.0)
    a = spark.createDataFrame([("1",), ("1",), ("2",), ("2",), ("3",)], "id string")
    b = spark.createDataFrame([("1",), ("9",)], "id string")
    assert sorted(r.id for r in anti_join_ids(a, b, "id").collect()) == ["2", "2", "3"]
    assert [r.id for r in intersect_ids(a, b).collect()] == ["1"]


def test_time_forms_and_popups(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 0, 0),), (dt.datetime(2026, 3, 4, 12, 0),),
                                (dt.datetime(2026, 3, 5, 0, 0),)], "t timestamp")
    start, end = "2026-03-04 00:00:00", "2026-03-05 00:00:00"
    assert filter_time(df, "t", start, end).count() == 1
    assert filter_time(df, "t", start, end, closed="left").count() == 2
    assert filter_time(df, "t", start, closed="after").count() == 2
    hits = spark.createDataFrame([("/impr", "a=1&pup=true", None), ("/impr", "pup=trueish", "x/pup"),
                                  (None, "pup=true", "x/pup")], "path string, query string, ref string")
    assert popup_impressions(hits, "query").count() == 1
    assert popup_impressions(hits, "referrer").count() == 1


def test_long_term_lists_find_what_single_terms_find(spark):
    rng = random.Random(2)
    # Made-up terms and texts, full of characters that patterns treat specially.
    make = lambda n: "".join(rng.choice("ab.*\\|()[é \n") for _ in range(n))
    terms = [make(rng.randrange(2, 6)) for _ in range(60)]
    texts = [make(rng.randrange(12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "line string")
    got = filter_any_term(rows, terms).collect()
    assert sorted(r.line for r in got) == sorted(t for t in texts if any(term in t for term in terms))
    assert 0 < len(got) < len(texts)


def test_mentions_match_a_plain_search(spark):
    rng = random.Random(3)
    ids = ["4000017" + "".join(rng.choice("01") for _ in range(rng.randrange(2, 9))) for _ in range(40)] + ["77", "9", "x-1", " ", ""]
    texts = ["".join(rng.choice(["4000017", "0", "1", "7", "-", "x", ", "]) for _ in range(rng.randrange(14))) for _ in range(400)]
    lines = spark.createDataFrame([(t, i % 3) for i, t in enumerate(texts + texts[:50])] + [(None, 0)], "line string, id int")
    got = semi_join_mentions(lines, clean_ids(spark.createDataFrame([(i,) for i in ids], "id string")))
    wanted = [i for i in ids if i.strip()]
    assert sorted(map(tuple, got.collect())) == sorted((t, n) for t, n in map(tuple, lines.where("line IS NOT NULL").collect())
                                                       if any(i in t for i in wanted))


def test_time_filter_lists_only_the_dates_around_its_window(spark, scratch):
    days = [dt.date(2026, 3, d) for d in range(1, 10)]
    at = lambda day, hour: dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(at(day, h), day) for day in days for h in (1, 23)] + [(at(days[3], 5), days[4])],
                          "t timestamp, log_date date").write.partitionBy("log_date").parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    found = filter_time(log, "t", "2026-03-04 00:00:00", "2026-03-05 00:00:00", late_days=1)
    assert found.count() == 3 == filter_time(log, "t", "2026-03-04 00:00:00", "2026-03-05 00:00:00").count()
    assert {f.split("log_date=")[1][:10] for f in found.inputFiles()} >= {"2026-03-04"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "2026-03-03" in plan.split("PartitionFilters: [")[1].split("]")[0]
