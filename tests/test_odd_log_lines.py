"""Lines that are easily misread; all of them are made up for the tests."""

import json

import pytest
from conftest import log_rows
from helpers import campaigns, opt_notification, opt_response

from bidtrail.functions.columns import epoch_ms_time, iso_millis_text
from bidtrail.ingest import ingest_native_responses, ingest_supply_responses
from bidtrail.operators.joins import clean_ids
from bidtrail.plans.logs import json_field_inventory, word_count
from bidtrail.streaming.jobs import notification_wait, streamed_campaign_reconciliation, wait_decisions


@pytest.mark.parametrize("payload, status, rejected", [
    ('{"bid":{"cpm":1.25}}', "bid", False), ('{"bid":{"cpm":"1.25"}}', "invalid", False),
    ('{"bid":{"cpm":null}}', "no_bid", False), ('{"bid":null}', "no_bid", False), ("{}", "no_bid", False),
    ('{"bid":7}', "no_bid", False), ('{"bid":{"cpm":2}}{"bid":{"cpm":3}}', None, True),
    ('{"bid":{"cpm":2}},{"bid":{"cpm":3}}', None, True), ('{"bid":{"cpm":2}} junk }', None, True)])
def test_native_prices_and_joined_objects(spark, payload, status, rejected):
    row = ingest_native_responses(log_rows(spark, "native_responses", [f"400T040, 40, x, {payload}"])).first()
    assert (row.status, row.reject_reason is not None) == (status, rejected)


def test_field_of_an_unexpected_type_does_not_reject_the_line(spark):
    good = {"id": "a", "seatbid": [{"bid": [{"id": "b", "price": 1.5, "adomain": ["x.example"]}]}]}
    odd = json.loads(json.dumps(good))
    odd["seatbid"][0]["bid"][0]["adomain"] = "x.example"
    reasons = [r.reject_reason for r in ingest_supply_responses(
        log_rows(spark, "ssp_responses", [json.dumps(good), json.dumps(odd)])).collect()]
    assert reasons[0] == reasons[1] != "invalid json"


def test_times(spark):
    times = spark.createDataFrame([("1772937000123",), (str(2**63 - 1),), ("-1",), ("x",), (None,)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in times.select(iso_millis_text(epoch_ms_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08T02:30:00.123Z", None, "1969-12-31T23:59:59.999Z", None, None]


def test_ids_and_words_keep_no_stray_white_space(spark):
    ids = spark.createDataFrame([("\t12\r",), (" 12 ",), ("\n",)], "id string")
    assert [r.id for r in clean_ids(ids).collect()] == ["12"]
    words = word_count(log_rows(spark, "show", ["a b  \r"]))
    assert sorted(tuple(r) for r in words.collect()) == [("", 1), ("\r", 1), ("a", 1), ("b", 1)]


def test_deep_json_lists_every_path(spark):
    line = '{"a":' * 20 + '"}{"' + "}" * 20
    paths = {r.path for r in json_field_inventory(log_rows(spark, "openrtb_requests", [line])).collect()}
    assert paths == {".".join("a" * n) for n in range(1, 21)}


def test_json_paths_after_quoted_braces_and_repeated_keys(spark):
    lines = [r'{"a":"x\"}}}}}\" y","b":{"c":{"d":{"e":1}}}}', '{"a":1,"a":{"b":2}}']
    paths = {r.path: r.lines for r in json_field_inventory(log_rows(spark, "openrtb_requests", lines)).collect()}
    assert paths == {"a": 2, "a.b": 1, "b": 1, "b.c": 1, "b.c.d": 1, "b.c.d.e": 1}


@pytest.mark.parametrize("files", [1, 100])
def test_late_notification_counts_once_the_input_is_complete(spark, scratch, files):
    lines = [("opt_responses", opt_response(1, [1], "2026-03-01 10:00:00,000")),
             ("opt_responses", opt_response(2, [1], "2026-03-07 10:00:00,000")),
             ("opt_notif", opt_notification(1, time="2026-03-01 10:00:01,000"))]
    for family, line in lines:
        log_rows(spark, family, [line]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    notification_wait(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=files).awaitTermination()
    got = {r.impression_id: r.notified for r in wait_decisions(spark, f"{scratch}/out").collect()}
    assert got == {"1": True, "2": False}


def test_stream_over_an_empty_log(spark, scratch):
    log_rows(spark, "opt_notif", ["x"]).limit(0).write.parquet(f"{scratch}/in")
    notification_wait(spark, f"{scratch}/in", f"{scratch}/out").awaitTermination()
    report = streamed_campaign_reconciliation(wait_decisions(spark, f"{scratch}/out"), campaigns(spark, [(1, "A", [1])]))
    assert [tuple(r)[:4] for r in report.collect()] == [(1, 0, 0, 0)]
