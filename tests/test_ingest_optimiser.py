import datetime as dt
from decimal import Decimal

from conftest import log_rows

from bidtrail.ingest import (ingest_notification_errors, ingest_optimiser_notifications,
                             ingest_optimiser_responses)

# Invented optimiser lines; ids and adverts are made up for the tests.
RESPONSE = ('2026-03-04 12:30:01,234|{"timestamp":"2026-03-04T12:30:01.234Z","impression_id":401071583097926586,'
            '"time_remaining":20,"response":{"bids":[{"aid":100001,"ecpm":1.25,"firstPrice":false},'
            '{"aid":100002,"ecpm":0.05}],"iid":"401071583097926586"},"extra":1}')


def test_optimiser_response_fields(spark):
    lines = [RESPONSE, RESPONSE,
             '2026-03-04 12:30:02,000|{"timestamp":"bad+01:00Z","impression_id":7,"response":{"bids":[]}}',
             "no separator here",
             '2026-03-04 24:00:00,000|{"impression_id":1}',
             '2026-03-04 12:30:03,000|{"impression_id":1,"response":{"bids":[{"aid":1',
             '2026-03-04 12:30:04,000|{"impression_id":"x"}',
             '2026-03-04 12:30:05,000|{"time_remaining":3}']
    out = ingest_optimiser_responses(log_rows(spark, "opt_responses", lines)).collect()
    assert len(out) == len(lines)
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 3
    first = good[0]
    assert first.impression_id == "401071583097926586"
    assert first.log_time == dt.datetime(2026, 3, 4, 12, 30, 1, 234000)
    assert first.time_remaining == 20
    assert first.advert_ids == [100001, 100002]
    assert first.bids[0].ecpm == Decimal("1.25") and first.bids[0].first_price is False
    assert first.bids[1].first_price is None
    assert first.response_iid == "401071583097926586"
    odd = [r for r in good if r.impression_id == "7"][0]
    assert odd.timestamp_text == "bad+01:00Z" and odd.advert_ids == []
    bad = [r for r in out if r.reject_reason is not None]
    assert len(bad) == 5
    assert all(r.impression_id is None and r.log_time is None for r in bad)


def test_other_families_are_skipped(spark):
    rows = log_rows(spark, "opt_notif", [RESPONSE])
    assert ingest_optimiser_responses(rows).count() == 0


def test_optimiser_notification_fields(spark):
    lines = ['2026-03-04 12:30:02,586|401071583097926586|{"iid":"401071583097926586","uid":"7","aid":100001,'
             '"p":0.9,"time":"2026-03-04T12:30:02Z","type":"win"}',
             '2026-03-04 12:30:03,000|401071583097926587|{"iid":"401071583097926587","uid":"8","p":0.50,'
             '"type":"loss","r":"FLOOR"}',
             '2026-03-04 12:30:03,000||{"type":"win"}',
             '2026-03-04 12:30:03,000|only two',
             '2026-03-04 12:30:03,000|1|{cut']
    out = ingest_optimiser_notifications(log_rows(spark, "opt_notif", lines)).collect()
    good = sorted([r for r in out if r.reject_reason is None], key=lambda r: r.impression_id)
    assert [r.win for r in good] == [True, False]
    assert good[0].advert_id == 100001 and good[1].advert_id is None
    assert good[1].reason == "FLOOR" and good[1].price == Decimal("0.5")
    assert good[0].notice_time == "2026-03-04T12:30:02Z"
    assert sum(r.reject_reason is not None for r in out) == 3


def test_notification_error_fields(spark):
    head = "2026-03-02 02:00:01,000|Error sending notification BidOptimisationWinLossNotification "
    tail = " to http://bidder.example/notify"
    lines = [head + "[impressionId=40107158302800000, userId=7, winningPrice=0.9, win=false, reason=null, "
                    "winningAdvertId=100001, tpuid=, attempt=false]" + tail,
             head + "[impressionId=401071583028000001, userId=8, winningPrice=1.25, win=true, reason=CPM, "
                    "winningAdvertId=100007, tpuid=tp8, attempt=true]" + tail,
             head + "[impressionId=1, userId=8, winningPrice=n/a, win=true]" + tail,
             head + "[impressionId=1, userId=8, winningPrice=1, win=maybe]" + tail,
             head + "no list" + tail]
    out = ingest_notification_errors(log_rows(spark, "opt_notif_error", lines)).collect()
    good = sorted([r for r in out if r.reject_reason is None], key=lambda r: r.impression_id)
    assert len(good) == 2
    first = [r for r in good if r.impression_id == "40107158302800000"][0]
    assert first.reason is None and first.tpuid == "" and first.win is False and first.attempt is False
    assert first.winning_advert_id == 100001 and first.winning_price == Decimal("0.9")
    second = [r for r in good if r.impression_id == "401071583028000001"][0]
    assert second.reason == "CPM" and second.tpuid == "tp8" and second.win is True
    assert sum(r.reject_reason is not None for r in out) == 3


def test_strict_mode_fails_on_reject(spark):
    import pytest
    rows = log_rows(spark, "opt_responses", [RESPONSE, "broken"])
    with pytest.raises(Exception):
        ingest_optimiser_responses(rows, strict=True).collect()
    assert ingest_optimiser_responses(log_rows(spark, "opt_responses", [RESPONSE]), strict=True).count() == 1


def test_time_parse_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = ingest_optimiser_responses(log_rows(spark, "opt_responses", [RESPONSE]))
        millis = out.select(F.unix_millis("log_time")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert millis == int(dt.datetime(2026, 3, 4, 12, 30, 1, 234000, tzinfo=dt.timezone.utc).timestamp() * 1000)
