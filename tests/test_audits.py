"""Audits, floors and users on small made-up logs; every id, price and user is invented."""

from decimal import Decimal

from conftest import log_rows, rows_of
from helpers import notifications, opt_notification, opt_response, responses

from bidtrail.ingest import (ingest_access_log, ingest_counters, ingest_deliveries, ingest_first_hits,
                             ingest_notification_errors, ingest_openrtb_requests, ingest_pixel_log)
from bidtrail.plans.audits import audited_charges, cause_totals, charge_totals, missing_notification_causes
from bidtrail.plans.floors import floor_price_advice
from bidtrail.plans.users import credited_hits, pixel_attribution, user_identity_graph


def shown(iid, advert, user="", time="2026-03-04 10:00:00,000"):
    return f"{time} slotId=5, advertId={advert}, impressionId='{iid}', queryString='uid={user}&cst=0.5'"


def deliveries(spark, lines):
    return ingest_deliveries(log_rows(spark, "show", lines))


def test_the_first_problem_of_a_charge_counts(spark):
    charge = lambda iid, advert=1, time="10:00", cost="0.2", kind=2: f"s,{advert},{time},ip,u,{cost},{kind},0,{iid}"
    lines = [charge("a"), charge("a"), charge("a", time="10:01"), charge("a", time="09:59"), charge("a", kind=4), charge("a", advert=2),
             charge("b"), charge(""), charge("", time="x"), charge("c", cost="0"), charge("d", kind=1)]
    hits = [f'{{"time":1772600000000,"path":"{path}","query":"{query}"}}' for path, query in (("/clk", "x=1&iid=a"), ("/imp", "iid=b"))]
    audited = audited_charges(ingest_counters(log_rows(spark, "counters", lines)), deliveries(spark, [shown("a", 1), shown("b", 1)]),
                              ingest_access_log(log_rows(spark, "ih_access", hits))).cache()
    found = sorted((r.impression_id, r.advert_id, r.time_text, r.type_id, r.problem or "") for r in audited.collect())
    assert found == [("", "1", "10:00", 2, "no_impression"), ("", "1", "x", 2, "no_impression"), ("a", "1", "09:59", 2, ""),
                     ("a", "1", "10:00", 2, "charged_twice"), ("a", "1", "10:00", 4, ""), ("a", "1", "10:01", 2, "charged_twice"),
                     ("a", "2", "10:00", 2, "not_delivered"), ("b", "1", "10:00", 2, "not_clicked")]
    totals = {r.problem: (r.charges, r.cost) for r in charge_totals(audited).collect()}
    assert totals[None] == (2, Decimal("0.4")) and totals["charged_twice"] == (2, Decimal("0.4"))


def test_each_cause_of_a_missing_notification(spark):
    ids = [400000000000000000 + i for i in range(7)]
    bids = [opt_response(i, [1, 2]) for i in ids] + [opt_response(ids[3], []), opt_response(ids[3], [7])]
    notices = [opt_notification(ids[0]), f"no time|{ids[1]}99|broken"]
    error = f"2026-03-04 10:00:00,000|Error sending notification [impressionId={ids[2]}, userId=1, winningPrice=1, win=true] x"
    causes = missing_notification_causes(
        responses(spark, bids), notifications(spark, notices), ingest_notification_errors(log_rows(spark, "opt_notif_error", [error])),
        deliveries(spark, [shown(ids[3], 7), shown(ids[4], 9), shown(ids[1], 1), shown(ids[6], "99999999999999999999")])).cache()
    assert rows_of(causes, "impression_id", "bids", "cause") == [
        (str(ids[1]), 1, "unreadable"), (str(ids[2]), 1, "send_failed"), (str(ids[3]), 3, "win_unreported"),
        (str(ids[4]), 1, "loss_unreported"), (str(ids[5]), 1, "not_delivered"), (str(ids[6]), 1, "loss_unreported")]
    assert dict(map(tuple, cause_totals(causes).collect()))["loss_unreported"] == 2


def test_floor_keeps_decimals_and_takes_the_lowest_of_equals(spark):
    auctions = [("a", "5", "1"), ("a", "3", None), ("a", "2", "2"), ("b", "4", "4"), ("c", "0.0000003", "0.0000001")]
    rows = [(slot, Decimal(top), second and Decimal(second)) for slot, top, second in auctions]
    got = floor_price_advice(spark.createDataFrame(rows, "slot_id string, top_price decimal(18,7), second_price decimal(18,7)"))
    number = lambda *values: tuple(map(Decimal, values))
    assert rows_of(got, "slot_id", "auctions", "floor", "sold", "earned", "earned_without") == [
        ("a", 3, *number("2", "3", "6", "3")), ("b", 1, *number("0", "1", "4", "4")), ("c", 1, *number("0.0000003", "1", "0.0000003", "0.0000001"))]


def test_ids_form_a_person_over_a_long_chain(spark):
    chain = [("own", str(i + step), str(i)) for i in range(40) for step in (0, 1)]
    rows = chain + [("exchange", "5", "x"), ("own", "z", "x"), ("own", "alone", "y")]
    got = user_identity_graph(spark.createDataFrame(rows, "space string, id string, impression_id string"))
    persons = {(r.space, r.id): (r.person, r.impressions) for r in got.collect()}
    assert {persons["own", str(i)][0] for i in range(41)} == {"own:0"} and persons["own", "7"][1] == 2
    assert persons["own", "z"] == persons["exchange", "5"] == ("exchange:5", 1) and persons["own", "alone"] == ("own:alone", 1)


def test_a_pixel_hit_is_credited_to_the_last_delivery_within_a_day(spark):
    pixel = lambda day_time, iid: f"2026-03-{day_time}.000|||p|||r|||agent|||{iid}"
    pixels = [pixel("05 10:00:00", "i1"), pixel("05 10:00:00", "i1"), pixel("05 10:00:01", "i1"), pixel("04 09:00:00", "i1"),
              pixel("05 00:00:01", "i1"), pixel("05 00:00:01", "unknown"), pixel("05 00:00:01", "")]
    first_hits = [f"{user},i1,1772600000000,r,n,v,os,ip,0,0,s,u,q" for user in ("v", "u", "")]
    lines = [shown("d2", 2, "u"), shown("d1", 3, "u"), shown("d1", 10, "u"), shown("d0", 1, "v", "2026-03-05 09:00:00,000"), shown("d9", 1)]
    got = pixel_attribution(ingest_pixel_log(log_rows(spark, "rh_pixel", pixels)), deliveries(spark, lines),
                            ingest_openrtb_requests(log_rows(spark, "openrtb_requests", [])),
                            ingest_first_hits(log_rows(spark, "first_hits", first_hits))).cache()
    found = sorted((str(r.time)[8:], r.impression_id, r.user_id or "", r.advert_id or "", r.delivered_impression or "", r.delay_ms or 0)
                   for r in got.collect())
    day = 86_400_000
    assert found == [("04 09:00:00", "i1", "u", "", "", 0), ("05 00:00:01", "", "", "", "", 0), ("05 00:00:01", "i1", "u", "10", "d1", 50_401_000),
                     ("05 00:00:01", "unknown", "", "", "", 0), ("05 10:00:00", "i1", "u", "10", "d1", day), ("05 10:00:01", "i1", "u", "", "", 0)]
    assert rows_of(credited_hits(got), "pixel_id", "advert_id", "hits") == [("p", "10", 2)]
