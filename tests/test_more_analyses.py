import math
from decimal import Decimal


from conftest import log_rows

from bidtrail.ingest import ( ingest_native_requests,
                             ingest_native_responses, ingest_openrtb_notifications, ingest_openrtb_requests,
                             ingest_openrtb_responses)
from bidtrail.plans.deals import deal_bids_below_floor, deal_competition, deal_report, request_deals
from bidtrail.plans.traffic import (auction_timeline_requests, response_time_percentiles, timeline_counts,
                                    trace_impression)
from bidtrail.sources.folder import LogFolder

# Invented OpenRTB, native and delivery lines; every id, user, site and price is made up.
REQ = ('{{"time":{t},"tpid":{p},"request":{{"id":"{rid}","imp":[{{"id":"1","tagid":"70007","pmp":{{"deals":'
       '[{{"id":"dl-x","bidfloor":1.0}},{{"id":"dl-y","bidfloor":0.5}}]}}}}],"site":{{"id":"3","page":"http://p.example/a,b",'
       '"publisher":{{"id":"13002"}}}},"user":{{"id":"{u}"}}}}}}')


def req(rid, partner=38, t=1772582400000, user="7"):
    return REQ.format(t=t, p=partner, rid=rid, u=user)


def resp(rid, partner=38, price=None, status=None, extra=""):
    if status == 204:
        body = f'{{"id":"{rid}","http-status":204}}'
    elif price is None:
        body = f'{{"id":"{rid}","seatbid":[]}}'
    else:
        body = (f'{{"id":"{rid}","seatbid":[{{"bid":[{{"id":"b1","impid":"1","price":{price},"crid":"c9",'
                f'"adomain":["shop.example"],"ext":{{"avn":"Shop"}}{extra}}}]}}]}}')
    return f'{{"time":1772582400100,"tpid":{partner},"requestId":"{rid}","responseTime":5,"response":{body}}}'


def test_deal_report_flattening(spark):
    r1, r2, r3 = "40000000000000000101T038", "40000000000000000201T038", "40000000000000000301T038"
    requests = ingest_openrtb_requests(log_rows(spark, "openrtb_requests", [req(r1), req(r2), req(r3), req(r3)]))
    responses = ingest_openrtb_responses(log_rows(spark, "openrtb_responses", [
        resp(r1, price=1.5, extra=',"dealid":"dl-x"'), resp(r2, status=204), resp(r3, price=0.7)]))
    notes = ingest_openrtb_notifications(log_rows(spark, "openrtb_notifications", [
        '{"time":1,"tpid":38,"notifications":{"notifications":[{"id":"%s","impid":"1","win":false,"p":1.2,'
        '"r":"lost"}]}}' % r1]))
    out = {r.request_id: r for r in deal_report(requests, responses, notes, "dl-x", 38).collect()}
    assert out[r1].bid_type == "PD" and out[r1].bid == Decimal("1.5") and out[r1].adomain == "shop.example"
    assert out[r1].win is False and out[r1].lose_reason == "lost" and out[r1].slot_id == "70007"
    assert out[r2].bid_type == "NB" and out[r2].bid == Decimal("0") and out[r2].crid == "" and out[r2].avn == ""
    assert out[r3].bid_type == "OA" and out[r3].win is None
    assert deal_report(requests, responses, notes, "dl-x", 38).count() == 4
    floors = {(r.request_id, r.deal_id): r.bidfloor for r in request_deals(requests).collect()}
    assert floors[(r1, "dl-y")] == Decimal("0.5")
    below = deal_bids_below_floor(requests, responses).collect()
    assert sorted((b.request_id, b.price, b.floor) for b in below) == []
    cheap = ingest_openrtb_responses(log_rows(spark, "openrtb_responses", [resp(r3, price=0.4)]))
    below = deal_bids_below_floor(requests, cheap).collect()
    assert sorted((b.request_id, b.price, b.floor) for b in below) == [(r3, Decimal("0.4"), Decimal("0.5"))]


def test_trace_and_timeline(spark):
    seed = "40000177240960000001T038"
    requests = ingest_openrtb_requests(log_rows(spark, "openrtb_requests", [
        req(seed, user="100000000", t=1772582400000), req("40000177240960000001T036", t=1772604000000),
        req("40000177240960000002T038", t=1772582399999)]))
    native_req = ingest_native_requests(log_rows(spark, "native_requests", [
        "40000177240960000001T040, 40, uid=100000000&sid=70000",
        "40000177240960000001T041, 41, uid=1000000001&sid=70000",
        "40000177240960000109T040, 40, uid=100000000"]))
    native_resp = ingest_native_responses(log_rows(spark, "native_responses", [
        '40000177240960000001T040, 40, 1, {"bid":null}']))
    out = sorted((r.source, r.impression_id) for r in
                 trace_impression(requests, native_req, native_resp, "100000000", "400001772409600000").collect())
    assert out == [("native_request", "400001772409600000"), ("native_response", "400001772409600000"),
                   ("openrtb_request", "400001772409600000")]
    timeline = auction_timeline_requests(requests).collect()
    assert [(r.ts, r.id) for r in timeline] == [("2026-03-04T00:00:00.000Z", seed)]
    counts = timeline_counts(requests).collect()[0]
    assert (counts.before, counts.inside, counts.after) == (1, 1, 1)
    comp = deal_competition(requests, spark.createDataFrame(
        [(seed[:20], "openrtb", 38, Decimal("1.1"), "bid"), (seed[:20], "native", 40, Decimal("2.0"), "bid"),
         (seed[:20], "native", 38, Decimal("3.0"), "bid"), (seed[:20], "exchange", 45, None, "invalid")],
        "auction_id string, format string, partner int, price decimal(18,7), status string"), "dl-x", 38).collect()
    by_id = {r.auction_id: r for r in comp}
    assert [(b.partner, b.format) for b in by_id[seed[:20]].bids] == [(38, "openrtb"), (40, "native")]


def test_percentiles_within_allowed_rank_error(spark, data_dir):
    logs = LogFolder(spark, f"{data_dir}/sf0.01")
    rows = logs.good("openrtb_responses").where("response_time is not null").select("tpid", "response_time")
    times = {}
    for r in rows.collect():
        times.setdefault(r.tpid, []).append(r.response_time)
    out = response_time_percentiles(logs.ingested("openrtb_responses")).collect()
    assert {r.partner for r in out} == set(times)
    for r in out:
        values = sorted(times[r.partner])
        n = len(values)
        assert r.responses == n
        for q, got in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.partner, q)
