from decimal import Decimal

from conftest import log_rows

from bidtrail.ingest import (ingest_openrtb_notifications, ingest_openrtb_requests, ingest_openrtb_responses,
                             ingest_supply_responses)

# Invented OpenRTB records; ids, sites and partners are made up for the tests.
REQUEST = ('{"time":1583097926586,"tpid":38,"request":{"id":"40107158309792658601T038","imp":[{"id":"1",'
           '"tagid":"70007","pmp":{"deals":[{"id":"deal-a","bidfloor":1.0},{"id":"deal-b","bidfloor":0.5}]}},'
           '{"id":"2","tagid":"70008"}],"site":{"id":"3","page":"http://site.example/a,b","publisher":{"id":"13002"}},'
           '"user":{"id":"7"},"device":{"ip":"192.0.2.7","ua":"Agent","language":"de"},"tmax":80}}')
RESPONSE = ('{"time":1583097926626,"tpid":38,"requestId":"40107158309792658601T038","responseTime":40,'
            '"response":{"id":"40107158309792658601T038","seatbid":[{"bid":[{"id":"0","impid":"1","price":1.25,'
            '"crid":"c1","adomain":["shop.example"],"ext":{"avn":"Shop","agn":"Agency"}}]},'
            '{"bid":[{"id":"1","impid":"2","price":0.5,"crid":"c2","adomain":[]}]}]}}')


def test_request_fields(spark):
    lines = [REQUEST, '{"time":1,"tpid":36,"request":{"id":"r2","imp":[]}}',
             '{"time":1583097926586,', '  "tpid":38,', '{"tpid":38,"request":{"id":"x"}}', '{}']
    out = ingest_openrtb_requests(log_rows(spark, "openrtb_requests", lines)).collect()
    assert len(out) == 6
    good = {r.request_id: r for r in out if r.reject_reason is None}
    assert set(good) == {"40107158309792658601T038", "r2"}
    r = good["40107158309792658601T038"]
    assert r.impression_id == "401071583097926586" and r.auction_id == "40107158309792658601"
    assert [i.tagid for i in r.impressions] == ["70007", "70008"]
    assert [(d.id, d.bidfloor) for d in r.impressions[0].deals] == [("deal-a", Decimal("1")), ("deal-b", Decimal("0.5"))]
    assert r.impressions[1].deals == []
    assert r.page == "http://site.example/a,b" and r.domain is None and r.publisher_id == "13002"
    assert r.user_id == "7" and r.device_ua == "Agent" and r.language == "de" and r.tmax == 80 and r.tpid == 38


def test_response_fields_and_fallback_id(spark):
    escaped = RESPONSE.replace('"crid":"c1"', '"crid":"c1\\nx"')
    older = ('{"time":1583097926700,"tpid":48,"responseTime":12,"response":{"id":"40107158309792658601T048",'
             '"http-status":204}}')
    lines = [RESPONSE, escaped, older, '{"time":1,"tpid":1,"response":{}}', '"seatbid":[]}}']
    out = ingest_openrtb_responses(log_rows(spark, "openrtb_responses", lines)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 3
    first = good[0]
    assert [b.price for b in first.bids] == [Decimal("1.25"), Decimal("0.5")]
    assert first.bids[0].avn == "Shop" and first.bids[1].avn is None and first.no_bid is False
    assert first.response_time == 40
    old = [r for r in good if r.tpid == 48][0]
    assert old.request_id == "40107158309792658601T048" and old.http_status == 204 and old.no_bid is True
    assert old.bids == []


def test_notifications_one_row_per_notice(spark):
    two = ('{"time":1583097927586,"tpid":38,"notifications":{"notifications":[{"id":"40107158309792658601T038",'
           '"impid":"1","win":false,"p":1.5,"r":"cpm"},{"id":"40107158309792658602T038","impid":"1","dealid":"d",'
           '"win":true,"p":2}]}}')
    lines = [two, two, '{"time":1,"tpid":38,"notifications":{"notifications":[]}}', 'cut {"time":']
    out = ingest_openrtb_notifications(log_rows(spark, "openrtb_notifications", lines)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 4
    assert sorted({(r.notice_index, r.win, r.deal_id, r.reason) for r in good}) == [
        (0, False, None, "cpm"), (1, True, "d", None)]
    bad = [r for r in out if r.reject_reason is not None]
    assert len(bad) == 2 and all(r.notice_index is None and r.request_id is None for r in bad)


def test_supply_responses(spark):
    lines = ['{"time":1583097926700,"requestId":"r-1","tpid":"101","response":{"id":"r-1","seatbid":[{"bid":[{"id":'
             '"401071583097926586","impid":"0","price":1.1,"adid":"100001"}]}]}}',
             '{"time":1583097926700,"requestId":"r-2","response":{"http-status":204}}',
             '{"time":1583097926700,"response":{}}']
    out = ingest_supply_responses(log_rows(spark, "ssp_responses", lines)).collect()
    good = {r.request_id: r for r in out if r.reject_reason is None}
    assert good["r-1"].bids[0].impression_id == "401071583097926586" and good["r-1"].partner == "101"
    assert good["r-2"].http_status == 204 and good["r-2"].bids == [] and good["r-2"].partner is None
    assert len(out) == 3
