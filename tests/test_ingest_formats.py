import datetime as dt
from decimal import Decimal

from conftest import log_rows

from bidtrail.ingest import (ingest_access_log, ingest_counters, ingest_deliveries, ingest_exchange_requests,
                             ingest_exchange_responses, ingest_first_hits, ingest_native_notifications,
                             ingest_native_requests, ingest_native_responses, ingest_pixel_log,
                             ingest_profile_targeting)

# All lines below are invented for the tests (ids, users, addresses and sites are made up).


def test_native_requests_keep_separators(spark):
    lines = ["40107158309792658601T040, 40, uid=7&sid=70007, more", ", 40, x", "a, b, c", "only, two"]
    out = ingest_native_requests(log_rows(spark, "native_requests", lines)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 1 and good[0].params == "uid=7&sid=70007, more" and good[0].partner == 40
    assert good[0].impression_id == "401071583097926586" and good[0].auction_id == "40107158309792658601"
    assert len(out) == 4


def test_native_response_status(spark):
    lines = ['r1, 40, 12, {"bid":{"cpm":1.25}}', 'r2, 40, 12, {"bid":null}', 'r3, 40, 12, {}',
             'r4, 41, 12, {"bid":{"cpm":"n/a"}}', 'r5, 40, 12, {"bid":{"cpm":1, "x":", "}}', 'r6, 40, 12, {"bid"',
             'r7, 4x, 1, {}']
    out = {r.request_id: r for r in ingest_native_responses(log_rows(spark, "native_responses", lines)).collect()
           if r.reject_reason is None}
    assert (out["r1"].status, out["r1"].price) == ("bid", Decimal("1.25"))
    assert out["r2"].status == "no_bid" and out["r3"].status == "no_bid"
    assert (out["r4"].status, out["r4"].price) == ("invalid", None)
    assert out["r5"].price == Decimal("1")
    assert set(out) == {"r1", "r2", "r3", "r4", "r5"}


def test_native_notifications_repeated_and_empty_keys(spark):
    lines = ["i1, 40, iid=i1&uid=7&tpuid=x7&t=12&win=true&p=1.25&",
             "i2, 40, iid=i2&uid=7&tpuid=x7&t=12&win=false&p=0.5&r=floor&cid=5&rid=2",
             "i3, 40, iid=i3&uid=7&tpuid=&t=12&win=true&p=1",
             "i4, 40, iid=i4&uid=7&tpuid=x&t=1&win=true&p=1&p=2",
             "i5, 40, iid=i5&uid=7&tpuid=x&t=1&win=yes&p=1",
             "i6, 40, iid=i6&uid=7&tpuid=x&t=1&win=true&p=1&r="]
    out = {r.line.split(",")[0]: r for r in ingest_native_notifications(log_rows(spark, "native_notifications", lines))
           .collect()}
    assert out["i1"].reject_reason is None and out["i1"].win is True and out["i1"].reason is None
    assert out["i2"].reason == "floor" and out["i2"].cid == "5" and out["i2"].price == Decimal("0.5")
    assert out["i3"].reject_reason is not None
    assert out["i4"].reject_reason is not None
    assert out["i5"].reject_reason is not None
    assert out["i6"].reject_reason is None and out["i6"].reason is None


def test_exchange_requests_skip_error_five(spark):
    obj = '{"an_user_id":"700","page_url":"https://site.example/a, b","width":160}'
    lines = ["r1T045, " + obj, 'r2T045, {"request_error":true,"request_error_id":5},' + obj,
             'r3T045, {"request_error_id":6},' + obj, "r4T045 no payload", "r5T045, {cut"]
    out = {r.line.split(",")[0]: r for r in ingest_exchange_requests(log_rows(spark, "exchange_requests", lines))
           .collect()}
    assert out["r1T045"].page_url == "https://site.example/a, b" and out["r1T045"].width == "160"
    assert out["r2T045"].an_user_id == "700"
    assert out["r3T045"].an_user_id is None and out["r3T045"].reject_reason is None
    assert out["r4T045 no payload"].reject_reason is not None
    assert out["r5T045"].reject_reason is not None


def test_exchange_responses(spark):
    lines = ['40107158309792658601T045, 12, {"request_error":true,"no_bid":true,"request_error_id":8}',
             '40107158309792658602T045, 12, {"no_bid":false,"bid":1.5}', 'x, 1, {"bid":1}', 'x, {}']
    out = ingest_exchange_responses(log_rows(spark, "exchange_responses", lines)).collect()
    good = sorted([r for r in out if r.reject_reason is None], key=lambda r: r.request_id)
    assert [(r.no_bid, r.price, r.request_error_id) for r in good] == [(True, None, 8), (False, Decimal("1.5"), None)]
    assert good[0].auction_id == "40107158309792658601"
    assert len(out) == 4


def test_access_log(spark):
    lines = ['{"time":1583097926586,"ua":"Agent (iPad; x)","query":"v=2&iid=1&sid=TOKEN7&ws=&pup=true",'
             '"ip":"192.0.2.7"}',
             '{"time":1583097926586,"path":"/impr","ref":"http://x.example/pup","query":"a=%zz","ip":"i",'
             '"data":{"uid":"7","iid":"1","iidx":"01","sid":70007,"iFrame":true,"newUser":false}}',
             '{"time":1,"path":"/x"}', '{"time":1,"query":"q"']
    out = ingest_access_log(log_rows(spark, "ih_access", lines)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 2
    plain = [r for r in good if r.path is None][0]
    assert plain.data_iid is None and plain.ua == "Agent (iPad; x)"
    full = [r for r in good if r.path == "/impr"][0]
    assert full.data_sid == 70007 and full.iframe is True and full.new_user is False and full.query == "a=%zz"


def test_pixel_first_hits_counters(spark):
    pix = ["2020-03-01 21:25:26.586|||/rh/1/shop|||http://site.example/|||Agent (X11; x)|||401071583097926586",
           "2020-03-01 21:25:26.586|||/rh/1/shop||||||Agent|||", "2020-03-01 21:25:26|||a|||b|||c|||d", "a|||b"]
    out = ingest_pixel_log(log_rows(spark, "rh_pixel", pix)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 2 and {r.referrer for r in good} == {"http://site.example/", ""}
    hits = ["7,401071583097926586,1583097926586,http%3A%2F%2Fsite.example,Browser,1.0,OS 1,192.0.2.7,1,0,70007,"
            "/impr,v=2&sid=TOKEN7&pt=ads20%3DAcme+Motors",
            "7,1,x,r,a,b,c,d,e,f,g,h,i", "7,1,1,r,a,b,c,d,e,f,g,h,bad%zz", "1,2,3"]
    out = ingest_first_hits(log_rows(spark, "first_hits", hits)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 1 and good[0].query_string == "v=2&sid=TOKEN7&pt=ads20=Acme Motors"
    assert good[0].referrer_url == "http%3A%2F%2Fsite.example"
    assert good[0].time == dt.datetime(2020, 3, 1, 21, 25, 26, 586000)
    counters = ["70007,100001,1583097926586,192.0.2.7,7,0.05,2,0,401071583097926586", "1,2,3,4,5,0.0,0,7,",
                "1,2,3,4,5,x,0,7,8", "1,2,3,4,5,0,z,7,8", "1,2"]
    out = ingest_counters(log_rows(spark, "counters", counters)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert sorted((r.cost_text, r.cost, r.type_id, r.impression_id) for r in good) == [
        ("0.0", Decimal("0"), 0, ""), ("0.05", Decimal("0.05"), 2, "401071583097926586")]


def test_deliveries_and_profile(spark):
    show = ["2020-03-01 21:25:28,000 DEBUG t-1 [Show] Values{valid=true, slotId=70007, advertId=100001, "
            "impressionId='401071583097926586', queryString='iid=401071583097926586&cst=0.900000&nu=0'}",
            "2020-03-01 21:25:28,000 DEBUG t-1 [Show] Values{slotId=70007, impressionId='1', queryString='cst=1'}"]
    out = ingest_deliveries(log_rows(spark, "show", show)).collect()
    good = [r for r in out if r.reject_reason is None]
    assert len(good) == 1 and good[0].cost == Decimal("0.9") and good[0].advert_id == "100001"
    prof = ['2020-03-01 21:25:26.586"Unrecognized or unmapped key: {"uu":"7","publisherId":13002,"slotId":70007,'
            '"key":"ads20","value":"Acme+Motors"}',
            '2020-03-01 21:25:26.586"Unrecognized or unmapped key: {"uu":"7","publisherId":1,"slotId":2,'
            '"key":"ads21","value":"Stra\\u00dfe %C3%9C"}',
            '2020-03-01 21:25:26.586"Unrecognized or unmapped key: {"uu":"7","key":"k","value":"%zz"}',
            '2020-03-01 21:25:26.586 no separator']
    out = ingest_profile_targeting(log_rows(spark, "profile", prof)).collect()
    good = sorted([r for r in out if r.reject_reason is None], key=lambda r: r.key)
    assert [(r.publisher_id, r.value) for r in good] == [("13002", "Acme Motors"), ("1", "Straße Ü")]
    assert len(out) == 4
