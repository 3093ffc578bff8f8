from conftest import log_rows
from helpers import campaigns, notifications, opt_notification, opt_response, responses

from bidtrail.plans.reconciliation import (campaign_reconciliation, cross_check_ids, find_id_mentions,
                                           id_list_diff, unnotified_bids)

START, END = "2026-03-04 00:00:00", "2026-03-05 00:00:00"
GOLDEN_RESPONSES = [(1, 2), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 5)]
CAMPAIGNS = [(1, "A", [1, 2]), (2, "B", [3, 4]), (3, "C", [5]), (4, "D", [6])]


def report(spark, response_pairs, extra_notes=()):
    resp = responses(spark, [opt_response(i, [a]) for i, a in response_pairs])
    notes = notifications(spark, [opt_notification(1, "loss"), opt_notification(2), opt_notification(3),
                                  *extra_notes])
    out = campaign_reconciliation(resp, notes, campaigns(spark, CAMPAIGNS), START, END)
    return {r.campaign_id: (r.resp, r.notif, r.delta, r.perc, r.iids) for r in out.collect()}


def test_golden_case(spark):
    assert report(spark, GOLDEN_RESPONSES) == {
        1: (2, 2, 0, 0.0, ""), 2: (2, 1, 1, 50.0, "4"), 3: (3, 0, 3, 100.0, "5,6,7"), 4: (0, 0, 0, 0.0, "")}


def test_repeated_response_counts_twice(spark):
    out = report(spark, GOLDEN_RESPONSES + [(1, 2)])
    assert out[1] == (3, 2, 0, 33.33, "")


def test_two_adverts_of_one_campaign_count_once_and_two_campaigns_both(spark):
    resp = responses(spark, [opt_response(8, [1, 2]), opt_response(9, [1, 3])])
    notes = notifications(spark, [opt_notification(9)])
    out = {r.campaign_id: (r.resp, r.notif, r.delta)
           for r in campaign_reconciliation(resp, notes, campaigns(spark, CAMPAIGNS), START, END).collect()}
    assert out[1] == (2, 1, 1) and out[2] == (1, 1, 0)


def test_period_bounds_are_open(spark):
    resp = responses(spark, [opt_response(1, [1], time="2026-03-04 00:00:00,000"),
                             opt_response(2, [1], time="2026-03-04 12:30:00,000"),
                             opt_response(3, [1], time="2026-03-05 00:00:00,000")])
    notes = notifications(spark, [opt_notification(2, time="2026-03-05 00:00:00,000")])
    out = {r.campaign_id: (r.resp, r.notif, r.iids)
           for r in campaign_reconciliation(resp, notes, campaigns(spark, CAMPAIGNS), START, END).collect()}
    assert out[1] == (1, 0, "2")


def test_unnotified_bids_allow_late_notifications(spark):
    resp = responses(spark, [opt_response(1, [1]), opt_response(2, [1]), opt_response(2, [1]),
                             opt_response(3, [9])])
    notes = notifications(spark, [opt_notification(1, time="2026-03-09 10:00:00,000")])
    out = unnotified_bids(resp, notes, [1], START, END)
    assert sorted(r.impression_id for r in out.collect()) == ["2", "2"]


def test_id_list_diff_keeps_duplicates(spark):
    notes = notifications(spark, [opt_notification(i) for i in (1, 1, 2, 2, 3)] + [opt_notification(4, "loss")])
    ids = spark.createDataFrame([("warehouse", " 1 "), ("warehouse", "9"), ("warehouse", ""), ("check", "2")],
                                "list_name string, id string")
    assert sorted(r.impression_id for r in id_list_diff(notes, ids).collect()) == ["2", "2", "3"]
    assert sorted(r.impression_id for r in cross_check_ids(notes, ids).collect()) == ["2", "2"]


def test_mentions_match_brute_force(spark):
    import random
    rng = random.Random(7)
    ids = ["40013177284255802301", "400221772803992820", "12", "a-b", "x]y"]
    lines = []
    for _ in range(200):
        parts = [rng.choice(["T040", "40013177284255802301T040", "x", "4002217728039928", "400221772803992820",
                             "1", "2", "a-", "b", "x]y", " ", ", "]) for _ in range(rng.randint(0, 6))]
        lines.append("".join(parts))
    lines += lines[:5]
    raw = log_rows(spark, "native_requests", lines)
    id_rows = spark.createDataFrame([("mentions", i) for i in ids] + [("mentions", "  "), ("other", "x")],
                                    "list_name string, id string")
    got = sorted(r.line for r in find_id_mentions(raw, id_rows).collect())
    expected = sorted(line for line in lines if any(i in line for i in ids))
    assert got == expected


def test_campaign_assignment_counts_each_response_once(spark):
    from bidtrail.operators.joins import assign_campaigns
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 9]), (3, []), (4, [5, 6, 5]), (5, [7])]
    resp = responses(spark, [opt_response(i, a) for i, a in rows])
    resp = resp.where("reject_reason is null").select("impression_id", "advert_ids")
    plan = CAMPAIGNS + [(5, "E", [1, 5, 5]), (6, "F", [])]
    got = sorted(tuple(r) for r in assign_campaigns(resp, campaigns(spark, plan), ["impression_id"])
                 .groupBy("campaign_id", "impression_id").sum("rows").collect())
    counts = {}
    for campaign, _, adverts in plan:
        for impression, bids in rows:
            if set(adverts) & set(bids):
                counts[campaign, str(impression)] = counts.get((campaign, str(impression)), 0) + 1
    assert got == sorted((*key, n) for key, n in counts.items())
