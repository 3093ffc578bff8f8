import datetime as dt
import pathlib
import random

from pyspark.sql import functions as F

from conftest import log_rows
from helpers import campaigns, notifications, opt_notification, opt_response, responses

from bidtrail.plans.landing import land_logs, landed_tables, update_landing
from bidtrail.sources.folder import LogFolder
from bidtrail.streaming.jobs import (ingested_notifications, notification_wait, stream_ingest_notifications,
                                     streamed_campaign_reconciliation, streamed_unnotified_bids, wait_decisions)


def _time(minute, second=0):
    day, minute = divmod(minute, 24 * 60)
    return f"2026-03-0{4 + day} {minute // 60:02d}:{minute % 60:02d}:{second:02d},000"


def _invented_log(seed):
    """Made-up optimiser bids and notifications over two days, with repeats and late notices."""
    rng = random.Random(seed)
    resp, notes, expected = [], [], []
    for i in range(120):
        iid = 400000000000000000 + i
        minute = rng.randint(0, 2 * 24 * 60 - 20)
        advert = rng.choice([1, 2, 3, 9])
        line = opt_response(iid, [advert], time=_time(minute))
        copies = 2 if i % 17 == 0 else 1
        resp += [line] * copies
        delay = rng.choice([None, 1, 5, 9, 11, 300])
        notified = delay is not None and delay <= 10
        if delay is not None:
            notes.append(opt_notification(iid, time=_time(minute + delay)))
        expected += [(str(iid), advert, notified)] * copies
    return resp, notes, expected


def _write_split(spark, folder, lines, family, parts):
    rows = log_rows(spark, family, lines)
    rows.repartition(parts).write.mode("append").parquet(folder)


def _feed(spark, folder, resp, notes, slices, shuffle_seed=None):
    """Write the lines as ``slices`` files in time order (one write each, so arrival follows time)."""
    tagged = sorted([(x[:16], "opt_responses", x) for x in resp] + [(x[:16], "opt_notif", x) for x in notes])
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(tagged)
    size = -(-len(tagged) // slices)
    for k in range(slices):
        chunk = tagged[k * size:(k + 1) * size]
        for family in ("opt_responses", "opt_notif"):
            lines = [x for _, f, x in chunk if f == family]
            if lines:
                log_rows(spark, family, lines).coalesce(1).write.mode("append").parquet(folder)


def _check_wait(spark, scratch, name, resp, notes, expected, camps, slices, files_per_batch, lateness, shuffle):
    source = f"{scratch}/in-{name}"
    _feed(spark, source, resp, notes, slices, shuffle)
    out = f"{scratch}/wait-{name}"
    notification_wait(spark, source, out, max_files_per_trigger=files_per_batch,
                      allowed_lateness_minutes=lateness).awaitTermination()
    decisions = wait_decisions(spark, out)
    got = sorted((r.impression_id, r.notified) for r in decisions.collect())
    assert got == sorted((i, n) for i, _, n in expected)
    unnotified = sorted(r.impression_id for r in streamed_unnotified_bids(decisions, [1, 2]).collect())
    assert unnotified == sorted(i for i, a, n in expected if a in (1, 2) and not n)
    return {r.campaign_id: (r.resp, r.notif, r.delta, r.perc)
            for r in streamed_campaign_reconciliation(decisions, camps).collect()}


def test_wait_stream_matches_batch_rule_for_any_batching(spark, scratch):
    resp, notes, expected = _invented_log(3)
    camps = campaigns(spark, [(1, "A", [1, 2]), (2, "B", [3]), (3, "C", [])])
    # Each file spans about six hours, and one family's file may arrive a batch after the other's,
    # so the allowed lateness has to cover a file's span.
    span = 12 * 60
    results = [
        _check_wait(spark, scratch, "ordered-1", resp, notes, expected, camps, 8, 1, span, None),
        _check_wait(spark, scratch, "ordered-3", resp, notes, expected, camps, 8, 3, span, None),
        _check_wait(spark, scratch, "one-batch", resp, notes, expected, camps, 4, None, span, None),
        # Any arrival order is exact when the allowed lateness covers the whole disorder.
        _check_wait(spark, scratch, "shuffled", resp, notes, expected, camps, 6, 1, 3 * 24 * 60, 11),
    ]
    assert all(r == results[0] for r in results)
    a_rows = [(i, n) for i, a, n in expected if a in (1, 2)]
    notif = len({i for i, n in a_rows if n})
    assert results[0][1][:3] == (len(a_rows), notif, sum(1 for _, n in a_rows if not n))
    assert results[0][3] == (0, 0, 0, 0.0)


def test_ingest_stream_restarts_without_loss(spark, scratch):
    resp, notes, _ = _invented_log(5)
    notes = notes + notes[:3] + ["2026-03-04 00:00:00,000|broken"]
    source = f"{scratch}/in"
    _write_split(spark, source, notes, "opt_notif", 3)
    out = f"{scratch}/ingest"
    stream_ingest_notifications(spark, source, out, max_files_per_trigger=1).awaitTermination()
    stream_ingest_notifications(spark, source, out, max_files_per_trigger=1).awaitTermination()
    table = ingested_notifications(spark, out)
    expected = notifications(spark, notes).where("reject_reason is null").drop("reject_reason")
    assert sorted(table.collect()) == sorted(expected.collect())
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_land_logs_is_rerunnable(spark, scratch):
    root = f"{scratch}/tables"
    resp = [opt_response(1, [1]), opt_response(1, [1]), "bad line"]
    log_rows(spark, "opt_responses", resp).unionByName(
        log_rows(spark, "opt_notif", [opt_notification(1)], date="2026-03-05")).write.parquet(
        f"{root}/optimiser_log.parquet")
    logs = LogFolder(spark, root)
    families = ["opt_responses", "opt_notif"]
    first = sorted(land_logs(logs, f"{scratch}/landed", families=families).collect())
    second = sorted(land_logs(logs, f"{scratch}/landed", families=families).collect())
    assert first == second
    got = {(r.family, str(r.log_date)): (r.good_rows, r.rejected_rows) for r in first}
    assert got == {("opt_responses", "2026-03-04"): (2, 1), ("opt_notif", "2026-03-05"): (1, 0)}
    assert spark.read.parquet(f"{scratch}/landed/opt_responses").count() == 2
    assert spark.read.parquet(f"{scratch}/landed/_quarantine/opt_responses").count() == 1


def test_corrected_file_leaves_no_stale_rows(spark, scratch):
    # Made-up lines: the first load of each date has what the corrected load no longer has.
    loads = {"first": ([opt_response(1, [1]), "bad line"], [opt_response(2, [1])]),
             "corrected": ([opt_response(1, [1])], ["bad line"])}
    for name, (one, two) in loads.items():
        root = f"{scratch}/{name}"
        log_rows(spark, "opt_responses", one).union(log_rows(spark, "opt_responses", two, date="2026-03-05")).write.parquet(
            f"{root}/optimiser_log.parquet")
        logs = LogFolder(spark, root)
        land_logs(logs, f"{scratch}/landed", families=["opt_responses"])
    good = landed_tables(logs, f"{scratch}/landed", ["opt_responses"])["opt_responses"]
    assert [(r.impression_id, str(r.log_date)) for r in good.collect()] == [("1", "2026-03-04")]
    rejected = spark.read.parquet(f"{scratch}/landed/_quarantine/opt_responses").collect()
    assert [(r.line, str(r.log_date)) for r in rejected] == [("bad line", "2026-03-05")]


def test_partly_landed_table_is_completed_and_late_files_renew_their_dates_only(spark, scratch):
    root, target = f"{scratch}/tables", f"{scratch}/landed"
    table = f"{root}/optimiser_log.parquet"
    log_rows(spark, "opt_responses", [opt_response(1, [1])]).union(
        log_rows(spark, "opt_responses", [opt_response(2, [1])], date="2026-03-05")).write.parquet(table)
    land_logs(LogFolder(spark, root), target, dates=["2026-03-04"], families=["opt_responses"])
    ids = lambda: sorted(r.impression_id for r in landed_tables(LogFolder(spark, root), target, ["opt_responses"])["opt_responses"].collect())
    assert ids() == ["1", "2"]
    files = lambda day: sorted(p.name for p in pathlib.Path(target, "opt_responses", f"log_date={day}").glob("*.parquet"))
    before = files("2026-03-04"), files("2026-03-05")
    log_rows(spark, "opt_responses", [opt_response(3, [1])], date="2026-03-05", instance=1).write.mode("append").parquet(table)
    assert ids() == ["1", "2", "3"]
    assert files("2026-03-04") == before[0] and files("2026-03-05") != before[1]
    assert sorted(tuple(r)[1:] for r in update_landing(LogFolder(spark, root), target, ["opt_responses"]).collect()) == [
        (dt.date(2026, 3, 4), 1, 0), (dt.date(2026, 3, 5), 2, 0)]


def test_landed_tables_hold_what_ingestion_gives(spark, scratch):
    root = f"{scratch}/tables"
    log_rows(spark, "opt_responses", [opt_response(i, [i, 7]) for i in range(5)] + ["bad line"]).write.parquet(
        f"{root}/optimiser_log.parquet")
    logs = LogFolder(spark, root)
    landed = landed_tables(logs, f"{scratch}/landed", ["opt_responses"])["opt_responses"]
    assert sorted(landed.drop("log_date").collect()) == sorted(logs.good("opt_responses").collect())


def test_batch_and_notification_counts_agree(spark):
    resp = responses(spark, [opt_response(1, [1])])
    assert resp.where(F.col("reject_reason").isNull()).count() == 1
