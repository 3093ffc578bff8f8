"""Builders of invented log lines for the analysis tests (all ids are made up)."""

from conftest import log_rows


def opt_response(iid, adverts, time="2026-03-04 10:00:00,000"):
    bids = ",".join('{"aid":%d,"ecpm":1.0}' % a for a in adverts)
    return f'{time}|{{"timestamp":"x","impression_id":{iid},"time_remaining":1,"response":{{"bids":[{bids}]}}}}'


def opt_notification(iid, kind="win", time="2026-03-04 10:00:01,000", advert=None):
    aid = f',"aid":{advert}' if advert is not None else ""
    return f'{time}|{iid}|{{"iid":"{iid}","uid":"7"{aid},"p":0.9,"type":"{kind}"}}'


def responses(spark, lines):
    from bidtrail.ingest import ingest_optimiser_responses
    return ingest_optimiser_responses(log_rows(spark, "opt_responses", lines))


def notifications(spark, lines):
    from bidtrail.ingest import ingest_optimiser_notifications
    return ingest_optimiser_notifications(log_rows(spark, "opt_notif", lines))


def campaigns(spark, rows):
    return spark.createDataFrame(rows, "campaign_id bigint, name string, advert_ids array<bigint>")
