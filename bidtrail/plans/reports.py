"""All written reports in one run over the landed tables, with a manifest of what the files hold."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.plans import audience, auctions, deals, inventory, logs, reconciliation, traffic
from bidtrail.plans.landing import LandedFolder, in_parallel
from bidtrail.sinks import write_lines
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.storage import shared_folder

#: Landed families that the reports read.
FAMILIES = ["opt_responses", "opt_notif", "openrtb_requests", "openrtb_responses", "native_requests", "native_responses",
            "native_notifications", "openrtb_notifications", "exchange_requests", "exchange_responses", "ih_access", "first_hits"]


class Report(NamedTuple):
    """How a report is written into a folder of its own, and how its records are found there.

    ``parts`` are listed even if they are empty.  They are values of the folder
    column ``key``, or without one the names of sub-folders.  ``separator`` marks
    a delimited file with a header; other files hold a record in each line, or
    several lines for each different value of the expression ``record``.
    """

    write: Callable[[LogFolder, str], None]
    parts: Sequence[str] = ("",)
    key: str | None = None
    separator: str | None = None
    record: str | None = None


def _write_campaign_extract(logs_: LogFolder, path: str) -> None:
    reconciliation.write_campaign_extract(reconciliation.campaign_extract(
        logs_.ingested("opt_notif"), reconciliation.CAMPAIGN_ADVERTS, reconciliation.PERIOD_START, reconciliation.PERIOD_END), path)


REPORTS = {
    "auction_outcomes": Report(lambda x, path: auctions.write_auction_outcomes(auctions.outcomes_from_folder(x), path),
                               auctions.OUTCOMES, "outcome"),
    "auction_timeline_requests": Report(lambda x, path: traffic.write_timeline(
        traffic.auction_timeline_requests(x.ingested("openrtb_requests")), path)),
    "auction_timeline_responses": Report(lambda x, path: traffic.write_timeline(
        traffic.auction_timeline_responses(x.ingested("openrtb_responses")), path)),
    "campaign_extract": Report(_write_campaign_extract, ("lines", "ids")),
    "campaign_reconciliation": Report(lambda x, path: reconciliation.write_campaign_reconciliation(
        reconciliation.campaign_reconciliation(x.ingested("opt_responses"), x.ingested("opt_notif"), x.campaigns,
                                               reconciliation.PERIOD_START, reconciliation.PERIOD_END), path), separator="\t"),
    "deal_competition": Report(lambda x, path: deals.write_deal_competition(deals.deal_competition(
        x.ingested("openrtb_requests"), auctions.bids_from_folder(x, auctions.EXCHANGE_PARTNER)), path)),
    "deal_report": Report(lambda x, path: deals.write_deal_report(deals.deal_report(
        x.ingested("openrtb_requests"), x.ingested("openrtb_responses"), x.ingested("openrtb_notifications")), path), separator=","),
    "first_hit_targeting": Report(lambda x, path: audience.write_first_hit_targeting(
        audience.first_hit_targeting(x.ingested("first_hits")), path), separator="\t"),
    "long_flagged_sessions": Report(lambda x, path: inventory.write_long_flagged_sessions(x.ingested("ih_access"), path),
                                    record="substring_index(value, '\t', 1)"),
    "partner_responses": Report(lambda x, path: write_lines(
        traffic.partner_responses(x.ingested("native_responses")), path, col="line")),
    "private_market_traffic": Report(lambda x, path: deals.write_private_market_traffic(deals.private_market_traffic(
        x.ingested("openrtb_requests"), x.ingested("openrtb_responses")), path), ("request", "response"), "kind"),
    "rejected_pages": Report(lambda x, path: inventory.write_rejected_requests(
        x.ingested("exchange_requests"), x.ingested("exchange_responses"), path)),
    "requests_by_slot": Report(lambda x, path: traffic.write_requests_by_slot(x.ingested("openrtb_requests"), path),
                               tuple(map(str, traffic.SLOTS)), "slot_id"),
    "word_count": Report(lambda x, path: write_lines(logs.word_count(x.log("tracking_log")), path)),
}


def written_records(spark: SparkSession, name: str, report: Report, path: str) -> DataFrame:
    """``(report, part, records)`` as the report's files have it; parts without files are missing."""

    def lines(folder: str, part: Column) -> DataFrame:
        if report.separator:
            found = spark.read.csv(folder, "first string", header=True, sep=report.separator, quote='"', escape='"', multiLine=True)
        else:
            found = spark.read.schema("value string" + (f", {report.key} string" if report.key else "")).text(folder)
        counted = F.count("*") if report.record is None else F.count_distinct(F.expr(report.record))
        return found.groupBy(part.alias("part")).agg(counted.alias("records"))

    if report.key or len(report.parts) == 1:
        found = lines(path, F.col(report.key) if report.key else F.lit(""))
    else:
        found = None
        for part in report.parts:
            one = lines(f"{path}/{part}", F.lit(part))
            found = one if found is None else found.union(one)
    return found.select(F.lit(name).alias("report"), "part", "records")


def publish_reports(logs_: LogFolder, target: str, at_once: int = 4) -> DataFrame:
    """Write every report under ``target``, replacing earlier files, and count the records of each part in its files.

    Reports are written as concurrent Spark jobs, ``at_once`` at a time.
    """
    spark = logs_.spark
    in_parallel([lambda name=name, report=report: report.write(logs_, f"{target}/{name}") for name, report in REPORTS.items()], at_once)
    expected = spark.createDataFrame([(name, part) for name, report in REPORTS.items() for part in report.parts], "report string, part string")
    found = None
    for name, report in REPORTS.items():
        records = written_records(spark, name, report, f"{target}/{name}")
        found = records if found is None else found.union(records)
    return expected.join(found, ["report", "part"], "left").na.fill(0, ["records"])


def run_publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the folder's reports from its landed tables into the cluster's shared folder."""
    logs_ = LandedFolder(spark, root, shared_folder(spark, "landing", root), FAMILIES)
    return publish_reports(logs_, shared_folder(spark, "reports", root))
