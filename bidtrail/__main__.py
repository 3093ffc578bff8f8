"""Run one analysis over a folder of tables and write its result.

    python -m bidtrail <analysis> <root> <output> [--format csv|parquet|json]

``<analysis>`` is the name of a ``run_*`` function without the prefix, for
example ``campaign_reconciliation``; ``python -m bidtrail --list`` prints them.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from bidtrail.plans import (audience, auctions, bidding, deals, delivery, ingestion, inventory, landing, logs,
                            reconciliation, reports, slot_yield, traffic)
from bidtrail.sinks import write_report
from bidtrail.streaming import jobs as streaming

MODULES = [reconciliation, auctions, deals, traffic, inventory, audience, logs, landing, ingestion, bidding, delivery,
           slot_yield, reports, streaming]


def analyses() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name[4:]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bidtrail", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet", "json"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = analyses()
    if args.list or not args.analysis:
        print("\n".join(sorted(found)))
        return 0
    if args.analysis not in found or not args.root or not args.output:
        parser.error("give a known analysis, the input folder and an output folder")
    spark = SparkSession.builder.appName(f"bidtrail-{args.analysis}").getOrCreate()
    result = found[args.analysis](spark, args.root)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        write_report(result, args.output, sep=",")
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
