"""bidtrail: Spark DataFrame jobs for real-time-bidding (RTB) auction logs.

The package turns raw log lines (bid requests, bid responses, win/loss
notifications, deliveries, ad-server hits and tracking records) into typed
tables and runs reconciliation, auction, deal, inventory-quality and audience
reports over them.  Every job is a plain ``DataFrame -> DataFrame`` function
built from Spark's built-in expressions, so the same plan runs on a laptop and
on a cluster.

Layout:

* ``sources``   - reading raw log lines, rotated archives, JSON and SQL views
* ``ingest``    - one job per log family that parses lines into typed rows
* ``functions`` - column expressions shared by the jobs (times, keys, query strings)
* ``operators`` - reusable table operators (filters, joins, ranking, aggregates)
* ``plans``     - the end-to-end analyses, each runnable on a folder of tables
* ``streaming`` - Structured Streaming versions of ingestion and reconciliation
* ``sinks``     - report, line and per-key writers
"""

__all__ = ["sources", "ingest", "functions", "operators", "plans", "streaming", "sinks"]
