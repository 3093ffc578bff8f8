"""A folder of landed tables: raw logs, the campaign map and exported id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.ingest import INGEST_JOBS
from bidtrail.ingest.common import good_rows
from bidtrail.sources.logs import FAMILY_TABLE, read_table


class LogFolder:
    """Tables under one root, read lazily as ``<root>/<name>.parquet``.

    ``ingested(family)`` runs that family's ingestion job over the table that
    carries it; ``good(family)`` keeps the parsed rows only.  Each table is
    opened once per folder object (listing files and reading the Parquet
    footer happen on the driver), and each family's ingestion plan is built
    once; both are immutable plans, so jobs that use a family twice share them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        self._ingested: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def log(self, table: str) -> DataFrame:
        return self.table(table).select("line", "source_file")

    def ingested(self, family: str) -> DataFrame:
        if family not in self._ingested:
            self._ingested[family] = INGEST_JOBS[family](self.log(FAMILY_TABLE[family]))
        return self._ingested[family]

    def good(self, family: str) -> DataFrame:
        return good_rows(self.ingested(family))

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def id_lists(self) -> DataFrame:
        return self.table("id_lists")
