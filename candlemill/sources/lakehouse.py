"""The standard layout of one deployment's tables and stream checkpoints under a root folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from candlemill import schemas
from candlemill.sources.scratch import create_scratch_folder
from candlemill.sources.tables import BarTable, DatePartitionedTable, Table, UpsertTable

_TABLE_CLASSES = {
    "gold": BarTable,
    "upserted_bars": UpsertTable,
    "silver_archive": DatePartitionedTable,
}

# Reading one of these tables before it exists returns an empty DataFrame.
_SCHEMAS = {
    "silver": schemas.SILVER_SCHEMA,
    "gold": schemas.BARS_SCHEMA,
    "alerts": schemas.ALERTS_SCHEMA,
}


class Lakehouse:
    """A catalog of the tables under ``root``. Nothing is created until a job writes to them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        """``path_overrides`` maps table names to paths for tables stored outside the root."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._elsewhere = path_overrides or {}

        self.rejected_frames = self.table("rejected_frames")
        self.unidentified_records = self.table("unidentified_records")
        self.silver = self.table("silver")
        self.silver_archive = self.table("silver_archive")
        self.silver_deduplicated = self.table("silver_deduplicated")
        self.silver_clean = self.table("silver_clean")
        self.silver_quarantine = self.table("silver_quarantine")
        self.gold: BarTable = self.table("gold")
        self.charts = self.table("charts")
        self.detector = self.table("detector")
        self.scores = self.table("scores")
        self.alerts = self.table("alerts")
        self.refit_alerts = self.table("refit_alerts")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint folder, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "lakehouse").path)

    def path(self, name: str) -> str:
        """Return the path of a table or topic."""
        return self._elsewhere.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> Table:
        """Return the table with the given name, which need not be predefined."""
        return _TABLE_CLASSES.get(name, Table)(
            self.spark, self.path(name), _SCHEMAS.get(name)
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"
