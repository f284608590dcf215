"""Replay recorded rows into a streaming job, for backfills or simulations."""

from collections import deque
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.clock import DAY, period_index
from candlemill.sources.folders import create_file_stream_reader
from candlemill.sources.scratch import create_scratch_folder
from candlemill.sources.topics import FolderTopic
from candlemill.streaming.control import Streams

_DELIVERY_DIR_PREFIX = "delivery="

_FILE_OPTIONS = {
    # Recorded data tends to be time-ordered, so few tasks write a delivery. Small row groups allow parallel reads.
    "parquet.block.size": 4 * 1024 * 1024,
    # The files are read only once, so dictionary encoding is not worth its cost.
    "parquet.enable.dictionary": False,
}


class Replay:
    """Replays recorded rows unchanged, in batches (deliveries) published to an inbox folder one at a time.

    One distributed write stages all the deliveries. Each is then published by a rename, so a stream sees
    all of its files at once. Exiting the context manager discards these copies of the rows.
    """

    def __init__(self, rows: DataFrame, delivery_id: Column):
        """Stage the rows by the integer expression ``delivery_id``; lower ids are delivered first."""
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(self._spark, "replay")
        self._waiting = self._folder / "waiting"
        self._inbox = (self._folder / "inbox").create()
        writer = rows.withColumn(
            "delivery", delivery_id.cast("long")
        ).write.partitionBy("delivery")
        writer.options(**_FILE_OPTIONS).parquet(self._waiting.path)
        ids = (
            int(name.removeprefix(_DELIVERY_DIR_PREFIX))
            for name in self._waiting.names(_DELIVERY_DIR_PREFIX)
        )
        self._pending = deque(sorted(ids))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the rows as they are delivered."""
        reader = create_file_stream_reader(self._spark).schema(self._schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)

    def topic(self) -> FolderTopic:
        """Return the inbox as a Bronze topic, for replaying Bronze records."""
        return FolderTopic(self._spark, self._inbox.path)

    def deliver_next(self) -> bool:
        """Publish the next delivery. Return False if none is pending."""
        if not self._pending:
            return False
        delivery_id = self._pending.popleft()
        (self._waiting / f"{_DELIVERY_DIR_PREFIX}{delivery_id}").publish_as(
            self._inbox / f"delivery-{delivery_id}"
        )
        return True

    def deliver_through(self, delivery_id: int) -> None:
        """Publish all pending deliveries up to and including ``delivery_id``."""
        while self._pending and self._pending[0] <= delivery_id:
            self.deliver_next()

    def run(self, query: StreamingQuery) -> None:
        """Publish the remaining deliveries, waiting for each to be fully processed, then stop the query."""
        with Streams(query) as queries:
            while self.deliver_next():
                queries.catch_up()


def assign_delivery_by_date(timestamp_col: str) -> Column:
    """Assign one delivery id per UTC date."""
    return period_index(timestamp_col, DAY)


def split_at(timestamp_col: str, cutoff: datetime) -> Column:
    """Assign rows before ``cutoff`` to delivery 0, and rows at or after it to delivery 1."""
    return (F.col(timestamp_col) >= cutoff).cast("int")


def assign_delivery_by_position(
    rows: DataFrame, position: Column, n_deliveries: int = 3
) -> Column:
    """Bucket rows into similarly sized deliveries by integer position. Equal positions share a delivery."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    bounds = rows.agg(F.percentile_approx(position, quantiles, 100)).first()[0] or []
    return sum((F.when(position > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
