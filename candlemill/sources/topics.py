"""The Bronze topic of unkeyed JSON events, backed by Kafka or a directory.

Both backends return the columns of ``schemas.BRONZE_SCHEMA``, so jobs work with either one.
"""

import math
import uuid
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.numbers import floor_div
from candlemill.session import get_shuffle_partitions
from candlemill.sources.folders import Folder, create_file_stream_reader

StartingOffsets = Literal["earliest", "latest"]

PART_COLUMN = "part"

# Bytes of topic files to read and split into parts per trigger when records_per_file is not set.
READ_AHEAD_BYTES = 64 * 1024 * 1024

_JOINED_TOPIC_METADATA_FILE = "joined_topic"
_FILE_COLUMN = "file"
_SLICE_COLUMN = "slice"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` connector must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        """Read all records that the topic still retains."""
        return kafka_to_bronze(
            self.spark.read.format("kafka").options(**self._source()).load()
        )

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        max_records: int | None = None,
    ) -> DataFrame:
        """Stream the topic, skipping lost offsets. Spark tracks the current offsets in ``checkpoint``."""
        options = {**self._source(), "startingOffsets": starting_offsets}
        if max_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return kafka_to_bronze(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, events: DataFrame, tag: str = "") -> None:
        """Publish each ``event`` with ``acks=all``. Delivery is at-least-once: a retried batch is resent."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        messages = events.select(F.col("event").cast("binary").alias("value"))
        messages.write.format("kafka").options(**options).save()

    def _source(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Split offset ranges so that a hot Kafka partition does not become a straggler task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Published records have an append time but no offsets.

    ``records_per_file`` caps the records in each published file. Spark's file source rate-limits by file,
    so this determines the number of files per trigger; without it, a byte limit is used. In both cases,
    :func:`split_batch_by_limit` splits batches that exceed the record limit.
    """

    spark: SparkSession
    path: str
    records_per_file: int | None = None

    def read(self) -> DataFrame:
        """Read all records in the topic."""
        return self.spark.read.schema(schemas.BRONZE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        max_records: int | None = None,
    ) -> DataFrame:
        """Stream the topic. ``starting_offsets`` applies only the first time ``checkpoint`` is used."""
        topic_dir = Folder(self.spark, self.path)
        if not topic_dir.exists():
            topic_dir.create()
        checkpoint_dir = Folder(self.spark, checkpoint)
        if checkpoint_dir.read_note(_JOINED_TOPIC_METADATA_FILE) is None:
            if starting_offsets == "latest":
                self._mark_present_files_as_seen(checkpoint)
            checkpoint_dir.write_note(_JOINED_TOPIC_METADATA_FILE, starting_offsets)
        if max_records is None:
            return self._follow()
        if not self.records_per_file:
            records = self._follow(maxBytesPerTrigger=READ_AHEAD_BYTES)
        elif max_files := max_records // self.records_per_file:
            records = self._follow(maxFilesPerTrigger=max_files)
        else:
            raise ValueError(
                f"Batches of {max_records} need records_per_file of at most that"
            )
        slice_index = floor_div(F.col("_metadata.row_index"), max_records)
        return records.withColumns(
            {_FILE_COLUMN: F.col("_metadata.file_path"), _SLICE_COLUMN: slice_index}
        )

    def publish(self, events: DataFrame, tag: str = "") -> None:
        """Atomically publish all ``event`` values as UTF-8. Repeating a ``tag`` is a no-op."""
        topic_dir = Folder(self.spark, self.path)
        batch_dir = topic_dir / f"batch-{tag or uuid.uuid4().hex}"
        if batch_dir.exists():
            return
        records = events.select(
            F.current_timestamp().alias("appended_at"),
            F.col("event").cast("binary").alias("payload"),
        )
        staging_dir = topic_dir.staging()
        records.write.option("maxRecordsPerFile", self.records_per_file or 0).parquet(
            staging_dir.path
        )
        staging_dir.publish_as(batch_dir)

    def _follow(self, **options: int) -> DataFrame:
        reader = (
            create_file_stream_reader(self.spark)
            .schema(schemas.BRONZE_SCHEMA)
            .options(**options)
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _mark_present_files_as_seen(self, checkpoint: str) -> None:
        """Run one no-op batch to advance the checkpoint to the end of the topic."""
        writer = self._follow().writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        )
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
        query.awaitTermination()


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, uri: str, records_per_file: int | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other URI."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri, records_per_file)
    servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected kafka://host:port/topic, not {uri}")
    return KafkaTopic(spark, servers, topic_name)


def split_batch_by_limit(
    batch_df: DataFrame, max_records: int | None
) -> tuple[DataFrame, int]:
    """Add a zero-based ``PART_COLUMN`` to a rate-limited topic's batch and return it with the part count.

    Each part has at most ``max_records`` records, and is identical on retry. Kafka enforces the limit itself.
    A file batch that exceeds it gets one part per slice of each file, distributed across tasks.
    """
    spark, counts_by_file = batch_df.sparkSession, {}
    if _SLICE_COLUMN in batch_df.columns:
        counts_df = (
            batch_df.groupBy(_FILE_COLUMN)
            .count()
            .select(F.md5(_FILE_COLUMN), _FILE_COLUMN, "count")
        )
        counts_by_file = {
            file: n_records for _, file, n_records in sorted(counts_df.collect())
        }
    if not counts_by_file or sum(counts_by_file.values()) <= max_records:
        return batch_df.withColumn(PART_COLUMN, F.lit(0)), 1
    *part_offsets, n_parts = accumulate(
        (math.ceil(n_records / max_records) for n_records in counts_by_file.values()),
        initial=0,
    )
    part_offsets_df = spark.createDataFrame(
        pa.table({_FILE_COLUMN: list(counts_by_file), PART_COLUMN: part_offsets})
    )
    part_index = (F.col(PART_COLUMN) + F.col(_SLICE_COLUMN)).cast("int")
    indexed_df = (
        batch_df.join(F.broadcast(part_offsets_df), _FILE_COLUMN)
        .withColumn(PART_COLUMN, part_index)
        .drop(_FILE_COLUMN, _SLICE_COLUMN)
    )
    return (
        indexed_df.repartitionById(
            min(n_parts, get_shuffle_partitions(spark)), PART_COLUMN
        ),
        n_parts,
    )


def kafka_to_bronze(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the Bronze schema."""
    return messages.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )
