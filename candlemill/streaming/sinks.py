"""Streaming sinks that support idempotent batch retries."""

from collections.abc import Callable
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.clock import format_interval
from candlemill.session import get_file_listing_defaults, session_defaults
from candlemill.sources.folders import Folder
from candlemill.sources.tables import Table

OutputMode = Literal["append", "update", "complete"]

# Trigger interval that starts a batch as soon as there is work to do.
IMMEDIATE_TRIGGER = timedelta(0)

# Number of snapshots retained for in-flight readers when every batch overwrites the table.
RETAINED_SNAPSHOTS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_STREAM_DEFAULTS = {
    # Keep state on executor disk instead of the heap, so that a large backlog cannot exhaust memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's state changes; a lost executor's state is rebuilt from the checkpoint.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without a trigger interval, an idle stream would list its source a hundred times a second.
    "spark.sql.streaming.pollingDelay": "100ms",
}

# On a mounted folder, Spark's default checkpoint file manager spawns several shell commands per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger: timedelta = IMMEDIATE_TRIGGER,
    mode: OutputMode = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch, tag)`` for each micro-batch.

    The tag is an idempotency key: a retried batch gets the same tag. It includes the query id, so a
    stream restarted with a new checkpoint is not mistaken for a retry.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch, f"{query_id}.{batch_id}")

    writer = (
        stream.writeStream.queryName(checkpoint)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )
    with session_defaults(
        stream.sparkSession, _get_stream_defaults(stream.sparkSession, checkpoint)
    ):
        return writer.trigger(processingTime=format_interval(trigger)).start(
            checkpointLocation=checkpoint
        )


def start_table_sink(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: timedelta = IMMEDIATE_TRIGGER,
    mode: OutputMode = "append",
    merge_schema: bool = False,
    retained_snapshots: int = RETAINED_SNAPSHOTS,
) -> StreamingQuery:
    """Commit each batch as one table version, overwriting in complete mode and appending otherwise."""
    table.create(stream.schema)

    def commit_batch(batch: DataFrame, tag: str) -> None:
        if mode == "complete":
            table.refresh(batch, tag, retained_snapshots, is_stateful=True)
        else:
            table.append_batch(batch, tag, merge_schema)

    return start_foreach_batch(stream, commit_batch, checkpoint, trigger, mode)


def _get_stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default Spark settings that a streaming query captures when it starts."""
    checkpoint_defaults = (
        _MOUNTED_FOLDER_DEFAULTS if Folder(spark, checkpoint).is_mounted() else {}
    )
    return {
        **_STREAM_DEFAULTS,
        **get_file_listing_defaults(spark),
        **checkpoint_defaults,
    }
