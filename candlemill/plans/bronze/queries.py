"""Queries that decode the Bronze topic, load it into Silver, and audit it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.jobs.maintenance import replay_into_silver
from candlemill.operators import bronze
from candlemill.operators.skew import repartition_small_scan
from candlemill.plans.moments import HANDOVER
from candlemill.sources.archive import archive_path, read_archive
from candlemill.sources.lakehouse import Lakehouse
from candlemill.sources.topics import FolderTopic
from candlemill.streaming.control import Streams
from candlemill.streaming.medallion import start_backfill, start_silver
from candlemill.streaming.replay import Replay, split_at
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded record with its partition and offset, keeping the source field names."""
    decoded = bronze.decode_trades(
        repartition_small_scan(_read_bronze_records(spark, data_dir))
    )
    return decoded.select(
        "partition_id", "record_offset", *schemas.TRADE_EVENT_SCHEMA.names
    )


def typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record to a typed Silver trade in batch mode."""
    return bronze.to_silver(decoded_records(spark, data_dir))


def bronze_to_silver_backfill(
    spark: SparkSession, data_dir: str, max_records: int = 8_192
) -> DataFrame:
    """Backfill Silver from the earliest offset in back-to-back micro-batches of at most ``max_records``."""
    lake = Lakehouse.in_scratch(spark)
    topic = FolderTopic(spark, archive_path(data_dir, "bronze_records"))
    with Streams(
        start_backfill(
            topic,
            lake.silver,
            lake.checkpoint("silver"),
            max_records,
            IMMEDIATE_TRIGGER,
        )
    ) as job:
        job.catch_up()
    return lake.silver.read().select(schemas.TRADES_SCHEMA.names)


def bronze_to_silver_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = HANDOVER
) -> DataFrame:
    """Start from the latest offset at ``subscribed_at`` and load only records appended from then on."""
    lake = Lakehouse.in_scratch(spark)
    with Replay(
        _read_bronze_records(spark, data_dir), split_at("appended_at", subscribed_at)
    ) as replay:
        replay.deliver_through(0)
        replay.run(
            start_silver(
                replay.topic(),
                lake.silver,
                lake.checkpoint("silver"),
                "latest",
                IMMEDIATE_TRIGGER,
            )
        )
    return lake.silver.read().select(schemas.TRADES_SCHEMA.names)


def bronze_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a copy of the archived Silver table and return the newly inserted trades."""
    lake = Lakehouse.in_scratch(spark)
    lake.silver.append(read_archive(spark, data_dir, "silver_trades"))
    version = replay_into_silver(
        _read_bronze_records(spark, data_dir), lake.silver, lake.unidentified_records
    )
    return lake.silver.added_by(version).select(schemas.TRADES_SCHEMA.names)


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets, which the live job skips silently."""
    return bronze.find_offset_gaps(_read_bronze_records(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's JSON keys and types to show which fields the decoder ignores or cannot parse."""
    return bronze.detect_schema_drift(
        repartition_small_scan(_read_bronze_records(spark, data_dir))
    )


def _read_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "bronze_records")
