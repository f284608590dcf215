"""End-to-end medallion pipeline: streaming, checkpoint recovery, live runs, batch rebuilds and serving."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.clock import HOUR
from candlemill.jobs.maintenance import rebuild
from candlemill.plans.moments import HANDOVER
from candlemill.sources.archive import archive_path, read_archive, stream_archive
from candlemill.sources.lakehouse import Lakehouse
from candlemill.sources.topics import FolderTopic
from candlemill.streaming.medallion import (
    SILVER_TRIGGER,
    catch_up_medallion,
    run_frames_to_status,
    start_medallion,
)
from candlemill.streaming.replay import Replay, assign_delivery_by_position, split_at


def bronze_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic through Silver into Gold and return the finalized minute bars."""
    lake = Lakehouse.in_scratch(spark)
    catch_up_medallion(
        FolderTopic(spark, archive_path(data_dir, "bronze_records")), lake
    )
    return lake.gold.read().select(schemas.BARS_SCHEMA.names)


def bronze_to_gold_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = HANDOVER
) -> DataFrame:
    """Stop both streams at ``stopped_at``, resume from their checkpoints, and return the finalized bars."""
    records = read_archive(spark, data_dir, "bronze_records")
    lake = Lakehouse.in_scratch(spark)
    with Replay(records, split_at("appended_at", stopped_at)) as replay:
        while replay.deliver_next():
            catch_up_medallion(replay.topic(), lake)
    return lake.gold.read().select(schemas.BARS_SCHEMA.names)


def bronze_to_gold_live(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Run both streams with production triggers while records arrive, and return the versioned Gold bars.

    The live job runs indefinitely, so it is stopped once the archive is exhausted and in-flight records
    are processed. Micro-batch boundaries depend on timing, so the commit versions and the trades
    dropped as late data are nondeterministic.
    """
    records = read_archive(spark, data_dir, "bronze_records")
    lake = Lakehouse.in_scratch(spark)
    with Replay(
        records,
        assign_delivery_by_position(records, F.unix_micros("appended_at"), deliveries),
    ) as replay:
        with start_medallion(replay.topic(), lake) as streams:
            while replay.deliver_next():
                streams.wait(SILVER_TRIGGER.total_seconds())
            streams.catch_up()
    return lake.gold.read()


def rebuild_gold_from_bronze(
    spark: SparkSession, data_dir: str, width: timedelta = HOUR
) -> DataFrame:
    """Rebuild Silver and Gold from the entire topic in one batch run and return the bars."""
    lake = Lakehouse.in_scratch(spark)
    rebuild(
        read_archive(spark, data_dir, "bronze_records"), lake.silver, lake.gold, width
    )
    return lake.gold.read().select(schemas.BARS_SCHEMA.names)


def frames_to_market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw frames through Bronze, Silver and Gold, and return each subscribed symbol's status."""
    lake = Lakehouse.in_scratch(spark)
    status = run_frames_to_status(
        stream_archive(spark, data_dir, "feed_frames"),
        read_archive(spark, data_dir, "feed_subscriptions"),
        FolderTopic(spark, lake.path("bronze")),
        lake,
    )
    return status.drop("open", "high", "low")
