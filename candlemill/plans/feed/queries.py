"""Queries that unwrap, filter, publish and audit raw feed frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import frames
from candlemill.operators.bronze import decode_trades
from candlemill.operators.skew import repartition_small_scan
from candlemill.sources.archive import read_archive, stream_archive
from candlemill.sources.lakehouse import Lakehouse
from candlemill.sources.topics import FolderTopic
from candlemill.streaming.control import Streams
from candlemill.streaming.medallion import start_ingest


def unwrapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event from each parseable frame's envelope, along with its type and symbol."""
    return frames.unwrap_frames(frames.parse_frames(_read_frames(spark, data_dir)))


def trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's trade events, excluding tickers, order books and acknowledgements."""
    return frames.filter_trade_events(unwrapped_events(spark, data_dir))


def subscribed_trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribed trade events to publish to Bronze, with their source frame and connection."""
    subscription_lookup = frames.build_subscription_lookup(
        _read_subscriptions(spark, data_dir)
    )
    return frames.filter_subscribed_symbols(
        trade_events(spark, data_dir), subscription_lookup
    )


def ingest_frames_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the frames into a Bronze topic and return the ingested events."""
    lake = Lakehouse.in_scratch(spark)
    topic = FolderTopic(spark, lake.path("bronze"))
    query = start_ingest(
        stream_archive(spark, data_dir, "feed_frames"),
        topic,
        _read_subscriptions(spark, data_dir),
        lake.rejected_frames,
        lake.checkpoint("ingest"),
    )
    with Streams(query) as streams:
        streams.catch_up()
    return decode_trades(topic.read()).select(
        F.col("payload").cast("string").alias("event"),
        F.col("s").alias("symbol"),
        F.col("E").alias("event_ms"),
        F.col("t").alias("trade_id"),
    )


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine frames that cannot be parsed as events and return them with the rejection reason."""
    parsed_frames = frames.parse_frames(_read_frames(spark, data_dir))
    quarantine = Lakehouse.in_scratch(spark).rejected_frames
    quarantine.append(frames.rejected_frames(parsed_frames))
    return quarantine.read().select("frame_id", "payload", "reason")


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frame counts and the longest idle gap for each connection."""
    return frames.compute_connection_health(
        _read_frames(spark, data_dir), _read_subscriptions(spark, data_dir)
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscriptions with and without trades, and symbols received without a subscription."""
    return frames.compute_subscription_coverage(
        trade_events(spark, data_dir), _read_subscriptions(spark, data_dir)
    )


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_archive(spark, data_dir, "feed_frames"))


def _read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "feed_subscriptions")
