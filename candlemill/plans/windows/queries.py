"""Queries that replay Silver through each windowed stream and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.bars import flatten_window
from candlemill.sources.archive import read_archive
from candlemill.sources.lakehouse import Lakehouse
from candlemill.streaming import bars
from candlemill.streaming.replay import (
    Replay,
    assign_delivery_by_date,
    assign_delivery_by_position,
)
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER


def silver_to_gold_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver in daily batches and return finalized minute bars with their commit versions."""
    return _replay_and_read_table(
        spark, _build_daily_replay(spark, data_dir), bars.start_final_bars, "gold"
    )


def silver_to_gold_running_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all minute bars, including incomplete ones, from a table that each micro-batch overwrites."""
    replay = _build_ordered_replay(_read_trades(spark, data_dir), "ingested_at")
    windows = _replay_and_read_table(
        spark, replay, bars.start_running_bars, "running_bars"
    )
    return flatten_window(windows).drop("commit_version")


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver in daily batches and upsert bars, accepting trades up to one hour late."""
    replay = _build_daily_replay(spark, data_dir)
    return _replay_and_read_table(
        spark, replay, bars.start_bar_upserts, "upserted_bars"
    ).drop("commit_version")


def stream_deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver in daily batches and build finalized minute bars from deduplicated trades."""
    replay = _build_daily_replay(spark, data_dir)
    return _replay_and_read_table(
        spark, replay, bars.start_deduplicated_bars, "deduplicated_bars"
    ).drop("commit_version")


def stream_sliding_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's range, volume and average price over five-minute windows sliding every minute."""
    replay = _build_ordered_replay(
        _read_trades(spark, data_dir).select("timestamp", "symbol", "price", "volume"),
        "timestamp",
    )
    return _replay_and_read_table(
        spark, replay, bars.start_sliding_ticker, "ticker"
    ).drop("commit_version")


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol has no trades for five minutes, such as after a trading halt."""
    replay = _build_ordered_replay(
        _read_trades(spark, data_dir).select("timestamp", "symbol"), "timestamp"
    )
    return _replay_and_read_table(
        spark, replay, bars.start_silence_alerts, "silence_alerts"
    ).drop("commit_version")


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "silver_trades")


def _build_daily_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(_read_trades(spark, data_dir), assign_delivery_by_date("ingested_at"))


def _build_ordered_replay(trades: DataFrame, timestamp_col: str) -> Replay:
    return Replay(
        trades, assign_delivery_by_position(trades, F.unix_micros(timestamp_col))
    )


def _replay_and_read_table(
    spark: SparkSession,
    replay: Replay,
    start_stream: bars.WindowStream,
    table_name: str,
) -> DataFrame:
    """Replay all batches through a stream that writes to ``table_name``, then read that table."""
    lake = Lakehouse.in_scratch(spark)
    with replay:
        replay.run(
            start_stream(
                replay.stream(),
                lake.table(table_name),
                lake.checkpoint(table_name),
                IMMEDIATE_TRIGGER,
            )
        )
    return lake.table(table_name).read()
