"""Streaming window aggregations over trades. They differ in output mode and late data handling.

The watermark is the maximum event time seen across all symbols, minus a delay. An active symbol therefore
closes the windows of an idle one, and Spark evicts the state of every window behind the watermark.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    format_interval,
    add_duration,
)
from candlemill.operators.bars import (
    EVENT_ORDER,
    build_ohlcv_bars,
    aggregate_ohlcv_windows,
)
from candlemill.operators.silver import valid_trades
from candlemill.operators.trades import sliding_ticker
from candlemill.session import session_defaults
from candlemill.sources.folders import Folder
from candlemill.sources.tables import BarTable, Table, UpsertTable
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER, start_table_sink

# A function that starts a streaming query from (trades, table, checkpoint, trigger).
WindowStream = Callable[[DataFrame, Table, str, timedelta], StreamingQuery]

GOLD_TRIGGER = 10 * SECOND
WATERMARK_DELAY = 10 * SECOND

# Longer than the interval from year 1 to the Unix epoch.
_EVENT_TIME_SHIFT = 720_000 * DAY
_TIME_SHIFT_METADATA_FILE = "clock_lead"

_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Tracking the state row count adds a read to every write, which is too costly with one state row per trade.
_NO_STATE_ROW_TRACKING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def start_final_bars(
    trades: DataFrame,
    gold: BarTable,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
    width: timedelta = MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each bar once, when the watermark reaches its window end. Trades arriving later are dropped."""
    bars = _aggregate_with_watermark(
        trades,
        delay,
        checkpoint,
        lambda watermarked_df: build_ohlcv_bars(watermarked_df, width),
        width,
    )
    return start_table_sink(bars, gold, checkpoint, trigger, merge_schema=True)


def start_running_bars(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: timedelta = IMMEDIATE_TRIGGER,
    width: timedelta = MINUTE,
) -> StreamingQuery:
    """Replace the table with all bars, including incomplete ones, after each batch. Late trades are kept.

    Only the last few snapshots are retained, but the state and the table grow without bound;
    :func:`start_bar_upserts` is the bounded alternative.
    """
    return start_table_sink(
        aggregate_ohlcv_windows(trades, width), table, checkpoint, trigger, "complete"
    )


def start_bar_upserts(
    trades: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
    delay: timedelta = HOUR,
) -> StreamingQuery:
    """Upsert every bar that received new trades. Late trades can still update a bar for up to ``delay``."""
    extra_aggs = {"n_trades": F.count("*"), "last_ingested_at": F.max("ingested_at")}
    bars = _aggregate_with_watermark(
        trades,
        delay,
        checkpoint,
        lambda watermarked_df: build_ohlcv_bars(watermarked_df, **extra_aggs),
    )
    return start_table_sink(bars, table, checkpoint, trigger, "update")


def start_deduplicated_bars(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
    delay: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Append final bars built from valid trades with a ``trade_id``, counting exact duplicates only once.

    Trades are deduplicated with ``groupBy``. On a stream, ``dropDuplicates`` would not combine duplicates
    before the shuffle, so a burst of them would all go to one task.
    """

    def build_deduplicated_bars(watermarked_df: DataFrame) -> DataFrame:
        return build_ohlcv_bars(
            watermarked_df.groupBy("symbol", *EVENT_ORDER, "volume").count(),
            n_trades=F.count("*"),
        )

    bars = _aggregate_with_watermark(
        valid_trades(trades).filter(F.isnotnull("trade_id")),
        delay,
        checkpoint,
        build_deduplicated_bars,
    )
    with session_defaults(trades.sparkSession, _NO_STATE_ROW_TRACKING_SETTINGS):
        return start_table_sink(bars, table, checkpoint, trigger)


def start_sliding_ticker(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each symbol's price range, volume and average price over 5-minute windows sliding by 1 minute."""
    ticker_df = _aggregate_with_watermark(
        valid_trades(trades), delay, checkpoint, sliding_ticker
    )
    return start_table_sink(ticker_df, table, checkpoint, trigger)


def start_silence_alerts(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
    silence: timedelta = 5 * MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append an alert when a symbol has not traded for ``silence``, summarizing the session that ended.

    Session windows shuffle by symbol alone, so each task merges its trades into sessions before the shuffle.
    """

    def aggregate_sessions(watermarked_df: DataFrame) -> DataFrame:
        return (
            watermarked_df.groupBy(
                "symbol", F.session_window("timestamp", format_interval(silence))
            )
            .agg(
                F.max("timestamp").alias("last_trade_at"),
                F.count("*").alias("n_trades"),
            )
            .select(
                "symbol",
                F.col("session_window.start").alias("first_trade_at"),
                "last_trade_at",
                F.col("session_window.end").alias("alert_at"),
                "n_trades",
            )
        )

    alerts = _aggregate_with_watermark(
        trades.dropna(subset=["symbol", "timestamp"]),
        delay,
        checkpoint,
        aggregate_sessions,
    )
    with session_defaults(trades.sparkSession, _LOCAL_SESSION_MERGE_SETTINGS):
        return start_table_sink(alerts, table, checkpoint, trigger)


def _aggregate_with_watermark(
    trades: DataFrame,
    delay: timedelta,
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    slide_duration: timedelta = MINUTE,
) -> DataFrame:
    """Apply ``aggregate`` to the watermarked trades, for windows that start every ``slide_duration``.

    Spark's watermark starts at the Unix epoch and would drop all earlier trades. To avoid this, timestamps
    are shifted forward by a multiple of ``slide_duration`` before aggregation and shifted back afterwards.
    """
    time_shift = -(-_EVENT_TIME_SHIFT // slide_duration) * slide_duration
    checkpoint_dir = Folder(trades.sparkSession, checkpoint)
    if checkpoint_dir.read_note(_TIME_SHIFT_METADATA_FILE) is None:
        # A checkpoint with state but no metadata file holds unshifted windows and must remain unshifted.
        checkpoint_dir.write_note(
            _TIME_SHIFT_METADATA_FILE,
            "none" if (checkpoint_dir / "state").exists() else "ahead",
        )
    if checkpoint_dir.read_note(_TIME_SHIFT_METADATA_FILE) == "none":
        time_shift = timedelta(0)

    def shift_timestamps(df: DataFrame, duration: timedelta) -> DataFrame:
        timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        return df.withColumns(
            {name: add_duration(name, duration) for name in timestamp_columns}
        )

    return shift_timestamps(
        aggregate(
            shift_timestamps(trades, time_shift).withWatermark(
                "timestamp", format_interval(delay)
            )
        ),
        -time_shift,
    )
