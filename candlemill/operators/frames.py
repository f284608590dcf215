"""Parse and filter raw feed frames, and compute connection and subscription health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import MILLISECOND, MINUTE, elapsed_units, period_index
from candlemill.functions.payloads import (
    variant_as_string,
    get_json_value,
    extract_raw_json_object,
    once,
    with_json_variant,
)
from candlemill.operators.ordered import SeriesSpec, with_previous_row
from candlemill.operators.skew import Lookup

TRADE_TYPE = "trade"

# Schema of the fields used to route an event: event type and symbol.
_ROUTING_KEYS = "struct<e: variant, s: variant>"

_EVENT_COLUMNS = ("event", "event_type", "symbol")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each ``payload`` and add ``reason``, ``event``, ``event_type`` and ``symbol``.

    The event is the frame's top-level ``data`` value if present, otherwise the frame itself.
    ``reason`` is null if the event is a JSON object. Otherwise it holds the rejection reason:
    ``invalid_json``, ``not_object`` or ``data_not_object``.
    """
    is_wrapped = F.isnotnull("_wrapped")
    has_no_data = get_json_value("_frame", "$.data", "variant").isNull()
    top_level_event = F.when(has_no_data, get_json_value("_frame", "$", _ROUTING_KEYS))
    reason = (
        F.when(F.isnotnull("_event"), None)
        .when(F.isnull("_frame"), "invalid_json")
        .when(has_no_data, "not_object")
        .otherwise("data_not_object")
    )
    event_json = F.when(
        is_wrapped, extract_raw_json_object(F.col("payload"), "data")
    ).otherwise(F.col("payload"))
    return (
        with_json_variant(frames, "payload", "_frame")
        .withColumn("_wrapped", get_json_value("_frame", "$.data", _ROUTING_KEYS))
        .withColumn("_event", once(F.coalesce("_wrapped", top_level_event)))
        .select(
            *frames.columns,
            reason.alias("reason"),
            event_json.alias("event"),
            variant_as_string(F.col("_event.e")).alias("event_type"),
            variant_as_string(F.col("_event.s")).alias("symbol"),
        )
    )


def rejected_frames(parsed_frames: DataFrame) -> DataFrame:
    """Return the frames without an event, with their original columns and rejection ``reason``."""
    return parsed_frames.filter(F.isnotnull("reason")).drop(*_EVENT_COLUMNS)


def unwrap_frames(parsed_frames: DataFrame) -> DataFrame:
    """Return the events of successfully parsed frames as JSON strings."""
    return parsed_frames.filter(F.isnull("reason")).drop("reason", "payload")


def filter_trade_events(events: DataFrame) -> DataFrame:
    """Return the events whose type is exactly ``trade``."""
    return events.filter(F.col("event_type") == TRADE_TYPE)


def build_subscription_lookup(subscriptions: DataFrame) -> Lookup:
    """Build a lookup of subscribed symbols, preserving case, for :func:`filter_subscribed_symbols`."""
    streams = subscriptions.select(
        F.col("symbol").alias("_stream"), F.lit(True).alias("_wanted")
    )
    return Lookup(streams.distinct(), ["_stream"])


def filter_subscribed_symbols(
    events: DataFrame, subscription_lookup: Lookup
) -> DataFrame:
    """Drop events whose lowercased symbol has no subscription.

    Events with a null symbol are kept: they came from a subscribed stream, so Bronze retains them for auditing.
    """
    joined = subscription_lookup.join_to(
        events.withColumn("_stream", F.lower("symbol")), "left"
    )
    return joined.filter(F.isnull("symbol") | F.col("_wanted")).select(events.columns)


def compute_connection_health(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute each connection's symbol count, frame counts by outcome, and longest gap between frames."""
    is_rejected = F.isnotnull("reason")
    is_trade = F.col("event_type").eqNullSafe(TRADE_TYPE)
    count_exprs = {
        "n_frames": F.count("*"),
        "n_trades": F.count_if(is_trade),
        "n_other": F.count_if(~is_rejected & ~is_trade),
        "n_rejected": F.count_if(is_rejected),
    }
    by_connection = parse_frames(frames).groupBy("connection_id")
    frame_counts = by_connection.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    symbol_counts = subscriptions.groupBy("connection_id").agg(
        F.count_distinct("symbol").alias("n_symbols")
    )
    # If a connection has several frames that all share one timestamp, the gap is null; report 0 instead.
    longest_silence = F.when(
        F.col("n_frames") > 1, F.coalesce("longest_gap_ms", F.lit(0))
    )
    return (
        symbol_counts.join(
            frame_counts.join(_compute_longest_gaps(frames), "connection_id"),
            "connection_id",
            "full",
        )
        .fillna(0, ["n_symbols", *count_exprs])
        .select(
            "connection_id",
            "n_symbols",
            *count_exprs,
            longest_silence.alias("longest_silence_ms"),
        )
    )


def compute_subscription_coverage(
    trades: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Reconcile subscriptions with received trade events to help diagnose empty charts.

    Returns one row per ``stream``: a symbol as subscribed, or a lowercased traded symbol. Its ``verdict``
    is ``ok``, ``unsubscribed``, ``wrong_case`` (not lowercase, so no event can match it) or ``silent``.
    """
    subscription_stats = subscriptions.groupBy(F.col("symbol").alias("stream")).agg(
        F.count("*").alias("n_subscriptions"),
        F.min("subscribed_at").alias("first_subscribed_at"),
    )
    trade_stats = (
        trades.filter(F.isnotnull("symbol"))
        .groupBy(F.lower("symbol").alias("stream"))
        .agg(
            F.count("*").alias("n_trades"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    verdict = (
        F.when(F.col("n_subscriptions") == 0, "unsubscribed")
        .when(F.col("n_trades") > 0, "ok")
        .when(F.col("stream") != F.lower("stream"), "wrong_case")
        .otherwise("silent")
    )
    coverage = subscription_stats.join(trade_stats, "stream", "full").fillna(
        0, ["n_subscriptions", "n_trades"]
    )
    return coverage.withColumn("verdict", verdict)


def _compute_longest_gaps(frames: DataFrame) -> DataFrame:
    arrival_times = frames.select("connection_id", "received_at").distinct()
    series = SeriesSpec(
        ["connection_id"], ["received_at"], [period_index("received_at", 10 * MINUTE)]
    )
    gap_ms = elapsed_units("previous.received_at", "received_at", MILLISECOND)
    return (
        with_previous_row(arrival_times, series)
        .groupBy("connection_id")
        .agg(F.max(gap_ms).alias("longest_gap_ms"))
    )
