"""Silver trades: validation, deduplication and ingestion audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_units,
    to_micros,
    micros_between,
    period_index,
    period_start,
    add_duration,
)
from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import EVENT_ORDER, bar_rank
from candlemill.operators.gaps import find_sequence_gaps
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    with_running_aggregates,
)
from candlemill.operators.skew import join_lookup

# trade_id comes first because it resolves most comparisons when Spark sorts by this key.
TRADE_KEY = ("trade_id", "symbol")

# Limits on how far event time may precede or follow ingestion time.
MAX_AGE = 24 * HOUR
MAX_CLOCK_SKEW = 10 * SECOND

AUDITED_DELAY_SECONDS = (0, 10, 60, 300, 3600)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a symbol, a timestamp, and a finite, positive price and volume."""
    return trades.filter(
        F.isnotnull("symbol")
        & F.isnotnull("timestamp")
        & is_positive("price", "volume")
    )


def has_trade_key() -> Column:
    """Return whether both deduplication key columns, ``symbol`` and ``trade_id``, are non-null."""
    return F.isnotnull("symbol") & F.isnotnull("trade_id")


def with_verdict(trades: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check that a trade fails, or ``ok``."""
    age_micros = micros_between("timestamp", "ingested_at")
    return trades.withColumn(
        "verdict",
        F.when(F.isnull("timestamp"), "no_timestamp")
        .when(
            F.isnull("symbol") | ~F.col("symbol").rlike(r"\A[A-Z0-9]+\z"), "bad_symbol"
        )
        .when(~is_positive("price"), "bad_price")
        .when(~is_positive("volume"), "bad_volume")
        .when(
            ~age_micros.between(-to_micros(MAX_CLOCK_SKEW), to_micros(MAX_AGE)),
            "bad_time",
        )
        .otherwise("ok"),
    )


def count_verdicts(validated_trades: DataFrame) -> DataFrame:
    """Return the trade count and the first and last ingestion times per symbol and verdict."""
    return validated_trades.groupBy("symbol", "verdict").agg(
        F.count("*").alias("n_trades"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def deduplicate_trades(trades: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Keep the first record per non-null trade key, with the number of occurrences in ``copies``.

    Duplicates are ordered by ``arrival_cols`` and then by the remaining columns, nulls last. Using an
    aggregation instead of a window lets Spark combine duplicates before the shuffle.
    """
    sort_cols = [
        *arrival_cols,
        *(name for name in trades.columns if name not in (*TRADE_KEY, *arrival_cols)),
    ]
    sort_fields = [
        field
        for name in sort_cols
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    return (
        trades.filter(has_trade_key())
        .groupBy(*TRADE_KEY)
        .agg(F.min(F.struct(*sort_fields)).alias("first"), F.count("*").alias("copies"))
        .select(*TRADE_KEY, "first.*", "copies")
        .select(*trades.columns, "copies")
    )


def deduplicate(trades: DataFrame) -> DataFrame:
    """Keep the earliest ingested record of each trade. Rows with an incomplete trade key are all kept."""
    unkeyed_trades = trades.filter(~has_trade_key()).withColumn("copies", F.lit(1))
    return deduplicate_trades(trades, ["ingested_at"]).unionByName(unkeyed_trades)


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing trade ids for each symbol."""
    return find_sequence_gaps(trades, "symbol", "trade_id", "timestamp")


def find_order_sensitive_bars(trades: DataFrame) -> DataFrame:
    """Find minute bars whose open or close differs between event order and arrival order."""
    event_order = F.struct(*EVENT_ORDER)
    arrival_order = F.struct("ingested_at", *EVENT_ORDER)
    return (
        trades.filter(F.isnotnull("timestamp"))
        .groupBy(
            bar_rank(MINUTE),
            "symbol",
            period_start("timestamp", MINUTE).alias("window_start"),
        )
        .agg(
            F.count("*").alias("n_trades"),
            F.min(event_order)["price"].alias("open"),
            F.min(arrival_order)["price"].alias("arrival_open"),
            F.max(event_order)["price"].alias("close"),
            F.max(arrival_order)["price"].alias("arrival_close"),
        )
        .filter(
            ~F.equal_null("open", "arrival_open")
            | ~F.equal_null("close", "arrival_close")
        )
        .drop("bar_rank")
    )


def compute_watermark_losses(
    trades: DataFrame, delay_seconds: Sequence[int] = AUDITED_DELAY_SECONDS
) -> DataFrame:
    """Count the trades that would be dropped as late, and the bars affected, per symbol and watermark delay.

    Rows with the same ``ingested_at`` form one batch. A trade is dropped if its minute ends at or before
    the watermark: the maximum event time of all earlier batches minus the delay.
    """
    trade_times = trades.filter(F.isnotnull("timestamp")).select(
        "symbol", "timestamp", "ingested_at"
    )
    high_water_marks = with_running_aggregates(
        trade_times.groupBy("ingested_at").agg(F.max("timestamp").alias("high_mark")),
        SeriesSpec([], ["ingested_at"], [period_index("ingested_at", DAY)]),
        high_mark=RunningAggregate(F.max, F.col("high_mark"), inclusive=False),
    )
    window_start = period_start("timestamp", MINUTE)
    lateness_micros = micros_between(add_duration(window_start, MINUTE), "high_mark")
    late_counts = [
        F.count_if(lateness_micros >= to_micros(delay * SECOND))
        for delay in delay_seconds
    ]
    losses_by_delay = F.map_from_arrays(
        F.lit(list(delay_seconds)), F.array(*late_counts)
    )
    return (
        join_lookup(trade_times, high_water_marks, ["ingested_at"])
        .groupBy("symbol", window_start)
        .agg(F.count("*").alias("n_trades"), losses_by_delay.alias("losses"))
        .select(
            "symbol", "n_trades", F.explode("losses").alias("delay_seconds", "n_lost")
        )
        .groupBy("symbol", "delay_seconds")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("n_lost").alias("n_lost"),
            F.count_if(F.col("n_lost") > 0).alias("n_bars_affected"),
        )
    )


def compute_ingest_lag(trades: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the lag in milliseconds, per ingestion hour."""
    lag_ms = elapsed_units("timestamp", "ingested_at", MILLISECOND)
    quantiles = F.percentile_approx(lag_ms, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        trades.filter(F.isnotnull("timestamp"))
        .groupBy(period_start("ingested_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_trades"),
            F.count_if(lag_ms > 10_000).alias("n_over_10s"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max(lag_ms).alias("max_ms"),
        )
    )
