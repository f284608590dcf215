"""Trade-level analytics. All functions expect valid trades as input."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    MINUTE,
    format_interval,
    period_index,
    period_start,
    utc_date,
)
from candlemill.operators.bars import EVENT_ORDER
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    get_first_n_per_key,
    with_running_aggregates,
)
from candlemill.operators.silver import QUANTILE_ACCURACY
from candlemill.operators.skew import find_skewed_groups, join_lookup

# A price outside these multiples of its minute's median is a spike, provided the minute has enough trades.
SPIKE_BAND = (0.8, 1.25)
MIN_TRADES_FOR_SPIKE = 5

_MEDIAN_ACCURACY = 10_000

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_REGISTER_BITS = 14


def turnover() -> Column:
    """Return a trade's value in the quote currency."""
    return F.col("price") * F.col("volume")


def build_taker_flow_bars(trades: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute VWAP and taker buy and sell volume per symbol and window."""
    buy_volume = F.sum(F.when(~F.col("m"), F.col("volume")).otherwise(0.0))
    sell_volume = F.sum(F.when(F.col("m"), F.col("volume")).otherwise(0.0))
    return trades.groupBy(
        "symbol", period_start("timestamp", width).alias("window_start")
    ).agg(
        F.count("*").alias("n_trades"),
        F.sum("volume").alias("total_volume"),
        F.sum(turnover()).alias("turnover"),
        (F.sum(turnover()) / F.sum("volume")).alias("vwap"),
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        F.try_divide(buy_volume, buy_volume + sell_volume).alias("buy_share"),
    )


def sliding_ticker(
    trades: DataFrame, length: timedelta = 5 * MINUTE, step: timedelta = MINUTE
) -> DataFrame:
    """Compute price range, volume and VWAP per symbol and sliding window, in batch or streaming mode."""
    window = F.window("timestamp", format_interval(length), format_interval(step))
    measures = {
        "n_trades": F.count("*"),
        "high": F.max("price"),
        "low": F.min("price"),
        "total_volume": F.sum("volume"),
        "vwap": F.sum(turnover()) / F.sum("volume"),
    }
    return (
        trades.groupBy("symbol", window)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select("symbol", "window_start", "window_end", *measures)
    )


def running_daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute cumulative trade count, volume and VWAP since UTC midnight per symbol and timestamp."""
    ticks = trades.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("n_trades"),
        F.sum("volume").alias("cumulative_volume"),
        F.sum(turnover()).alias("turnover"),
    )
    daily_spec = SeriesSpec(
        ["symbol", "date"], ["timestamp"], [period_index("timestamp", 10 * MINUTE)]
    )
    sums = {
        name: RunningAggregate(F.sum, F.col(name))
        for name in ("n_trades", "cumulative_volume", "turnover")
    }
    vwap = F.col("turnover") / F.col("cumulative_volume")
    return with_running_aggregates(
        ticks.withColumn("date", utc_date("timestamp")), daily_spec, **sums
    ).select("symbol", "timestamp", "n_trades", "cumulative_volume", vwap.alias("vwap"))


def get_largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest distinct trades per symbol and UTC day, with their share of daily turnover."""
    day_keys = ["symbol", "trade_date"]
    order_cols = [*EVENT_ORDER, "volume"]
    distinct_trades = (
        trades.select("symbol", *order_cols)
        .distinct()
        .withColumns({"trade_date": utc_date("timestamp"), "turnover": turnover()})
    )
    daily_totals = distinct_trades.groupBy(*day_keys).agg(
        F.sum("turnover").alias("day_turnover")
    )
    share = F.try_divide("turnover", "day_turnover")
    return (
        get_first_n_per_key(
            distinct_trades, day_keys, [F.desc("turnover"), *order_cols], count
        )
        .join(daily_totals, day_keys)
        .select(*day_keys, "place", *order_cols, "turnover", share.alias("day_share"))
    )


def price_spikes(trades: DataFrame) -> DataFrame:
    """Return trades whose price is an outlier relative to the exact median for their symbol and minute.

    Trades are pre-aggregated by price level before computing the median, and only minutes whose
    low or high falls outside ``SPIKE_BAND`` are joined back.
    """
    minute_keys = ["symbol", "window_start"]
    trades = trades.select("symbol", *EVENT_ORDER).withColumn(
        "window_start", period_start("timestamp", MINUTE)
    )
    minute_window = Window.partitionBy(*minute_keys)
    price_levels = (
        _with_clamped_price(trades, minute_keys)
        .groupBy(*minute_keys, "level")
        .agg(
            F.count("*").alias("count"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .withColumn("up_to_here", F.sum("count").over(minute_window.orderBy("level")))
        .withColumn("n_trades", F.sum("count").over(minute_window))
        .filter(F.col("n_trades") >= MIN_TRADES_FOR_SPIKE)
    )
    midpoint_offset = 2 * F.col("up_to_here") - F.col("n_trades")
    lower_median = F.min(F.when(midpoint_offset >= 0, F.col("level")))
    upper_median = F.min(F.when(midpoint_offset > 0, F.col("level")))
    spike_minutes = (
        price_levels.groupBy(*minute_keys, "n_trades")
        .agg(
            (lower_median / 2 + upper_median / 2).alias("median_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .filter(_is_spike("low") | _is_spike("high"))
        .drop("low", "high")
    )
    return (
        join_lookup(trades, spike_minutes, minute_keys)
        .filter(_is_spike("price"))
        .select("symbol", *EVENT_ORDER, "median_price", "n_trades")
    )


def _with_clamped_price(trades: DataFrame, minute_keys: list[str]) -> DataFrame:
    """Add a ``level`` column with the same median as the price but low cardinality in skewed minutes.

    In those minutes, prices are clamped between two approximate quantiles guaranteed to bound the median.
    """
    if not (skewed_groups := find_skewed_groups(trades, minute_keys)):
        return trades.withColumn("level", F.col("price"))
    probabilities = [0.5 - 2 / _MEDIAN_ACCURACY, 0.5 + 2 / _MEDIAN_ACCURACY]
    bounds = F.percentile_approx("price", probabilities, _MEDIAN_ACCURACY).alias(
        "middle"
    )
    joined = join_lookup(
        trades,
        skewed_groups.join_to(trades).groupBy(*minute_keys).agg(bounds),
        minute_keys,
        "left",
    )
    return joined.withColumn(
        "level", F.least(F.greatest("price", F.col("middle")[0]), F.col("middle")[1])
    )


def _is_spike(price_col: str) -> Column:
    return ~F.col(price_col).between(
        *(F.col("median_price") * factor for factor in SPIKE_BAND)
    )


def compute_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of trade volume per symbol."""
    quantiles = F.percentile_approx("volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return trades.groupBy("symbol").agg(
        F.count("*").alias("n_trades"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
        F.max("volume").alias("max_volume"),
    )


def build_daily_price_sketches(trades: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of prices per symbol and UTC date."""
    return trades.groupBy("symbol", utc_date("timestamp").alias("trade_date")).agg(
        F.count("*").alias("n_trades"),
        F.hll_sketch_agg(F.xxhash64("price"), _SKETCH_REGISTER_BITS).alias("sketch"),
    )


def distinct_prices(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's daily and overall distinct price counts using only the sketches."""
    grouped = sketches.groupingSets(
        [["symbol", "trade_date"], ["symbol"]], "symbol", "trade_date"
    )
    return grouped.agg(
        F.when(F.grouping("trade_date") == 0, "day").otherwise("all").alias("grain"),
        F.min("trade_date").alias("first_date"),
        F.sum("n_trades").alias("n_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_prices"),
    ).drop("trade_date")
