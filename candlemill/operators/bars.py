"""Build OHLCV (open, high, low, close, volume) bars from trades, and deduplicate, resample and gap-fill."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    DAY,
    MINUTE,
    format_interval,
    to_micros,
    period_index,
    period_start,
)
from candlemill.functions.numbers import is_finite, is_positive
from candlemill.operators.ordered import split_into_overlapping_blocks
from candlemill.schemas import BAR_KEY, BAR_MEASURES, BAR_PRICES, BARS_SCHEMA

# Event-time sort key for trades. Price is the final tie-breaker, so bars do not depend on arrival order.
EVENT_ORDER = ("timestamp", "trade_id", "price")

ROLLUP_MINUTES = (5, 15, 60, 1440)
MAX_FILLED_MINUTES = 60


def aggregate_ohlcv_windows(
    trades: DataFrame, width: timedelta = MINUTE, **extra: Column
) -> DataFrame:
    """Aggregate batch or streaming trades into one bar per symbol and epoch-aligned ``window``.

    Trades without a timestamp are ignored, and null symbols form their own group. Open and close
    are the first and last price in event order, even if null. ``extra`` adds named aggregates.
    """
    trade = F.struct(*EVENT_ORDER)
    bars = trades.groupBy(
        bar_rank(width), F.window("timestamp", format_interval(width)), "symbol"
    ).agg(
        F.min(trade)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    return bars.drop("bar_rank")


def bar_rank(width: timedelta) -> Column:
    """Return ``bar_rank``, a numeric sort key that is shared by a bar's trades and increases with time.

    To find the first and last trade, Spark sorts each task's rows by their grouping keys. Leading with
    this key leaves the groups unchanged but lets the sort compare plain numbers, about twice as fast.
    """
    rank = F.shiftleft(period_index("timestamp", width), 24) + F.pmod(
        F.hash("symbol"), 1 << 24
    )
    return rank.alias("bar_rank")


def flatten_window(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.select(*bounds, "*").drop("window")


def build_ohlcv_bars(
    trades: DataFrame, width: timedelta = MINUTE, **extra: Column
) -> DataFrame:
    """Build bars with :func:`aggregate_ohlcv_windows` and map them to the Gold columns."""
    windows = flatten_window(aggregate_ohlcv_windows(trades, width, **extra))
    return windows.drop("window_end").withColumnRenamed("volume", "total_volume")


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and window, keeping the latest commit, which supersedes earlier ones."""
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    latest_values = [
        F.max_by(name, "commit_version").alias(name) for name in value_cols
    ]
    return bars.groupBy(*BAR_KEY).agg(*latest_values).select(bars.columns)


def filter_valid_bars(bars: DataFrame, *measures: str) -> DataFrame:
    """Return the latest version of each bar if it has a symbol and finite, positive ``measures``."""
    deduplicated = current_bars(bars.filter(F.isnotnull("symbol")))
    return deduplicated.filter(is_positive(*measures)) if measures else deduplicated


def with_lookback(bars: DataFrame, minutes: int) -> tuple[DataFrame, WindowSpec]:
    """Prepare deduplicated bars for a lookback window of ``minutes``, partitioned by symbol and day.

    Returns the bars with ``minute`` and ``is_own`` added, and a window spec ordered by ``minute``.
    Filter on ``is_own`` after applying the window to drop the overlap rows.
    """
    indexed = bars.withColumn("minute", period_index("window_start", MINUTE))
    blocks = split_into_overlapping_blocks(
        indexed, F.col("minute"), DAY // MINUTE, behind=minutes
    )
    return blocks, Window.partitionBy("symbol", "block").orderBy("minute")


def lag_one_minute(value: Column, window: WindowSpec) -> Column:
    """Return ``value`` from exactly one minute earlier, or null, over a :func:`with_lookback` window."""
    is_adjacent = F.lag("minute").over(window) == F.col("minute") - 1
    return F.when(is_adjacent, F.lag(value).over(window))


def resample_bars(bars: DataFrame, widths: Sequence[int] = ROLLUP_MINUTES) -> DataFrame:
    """Resample valid minute bars into candles of each width, given in minutes.

    Bars are pre-aggregated to the widths' greatest common divisor, so only those candles are exploded.
    """
    minute_bars = filter_valid_bars(bars, *BAR_PRICES).filter(is_finite("total_volume"))
    base_candles = _merge_candles(
        minute_bars.withColumn("n_bars", F.lit(1)), [math.gcd(*widths)]
    )
    return _merge_candles(base_candles.drop("width_minutes"), widths)


def _merge_candles(candles: DataFrame, widths: Sequence[int]) -> DataFrame:
    target_windows = [
        F.struct(
            F.lit(width).alias("width_minutes"),
            period_start("window_start", width * MINUTE).alias("start"),
        )
        for width in widths
    ]
    return (
        candles.select("*", F.inline(F.array(*target_windows)))
        .groupBy("width_minutes", "start", "symbol")
        .agg(
            F.min_by("open", "window_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "window_start").alias("close"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("n_bars").alias("n_bars"),
        )
        .withColumnRenamed("start", "window_start")
    )


def fill_gaps(bars: DataFrame, max_minutes: int = MAX_FILLED_MINUTES) -> DataFrame:
    """Forward-fill missing minutes with flat, zero-volume bars at the previous close, marked ``is_filled``.

    Gaps longer than ``max_minutes`` are treated as outages rather than inactivity and are not filled.
    """
    blocks, window = with_lookback(filter_valid_bars(bars, "close"), max_minutes + 1)
    gap_minutes = F.col("minute") - F.lag("minute").over(window) - 1
    with_gaps = blocks.withColumns(
        {
            "to_fill": F.when(gap_minutes <= max_minutes, gap_minutes).otherwise(0),
            "last_close": F.lag("close").over(window),
        }
    ).filter("is_own")

    is_filled = F.col("minutes_back") > 0
    imputed = {
        **dict.fromkeys(BAR_PRICES, F.col("last_close")),
        "total_volume": F.lit(0.0),
    }
    start = F.timestamp_micros(
        (F.col("minute") - F.col("minutes_back")) * to_micros(MINUTE)
    )
    return (
        with_gaps.withColumn("minutes_back", F.explode(F.sequence(F.lit(0), "to_fill")))
        .withColumns(
            {
                name: F.when(is_filled, imputed[name]).otherwise(F.col(name))
                for name in BAR_MEASURES
            }
        )
        .withColumn("window_start", start)
        .select(*BARS_SCHEMA.names, is_filled.alias("is_filled"))
    )
