"""Backtest a trading strategy on bars as first published, to avoid look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import is_positive
from candlemill.operators.indicators import bar_series_spec
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    split_into_overlapping_blocks,
    with_running_aggregates,
    with_previous_row,
)
from candlemill.operators.skew import join_lookup
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import truncate_lineage

BREAKOUT_BARS = 20

_BARS_PER_BLOCK = 10_000


def backtest_breakout(bars: DataFrame, lookback: int = BREAKOUT_BARS) -> DataFrame:
    """Backtest a breakout strategy and return one row per position.

    The strategy buys on a close above the previous ``lookback`` closes and sells on a close below them.
    Signals are filled at the next bar's open. ``growth`` is the exit price (or the last close, for an open
    position) divided by the entry price, and ``equity`` is its cumulative product per symbol.
    """
    first_prices = [
        F.min_by(name, "commit_version").alias(name) for name in ("open", "close")
    ]
    published = bars.filter(F.isnotnull("symbol")).groupBy(*BAR_KEY).agg(*first_prices)
    published = truncate_lineage(published.filter(is_positive("open", "close")))

    # A position is open if and only if the last signal was a buy, so only signal changes are filled.
    orders = with_previous_row(
        truncate_lineage(_generate_orders(published, lookback)),
        bar_series_spec(),
        "buys",
    )
    fills = orders.filter(
        F.col("buys") != F.coalesce("previous.buys", F.lit(False))
    ).drop("previous")
    numbered = with_running_aggregates(
        truncate_lineage(fills),
        bar_series_spec(),
        position=RunningAggregate(F.sum, F.col("buys").cast("long")),
    )

    fill = F.struct("window_start", "open")
    side_conditions = {"entry": F.col("buys"), "exit": ~F.col("buys")}
    side_aggs = [
        F.max(F.when(is_side, fill)).alias(side)
        for side, is_side in side_conditions.items()
    ]
    last_closes = published.groupBy("symbol").agg(
        F.max_by("close", "window_start").alias("last_close")
    )
    positions = join_lookup(
        numbered.groupBy("symbol", "position").agg(*side_aggs), last_closes, ["symbol"]
    )
    with_growth = positions.withColumn(
        "growth", F.coalesce("exit.open", "last_close") / F.col("entry.open")
    )
    position_series = SeriesSpec(
        ["symbol"], ["position"], [F.shiftright("position", 12)]
    )
    return with_running_aggregates(
        truncate_lineage(with_growth),
        position_series,
        equity=RunningAggregate(F.product, F.col("growth")),
    ).select(
        "symbol",
        F.col("entry.window_start").alias("entered_at"),
        F.col("entry.open").alias("entry_price"),
        F.col("exit.window_start").alias("exited_at"),
        F.col("exit.open").alias("exit_price"),
        "growth",
        "equity",
    )


def _generate_orders(bars: DataFrame, lookback: int) -> DataFrame:
    """Return the bar after each signal, with ``buys`` true for a buy and false for a sell."""
    numbered = with_running_aggregates(
        bars, bar_series_spec(), number=RunningAggregate(F.sum, F.lit(1))
    )
    blocks = split_into_overlapping_blocks(
        numbered, F.col("number"), _BARS_PER_BLOCK, behind=lookback + 1
    )
    window = Window.partitionBy("symbol", "block").orderBy("number")
    signal_close = F.lag("close").over(window)
    lookback_window = window.rowsBetween(-lookback - 1, -2)
    is_above = signal_close > F.max("close").over(lookback_window)
    is_below = signal_close < F.min("close").over(lookback_window)
    signals = blocks.withColumn("buys", F.when(is_above, True).when(is_below, False))
    is_order = F.col("is_own") & (F.col("number") > lookback + 1) & F.isnotnull("buys")
    return signals.filter(is_order).select(*BAR_KEY, "open", "buys")
