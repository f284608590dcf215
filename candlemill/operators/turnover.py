"""Turnover bars (dollar bars), which sample trades by traded value instead of time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import MINUTE, period_index
from candlemill.functions.numbers import ceil_div, floor_div
from candlemill.operators.bars import EVENT_ORDER
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    with_running_aggregates,
)
from candlemill.operators.skew import find_skewed_groups
from candlemill.operators.trades import turnover

TURNOVER_PER_BAR = 10_000

# Limits the array size when a large number of identical trades is exploded across bars.
_BARS_PER_CHUNK = 4096

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_MAX_BAR_INDEX = 2**63 - 1

_ORDER = (*EVENT_ORDER, "volume")


def turnover_bars(trades: DataFrame, bar_value: int = TURNOVER_PER_BAR) -> DataFrame:
    """Aggregate each symbol's valid trades into bars with a turnover of about ``bar_value`` each.

    A trade's value is rounded down to an integer. Its ``bar_no`` is the cumulative value of all earlier
    trades divided by ``bar_value``. Trades are never split, so a large one leaves gaps in the numbering.
    ``bar_no`` is capped at the maximum 64-bit integer, and that bar holds all remaining trades.
    """
    lots, series_spec = _build_ordered_lots(trades)
    lots_with_totals = with_running_aggregates(
        lots.withColumn("value", _exact_floor(turnover())),
        series_spec,
        value_through=RunningAggregate(F.sum, F.col("value") * F.col("copies")),
        position=RunningAggregate(F.sum, F.lit(1)),
    )
    return (
        _allocate_lots_to_bars(lots_with_totals, bar_value)
        .groupBy("symbol", "bar_no")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min_by("price", "position").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "position").alias("close"),
            F.sum(F.col("volume") * F.col("n_trades")).alias("total_volume"),
            F.sum("n_trades").alias("n_trades"),
        )
    )


def _exact_floor(value: Column) -> Column:
    """Return the exact floor of a positive double as a decimal.

    The value is capped at 2 ** 90, since anything larger would exceed the maximum bar index anyway.
    """
    value = F.least(value, F.lit(2.0**90))
    high_bits = F.floor(value / 2**32)
    return high_bits.cast(_INTEGER_DECIMAL_TYPE) * 2**32 + F.floor(
        value - high_bits * 2.0**32
    )


def _build_ordered_lots(trades: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Group identical trades into lots with a ``copies`` count, and return them with their series spec.

    Skewed minutes, such as during a market crash, are subpartitioned by timestamp and then trade ID range.
    """
    minute_keys = ["symbol", "minute"]
    trades = trades.withColumn("minute", period_index("timestamp", MINUTE))
    lots = trades.groupBy(*minute_keys, *_ORDER).agg(F.count("*").alias("copies"))
    blocks = [F.col("minute")]
    if skewed_groups := find_skewed_groups(trades, minute_keys):
        lots = skewed_groups.join_to(lots, "left")
        sub_blocks = F.unix_micros("timestamp"), F.shiftright("trade_id", 16)
        blocks += [F.when(F.isnotnull("n_parts"), block) for block in sub_blocks]
    return lots, SeriesSpec(["symbol"], _ORDER, blocks)


def _allocate_lots_to_bars(lots: DataFrame, bar_value: int) -> DataFrame:
    """Explode each lot of identical trades into one row per bar it spans, with its ``n_trades`` in that bar."""
    start = F.col("value_through") - F.col("value") * F.col("copies")
    # Offsetting from the lot's first bar and capping trade value at bar_value lets the allocation use longs.
    lots = lots.withColumn("start", start).withColumns(
        {
            "used": (F.col("start") % bar_value).cast("long"),
            "worth": F.least("value", F.lit(bar_value)).cast("long"),
        }
    )
    start_offset = F.col("used")
    capped_value = F.col("worth")
    copies = F.col("copies")
    step = F.col("step")
    last_step = floor_div(start_offset + capped_value * (copies - 1), bar_value)
    chunk_end = F.least(F.col("chunk") + _BARS_PER_CHUNK - 1, last_step)
    prior_turnover = F.col("start") + step * F.greatest("value", F.lit(bar_value))
    capped_turnover = F.least(
        prior_turnover, F.lit(_MAX_BAR_INDEX).cast(_INTEGER_DECIMAL_TYPE) * bar_value
    )
    bar_no = F.call_function("div", capped_turnover, F.lit(bar_value))

    def count_trades_before(bar_step: Column) -> Column:
        return F.least(
            F.greatest(
                ceil_div(bar_step * bar_value - start_offset, capped_value), F.lit(0)
            ),
            copies,
        )

    trades_in_bar = count_trades_before(step + 1) - count_trades_before(step)
    return (
        lots.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), last_step, F.lit(_BARS_PER_CHUNK)))
        )
        .withColumn("step", F.explode(F.sequence("chunk", chunk_end)))
        .withColumn("bar_no", bar_no)
        .withColumn("n_trades", F.when(last_step == 0, copies).otherwise(trades_in_bar))
    )
