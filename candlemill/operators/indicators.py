"""Technical indicators computed from each symbol's current bars with a finite, positive close."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.clock import DAY, HOUR, period_index, period_start
from candlemill.functions.numbers import floor_div
from candlemill.operators.bars import lag_one_minute, filter_valid_bars, with_lookback
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    get_first_n_per_key,
    split_into_overlapping_blocks,
    with_running_aggregates,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import truncate_lineage

_BARS_PER_BLOCK = 4096

# Small enough that dividing by a full block's decay factor stays well within the range of a double.
_BARS_PER_SMOOTHING_BLOCK = 256


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``window_start`` and ``close`` for the current bars with a valid close."""
    return filter_valid_bars(bars, "close").select(*BAR_KEY, "close")


def bar_series_spec() -> SeriesSpec:
    """Return the series spec for bars: keyed by symbol, ordered by time and split into daily blocks."""
    return SeriesSpec(["symbol"], ["window_start"], [period_index("window_start", DAY)])


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``day``, ``minute`` and ``log_return`` for each bar with a bar one minute earlier."""
    blocked, window = with_lookback(get_valid_closes(bars), 1)
    returns = blocked.withColumn("log_return", _log_return(window)).filter(
        "is_own AND log_return IS NOT NULL"
    )
    return returns.select("symbol", F.col("block").alias("day"), "minute", "log_return")


def compute_realized_volatility(bars: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute each bar's log return and the square root of the sum of squared returns over a trailing window."""
    blocked, window = with_lookback(get_valid_closes(bars), window_minutes)
    trailing_window = window.rangeBetween(1 - window_minutes, 0)
    squared_return = F.col("log_return") * F.col("log_return")
    metrics = {
        "n_returns": F.count("log_return").over(trailing_window),
        "volatility": F.sqrt(F.sum(squared_return).over(trailing_window)),
    }
    with_metrics = blocked.withColumn("log_return", _log_return(window)).withColumns(
        metrics
    )
    return with_metrics.filter("is_own").select(*BAR_KEY, "log_return", *metrics)


def _log_return(window: WindowSpec) -> Column:
    return F.log(F.col("close") / lag_one_minute(F.col("close"), window))


def compute_bollinger_bands(
    bars: DataFrame, period: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``period`` closes, with bands ``num_stddev`` standard deviations away."""
    numbered = with_running_aggregates(
        get_valid_closes(bars),
        bar_series_spec(),
        number=RunningAggregate(F.sum, F.lit(1)),
    )
    blocked = split_into_overlapping_blocks(
        numbered, F.col("number"), _BARS_PER_BLOCK, behind=period - 1
    )
    trailing_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("number")
        .rowsBetween(1 - period, 0)
    )
    with_stats = blocked.withColumns(
        {
            "mean": F.avg("close").over(trailing_window),
            "deviation": F.stddev_pop("close").over(trailing_window),
        }
    )
    # Floating-point rounding can make the mean of identical closes differ slightly from the close.
    middle = F.when(F.col("deviation") == 0, F.col("close")).otherwise(F.col("mean"))
    return with_stats.filter(F.col("is_own") & (F.col("number") >= period)).select(
        *BAR_KEY,
        "close",
        middle.alias("middle"),
        (middle + num_stddev * F.col("deviation")).alias("upper_band"),
        (middle - num_stddev * F.col("deviation")).alias("lower_band"),
    )


class _SmoothingSpec(NamedTuple):
    """The recurrence ``y = decay * previous y + term``; the first ``plain_bars`` terms are summed without decay."""

    term: Column
    decay: float
    plain_bars: int

    def decay_between(self, from_bar: Column, to_bar: Column) -> Column:
        """Return the cumulative decay factor between bar numbers ``from_bar`` and ``to_bar``."""
        warmup_end = F.lit(self.plain_bars)
        return F.pow(
            self.decay,
            F.greatest(to_bar, warmup_end) - F.greatest(from_bar, warmup_end),
        )


def compute_trend_indicators(
    bars: DataFrame, fast: int = 12, slow: int = 26, rsi_period: int = 14
) -> DataFrame:
    """Compute fast and slow EMAs of the close and Wilder's relative strength index (RSI) for each bar."""
    if min(fast, slow, rsi_period) < 2:
        raise ValueError("Smoothing periods must be at least 2 bars")
    numbered = with_running_aggregates(
        get_valid_closes(bars),
        bar_series_spec(),
        number=RunningAggregate(F.sum, F.lit(1)),
        previous=RunningAggregate(
            F.max, F.struct("window_start", "close"), inclusive=False
        ),
    )

    def build_ema_spec(period: int) -> _SmoothingSpec:
        alpha = 2 / (period + 1)
        term = F.col("close") * F.when(F.col("number") == 1, 1.0).otherwise(alpha)
        return _SmoothingSpec(term, 1 - alpha, plain_bars=1)

    def build_wilder_spec(delta: Column) -> _SmoothingSpec:
        term = F.greatest(delta, F.lit(0.0)) / rsi_period
        return _SmoothingSpec(term, 1 - 1 / rsi_period, plain_bars=rsi_period + 1)

    price_change = F.col("close") - F.col("previous.close")
    specs = {
        "ema_fast": build_ema_spec(fast),
        "ema_slow": build_ema_spec(slow),
        "gain": build_wilder_spec(price_change),
        "loss": build_wilder_spec(-price_change),
    }
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return _apply_exponential_smoothing(truncate_lineage(numbered), specs).select(
        *BAR_KEY,
        "ema_fast",
        "ema_slow",
        F.when(F.col("number") > rsi_period, rsi).alias("rsi"),
    )


def _apply_exponential_smoothing(
    numbered: DataFrame, specs: Mapping[str, _SmoothingSpec]
) -> DataFrame:
    """Evaluate the smoothing recurrences over each symbol's full history without a sequential scan.

    Each recurrence is a sum of decayed terms, so it reduces to a running sum within a block. The carry-over
    from earlier blocks comes from one summary per block: the sum of its terms, decayed to the block's end.
    """
    block_size = _BARS_PER_SMOOTHING_BLOCK
    bar_number = F.col("number")
    block = F.col("block")
    blocked = numbered.withColumn("block", floor_div(bar_number - 1, block_size))
    block_start = block * block_size + 1

    def compute_carryover(name: str, spec: _SmoothingSpec) -> Column:
        def add_decayed_summary(acc: Column, summary: Column) -> Column:
            decay = spec.decay_between((summary["block"] + 1) * block_size, block_start)
            return acc + summary[name] * decay

        return F.aggregate("earlier", F.lit(0.0), add_decayed_summary).alias(name)

    block_summaries = blocked.groupBy("symbol", "block").agg(
        *(
            F.sum(
                spec.term * spec.decay_between(bar_number, (block + 1) * block_size)
            ).alias(name)
            for name, spec in specs.items()
        )
    )
    lookback_window = Window.partitionBy("symbol").orderBy("block")
    lookback_window = lookback_window.rowsBetween(-_blocks_until_underflow(specs), -1)
    carryovers = block_summaries.withColumn(
        "earlier", F.collect_list(F.struct("block", *specs)).over(lookback_window)
    ).select(
        "symbol",
        "block",
        *(compute_carryover(name, spec) for name, spec in specs.items()),
    )

    block_window = Window.partitionBy("symbol", "block").orderBy("number")
    smoothed_columns = {}
    for name, spec in specs.items():
        decay = spec.decay_between(block_start, bar_number)
        smoothed_columns[name] = (
            F.col(name) + F.sum(spec.term / decay).over(block_window)
        ) * decay
    return blocked.join(carryovers, ["symbol", "block"]).withColumns(smoothed_columns)


def _blocks_until_underflow(specs: Mapping[str, _SmoothingSpec]) -> int:
    """Return the number of blocks after which even the slowest decay underflows to zero as a double."""
    slowest_decay = max(spec.decay for spec in specs.values())
    n_blocks = 1
    while slowest_decay ** (n_blocks * _BARS_PER_SMOOTHING_BLOCK) > 0:
        n_blocks += 1
    return n_blocks


def rank_top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each hour's top gainers (``up``) and losers (``down``) by the ratio of last to first close."""
    ratio = F.col("ratio")
    hourly_moves = (
        get_valid_closes(bars)
        .groupBy("symbol", period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.min_by("close", "window_start").alias("first_close"),
            F.max_by("close", "window_start").alias("last_close"),
        )
        .withColumn("ratio", F.col("last_close") / F.col("first_close"))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    rank_order = [F.when(ratio > 1, -ratio).otherwise(ratio), "symbol"]
    return get_first_n_per_key(
        hourly_moves, ["hour_start", "direction"], rank_order, top_n
    ).select(
        "hour_start",
        "direction",
        "place",
        "symbol",
        "first_close",
        "last_close",
        "ratio",
    )
