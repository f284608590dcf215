"""Per-symbol baselines and forecasts of minute volume."""

from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import clipping
from candlemill.operators.bars import lag_one_minute, filter_valid_bars, with_lookback
from candlemill.operators.skew import join_lookup
from candlemill.sources.scratch import truncate_lineage

OUTLIER_DEVIATIONS = 3.0
HISTOGRAM_CELLS = 16_384
MIN_TRAINING_PAIRS = 10

_CLIPPING_SCHEMA = (
    "symbol string, n_bars bigint, low double, high double, count bigint, mean double, "
    "removals int, settled boolean"
)


def compute_clipped_baseline(
    bars: DataFrame, n_bins: int = HISTOGRAM_CELLS
) -> DataFrame:
    """Compute each symbol's baseline volume by sigma clipping until no outliers remain.

    The retained volumes always form a single range. Each pass summarises that range in a bounded-size
    histogram and clips on it while the result stays exact, usually until convergence. Only symbols
    whose clipping threshold falls inside a bin need another pass, over the narrowed range.
    """
    volumes = truncate_lineage(
        filter_valid_bars(bars, "total_volume").select("symbol", "total_volume")
    )
    pending = volumes.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("total_volume").alias("low"),
        F.max("total_volume").alias("high"),
        F.lit(0).alias("removals"),
    )
    passes = []
    while not passes or not pending.isEmpty():
        passes.append(truncate_lineage(_run_clipping_pass(volumes, pending, n_bins)))
        pending = passes[-1].where(~F.col("settled"))
    return (
        reduce(DataFrame.union, passes)
        .where("settled")
        .select("symbol", "n_bars", "count", "removals", "mean", "high")
        .toDF("symbol", "n_bars", "n_normal", "rounds", "mean_volume", "max_volume")
    )


def _run_clipping_pass(volumes: DataFrame, ranges: DataFrame, n_bins: int) -> DataFrame:
    volume = F.col("total_volume")
    scaled_volume = F.try_divide(
        F.log(volume) - F.log("low"), F.log("high") - F.log("low")
    )
    histogram = (
        join_lookup(volumes, ranges, ["symbol"])
        .where(volume.between(F.col("low"), F.col("high")))
        .groupBy(
            "symbol",
            "n_bars",
            "removals",
            F.floor(scaled_volume * n_bins).alias("cell"),
        )
        .agg(
            F.count("*").alias("count"),
            F.avg(volume).alias("mean"),
            F.var_pop(volume).alias("variance"),
            F.min(volume).alias("low"),
            F.max(volume).alias("high"),
        )
    )

    def clip_histogram(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        symbol, n_bars, previous_removals = key
        state = clipping.sigma_clip_histogram(bins, OUTLIER_DEVIATIONS)
        state["removals"] += previous_removals
        return pd.DataFrame([{"symbol": symbol, "n_bars": n_bars, **state}])

    return histogram.groupBy("symbol", "n_bars", "removals").applyInPandas(
        clip_histogram, _CLIPPING_SCHEMA
    )


def forecast_next_minute(bars: DataFrame, test_start: datetime) -> DataFrame:
    """Regress each symbol's log volume on its one-minute lag and evaluate on bars from ``test_start``.

    ``naive_rmse`` is the error of predicting the previous minute's value. The regression's RMSE is
    derived from the moments of the test pairs, so a single aggregation both fits and evaluates the model.
    """
    blocks, window = with_lookback(filter_valid_bars(bars, "total_volume"), 1)
    log_volume = F.log("total_volume")
    pairs = blocks.withColumns(
        {"x": lag_one_minute(log_volume, window), "y": log_volume}
    )

    is_training = F.col("window_start") < test_start
    train_x, train_y = (F.when(is_training, F.col(name)) for name in "xy")
    x, y = (F.when(~is_training, F.col(name)) for name in "xy")
    intercept = F.regr_intercept(train_y, train_x)
    slope = F.regr_slope(train_y, train_x)
    bias = F.avg(y) - intercept - slope * F.avg(x)
    residual_variance = (
        F.var_pop(y) - 2 * slope * F.covar_pop(x, y) + slope * slope * F.var_pop(x)
    )
    return (
        pairs.where(F.col("is_own") & F.isnotnull("x"))
        .groupBy("symbol")
        .agg(
            F.count(train_x).alias("n_train"),
            F.count(x).alias("n_test"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            F.sqrt(bias * bias + F.abs(residual_variance)).alias("rmse"),
            F.sqrt(F.avg((y - x) * (y - x))).alias("naive_rmse"),
        )
        .where((F.col("n_train") >= MIN_TRAINING_PAIRS) & F.isnotnull("slope"))
    )
