"""Time series, technical indicators and cross-symbol comparisons computed from the minute bars in Gold."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import backtest, bars, correlation, falls, indicators
from candlemill.sources.archive import read_archive


def bars_rollup_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-minute, 15-minute, hourly and daily bars."""
    return bars.resample_bars(_read_bars(spark, data_dir))


def bars_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular minute series, forward-filling gaps of up to an hour with the previous close."""
    return bars.fill_gaps(_read_bars(spark, data_dir))


def top_movers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per hour across all symbols."""
    return indicators.rank_top_movers(_read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return and the realized volatility over the trailing hour."""
    return indicators.compute_realized_volatility(_read_bars(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close, with bands at two standard deviations."""
    return indicators.compute_bollinger_bands(_read_bars(spark, data_dir))


def smoothed_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index over each symbol's full history."""
    return indicators.compute_trend_indicators(_read_bars(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 20-bar breakout strategy and report each position with its compounded return."""
    return backtest.backtest_breakout(_read_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return falls.max_drawdown(_read_bars(spark, data_dir))


def flash_crash_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flash crashes with their depth and recovery, as a baseline for the anomaly detector."""
    return falls.detect_flash_crashes(_read_bars(spark, data_dir))


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all symbol pairs with correlated minute returns."""
    return correlation.correlated_pairs(_read_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster correlated symbols so that their alerts can be treated as one event."""
    pairs = correlated_symbol_pairs(spark, data_dir)
    return correlation.cluster_correlated_symbols(_read_bars(spark, data_dir), pairs)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "gold_bars")
