"""Bars and statistics computed in batch from the trades in Silver."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.clock import HOUR
from candlemill.operators import bars, trades, turnover
from candlemill.operators.markouts import markouts
from candlemill.operators.silver import valid_trades
from candlemill.sources.archive import read_archive
from candlemill.sources.lakehouse import Lakehouse


def ohlcv_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV (open, high, low, close, volume) bars from all Silver trades."""
    return bars.build_ohlcv_bars(read_archive(spark, data_dir, "silver_trades"))


def ohlcv_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars directly from trades, with the start and end of each window."""
    return bars.flatten_window(
        bars.aggregate_ohlcv_windows(
            read_archive(spark, data_dir, "silver_trades"), HOUR
        )
    )


def vwap_taker_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) and taker buy and sell volume per minute."""
    return trades.build_taker_flow_bars(_read_valid_trades(spark, data_dir))


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative VWAP since midnight at every trade timestamp."""
    return trades.running_daily_vwap(_read_valid_trades(spark, data_dir))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of equal traded value instead of equal duration."""
    return turnover.turnover_bars(_read_valid_trades(spark, data_dir))


def largest_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day, the usual cause of volume anomalies."""
    return trades.get_largest_trades(_read_valid_trades(spark, data_dir))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price markouts 5, 60 and 300 seconds after taker buys and sells."""
    return markouts(_read_valid_trades(spark, data_dir))


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mispriced trades that would distort a bar's high or low."""
    return trades.price_spikes(_read_valid_trades(spark, data_dir))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade size quantiles per symbol, covering typical and large trades."""
    return trades.compute_size_quantiles(_read_valid_trades(spark, data_dir))


def distinct_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's distinct price count, per day and overall, from stored daily sketches."""
    sketch_table = Lakehouse.in_scratch(spark).table("price_sketches")
    sketch_table.replace(
        trades.build_daily_price_sketches(_read_valid_trades(spark, data_dir))
    )
    return trades.distinct_prices(sketch_table.read())


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(read_archive(spark, data_dir, "silver_trades"))
