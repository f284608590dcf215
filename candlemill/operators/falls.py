"""Rule-based detection of price declines: per-symbol maximum drawdown and flash crashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import MINUTE, period_index, add_duration
from candlemill.operators.bars import lag_one_minute, with_lookback
from candlemill.operators.indicators import bar_series_spec, get_valid_closes
from candlemill.operators.ordered import RunningAggregate, with_running_aggregates
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import truncate_lineage

# A crash bar closes at or below this fraction of the highest close in the lookback window.
CRASH_LEVEL = 0.97
CRASH_LOOKBACK_MINUTES = 5

# A crash has recovered if the close reaches this fraction of the pre-crash price within the time limit.
RECOVERY_LEVEL = 0.99
RECOVERY_TIME = 60 * MINUTE


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown from a running peak and when it first regained that peak.

    Bars are grouped into segments that start after a close at the running peak and end with the next
    one, inclusive. A segment contains both its trough and its recovery, avoiding a second pass.
    """
    close = F.col("close")
    peak_key = F.struct(
        close, (-F.unix_micros("window_start")).alias("earliness"), "window_start"
    )
    with_peaks = with_running_aggregates(
        get_valid_closes(bars),
        bar_series_spec(),
        peak=RunningAggregate(F.max, peak_key),
        last_visit=RunningAggregate(
            F.max, F.struct(close, "window_start"), inclusive=False
        ),
    )
    trough_key = F.struct(
        (close / F.col("peak.close")).alias("ratio"), "window_start", close, "peak"
    )
    segments = with_peaks.groupBy(
        "symbol", F.col("last_visit.window_start").alias("spell")
    ).agg(
        F.min(trough_key).alias("trough"),
        F.min(F.when(close == F.col("peak.close"), F.col("window_start"))).alias(
            "recovered_at"
        ),
    )
    max_drawdowns = segments.groupBy("symbol").agg(
        F.min(F.struct("trough", "recovered_at")).alias("worst")
    )
    return max_drawdowns.select("symbol", "worst.*").select(
        "symbol",
        F.col("trough.peak.window_start").alias("peak_at"),
        F.col("trough.peak.close").alias("peak_close"),
        F.col("trough.window_start").alias("trough_at"),
        F.col("trough.close").alias("trough_close"),
        (1 - F.col("trough.ratio")).alias("drawdown"),
        F.when(F.col("trough.ratio") < 1, F.col("recovered_at")).alias("recovered_at"),
    )


def detect_flash_crashes(bars: DataFrame) -> DataFrame:
    """Return one row per run of crash bars in consecutive minutes, with its depth and recovery time."""
    prices = get_valid_closes(bars)
    start = F.when(F.col("starts_episode"), F.col("window_start"))
    episodes = (
        with_running_aggregates(
            truncate_lineage(_find_crash_bars(prices)),
            bar_series_spec(),
            started_at=RunningAggregate(F.max, start),
        )
        .groupBy("symbol", "started_at")
        .agg(
            F.max("window_start").alias("ended_at"),
            F.count("*").alias("n_bars"),
            F.min_by("base", "window_start").alias("base_close"),
            F.min("close").alias("lowest_close"),
        )
        .withColumn("depth", 1 - F.col("lowest_close") / F.col("base_close"))
    )
    return _with_recovery(episodes, prices)


def _find_crash_bars(prices: DataFrame) -> DataFrame:
    """Return the crash bars with their ``base`` price and a ``starts_episode`` flag."""
    blocks, window = with_lookback(prices, CRASH_LOOKBACK_MINUTES + 1)
    base_price = F.max("close").over(window.rangeBetween(-CRASH_LOOKBACK_MINUTES, -1))
    return (
        blocks.withColumn("base", base_price)
        .withColumn("is_crash", F.col("close") <= CRASH_LEVEL * F.col("base"))
        .withColumn(
            "starts_episode",
            ~lag_one_minute(F.col("is_crash"), window).eqNullSafe(True),
        )
        .filter(F.col("is_own") & F.col("is_crash"))
        .select(*BAR_KEY, "close", "base", "starts_episode")
    )


def _with_recovery(episodes: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``recovered_at``, joining each episode only to the two time buckets it could recover in."""
    end_bucket = period_index("ended_at", RECOVERY_TIME)
    bucketed_episodes = episodes.withColumn(
        "period", F.explode(F.array(end_bucket, end_bucket + 1))
    )
    bucketed_prices = prices.withColumn(
        "period", period_index("window_start", RECOVERY_TIME)
    )
    is_recovered = (
        (F.col("window_start") > F.col("ended_at"))
        & (F.col("window_start") <= add_duration("ended_at", RECOVERY_TIME))
        & (F.col("close") >= RECOVERY_LEVEL * F.col("base_close"))
    )
    return (
        bucketed_episodes.join(bucketed_prices, ["symbol", "period"], "left")
        .groupBy(episodes.columns)
        .agg(F.min(F.when(is_recovered, F.col("window_start"))).alias("recovered_at"))
    )
