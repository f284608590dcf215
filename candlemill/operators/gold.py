"""Data quality checks for stored bars: validity, gaps, freshness and reconciliation against trades."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_units,
    to_micros,
    micros_between,
    period_index,
    add_duration,
    utc_date,
)
from candlemill.functions.numbers import is_finite
from candlemill.operators.bars import current_bars, build_ohlcv_bars
from candlemill.operators.ordered import SeriesSpec, with_previous_row
from candlemill.schemas import BAR_KEY, BAR_MEASURES, BAR_PRICES

# Relative tolerance for volume sums, well above the floating-point error caused by summation order.
_SUM_TOLERANCE = 1e-9


def get_first_commit_versions(bars: DataFrame) -> DataFrame:
    """Return the earliest ``commit_version`` for each symbol and minute."""
    return bars.groupBy(*BAR_KEY).agg(F.min("commit_version").alias("commit_version"))


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and validation ``rule`` that it violates."""
    is_out_of_range = (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )
    rules = {
        "no_symbol": F.isnull("symbol"),
        "missing_value": ~is_finite(*BAR_MEASURES),
        "not_positive": reduce(
            or_, [is_finite(name) & (F.col(name) <= 0) for name in BAR_MEASURES]
        ),
        "out_of_range": is_finite(*BAR_PRICES) & is_out_of_range,
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    value_violations = bars.select(
        *BAR_KEY, "commit_version", F.explode(violated_rules).alias("rule")
    )
    return value_violations.unionByName(
        _find_duplicate_bars(bars).withColumn("rule", F.lit("repeated_bar"))
    )


def _find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Find rows whose symbol and minute exist in an earlier commit. The struct join key is null-safe."""
    keyed_bars = bars.select(F.struct(*BAR_KEY).alias("key"), "commit_version")
    first_versions = (
        bars.groupBy(*BAR_KEY)
        .agg(F.min("commit_version").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.struct(*BAR_KEY).alias("key"), "original")
    )
    duplicates = keyed_bars.join(first_versions, "key").filter(
        F.col("commit_version") > F.col("original")
    )
    return duplicates.select("key.*", "commit_version")


def compute_freshness(bars: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each symbol's present and missing minutes, lag behind the table's latest bar, and commit delay."""
    minutes = with_previous_row(
        get_first_commit_versions(bars.filter(F.isnotnull("symbol"))),
        SeriesSpec(["symbol"], ["window_start"], [period_index("window_start", DAY)]),
    )
    gap_minutes = F.coalesce(
        elapsed_units("previous.window_start", "window_start", MINUTE) - 1, F.lit(0)
    )
    delay_seconds = micros_between(
        add_duration("window_start", MINUTE), "committed_at"
    ) / to_micros(SECOND)
    latest_window_start = bars.agg(F.max("window_start")).scalar()
    return (
        minutes.join(commits, "commit_version", "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_minutes"),
            F.sum(gap_minutes).alias("missing_minutes"),
            F.max(gap_minutes).alias("longest_gap"),
            elapsed_units(F.max("window_start"), latest_window_start, MINUTE).alias(
                "minutes_behind"
            ),
            F.avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def measures_match(left: Column, right: Column) -> Column:
    """Compare two OHLCV structs for null-safe equality, allowing for summation-order error in the volume."""
    relative_diff = F.abs(F.try_divide(left.total_volume, right.total_volume) - 1)
    is_match = F.equal_null(left.total_volume, right.total_volume) | (
        relative_diff < _SUM_TOLERANCE
    ).eqNullSafe(True)
    for name in BAR_PRICES:
        is_match &= F.equal_null(left[name], right[name])
    return is_match


def reconcile(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare the current bars with bars rebuilt from trades, per symbol and UTC date.

    A minute counts as ``n_matching`` or ``n_differing`` if it is on both sides, ``n_missing`` if only in the
    trades, and ``n_unverified`` if only in the bars. A repair would write the differing and missing bars.
    """

    def to_keyed_measures(minute_bars: DataFrame, name: str) -> DataFrame:
        return minute_bars.select(
            F.struct(*BAR_KEY).alias("key"), F.struct(*BAR_MEASURES).alias(name)
        )

    stored = F.col("stored")
    rebuilt = F.col("rebuilt")
    outcome = (
        F.when(stored.isNull(), "missing")
        .when(rebuilt.isNull(), "unverified")
        .when(measures_match(stored, rebuilt), "matching")
        .otherwise("differing")
    )
    outcomes = ("matching", "differing", "missing", "unverified")
    return (
        to_keyed_measures(current_bars(bars), "stored")
        .join(to_keyed_measures(build_ohlcv_bars(trades), "rebuilt"), "key", "full")
        .select(
            "key.symbol",
            utc_date("key.window_start").alias("bar_date"),
            outcome.alias("outcome"),
        )
        .groupBy("symbol", "bar_date")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            )
        )
    )
