"""Version history queries over a bar table's rows and commit log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    with_running_aggregates,
)
from candlemill.schemas import BAR_KEY, BAR_MEASURES

NO_TABLE_ERROR = "no table"


def version_series_spec(*keys: str) -> SeriesSpec:
    """Return a series spec ordered by commit version, with blocks of 64 versions nested in blocks of 4,096."""
    blocks = [F.shiftright("commit_version", bits) for bits in (12, 6)]
    return SeriesSpec(keys, ["commit_version"], blocks)


def latest_version(commits: DataFrame) -> DataFrame:
    """Return one row with the latest version and commit time, or version 0 and an ``error`` if none exists."""
    max_version = F.max("commit_version")
    return commits.agg(
        F.coalesce(max_version, F.lit(0)).alias("latest_version"),
        F.max_by("committed_at", "commit_version").alias("committed_at"),
        F.when(max_version.isNull(), NO_TABLE_ERROR).alias("error"),
    )


def get_version_before(commits: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed before ``timestamp``, or None if there is none."""
    return (
        commits.filter(F.col("committed_at") < timestamp)
        .agg(F.max("commit_version"))
        .first()[0]
    )


def get_changes_since_version(bars: DataFrame, version: int | None) -> DataFrame:
    """Return the bars added or changed after ``version``, or all bars if ``version`` is None."""
    commit = F.col("commit_version")
    old_commit = F.when(commit <= F.lit(version), commit)
    comparison = bars.groupBy(*BAR_KEY).agg(
        F.max(commit).alias("commit_version"),
        F.max(old_commit).isNull().alias("is_added"),
        F.struct(
            *(F.max_by(name, old_commit).alias(name) for name in BAR_MEASURES)
        ).alias("old"),
        F.struct(*(F.max_by(name, commit).alias(name) for name in BAR_MEASURES)).alias(
            "new"
        ),
    )
    return comparison.filter(F.col("is_added") | ~F.equal_null("old", "new")).select(
        *BAR_KEY,
        F.when(F.col("is_added"), "added").otherwise("changed").alias("change"),
        "commit_version",
        F.col("old.close").alias("old_close"),
        F.col("new.close").alias("new_close"),
        F.col("old.total_volume").alias("old_volume"),
        F.col("new.total_volume").alias("new_volume"),
    )


def build_commit_history(commits: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize each commit with its added and duplicate bar counts and the cumulative table totals."""

    def flag_first_commits(
        df: DataFrame, keys: tuple[str, ...], flag_col: str
    ) -> DataFrame:
        first_commits = df.groupBy(*keys).agg(
            F.min("commit_version").alias("commit_version")
        )
        return first_commits.select("commit_version", F.lit(True).alias(flag_col))

    events = commits.select("commit_version", "committed_at")
    for source_df in (
        bars.select("commit_version", "window_start"),
        flag_first_commits(bars, BAR_KEY, "new_bar"),
        flag_first_commits(
            bars.filter(F.isnotnull("symbol")), ("symbol",), "new_symbol"
        ),
    ):
        events = events.unionByName(source_df, allowMissingColumns=True)
    commit_stats = events.groupBy("commit_version").agg(
        F.max("committed_at").alias("committed_at"),
        F.count("window_start").alias("bars_added"),
        (F.count("window_start") - F.count("new_bar")).alias("bars_repeated"),
        F.count("new_symbol").alias("new_symbols"),
        F.max("window_start").alias("newest_added"),
    )
    totals = with_running_aggregates(
        commit_stats,
        SeriesSpec([], ["commit_version"], [F.shiftright("commit_version", 16)]),
        total_bars=RunningAggregate(F.sum, F.col("bars_added")),
        total_symbols=RunningAggregate(F.sum, F.col("new_symbols")),
        newest_window_start=RunningAggregate(F.max, F.col("newest_added")),
    )
    return totals.filter(F.isnotnull("committed_at")).drop(
        "new_symbols", "newest_added"
    )
