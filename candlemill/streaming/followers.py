"""Downstream consumers of Gold commits: live charts and anomaly alerts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.functions.clock import utc_date
from candlemill.jobs.alerting import StoredDetector, record_alerts
from candlemill.models.forest import latest_anomaly
from candlemill.operators.charts import BAR_ORDER, point_columns, build_rolling_series
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    with_running_aggregates,
)
from candlemill.operators.status import MIN_BARS_TO_REPORT, anomaly_alerts
from candlemill.schemas import ALERTS_SCHEMA, BAR_KEY
from candlemill.sources.tables import Table
from candlemill.streaming.bars import GOLD_TRIGGER
from candlemill.streaming.sinks import RETAINED_SNAPSHOTS, start_foreach_batch

_CHART_SCHEMA = """
    symbol string, n_bars bigint, seen_version bigint,
    latest struct<window_start: timestamp, commit_version: bigint, close: double>,
    points array<struct<seen_version: bigint, window_start: timestamp, time: string, price: double>>
"""
_SCORE_SCHEMA = """
    symbol string, window_start timestamp, bar_version bigint, price double,
    has_model boolean, score double, cut double, is_anomaly boolean
"""


def start_live_charts(
    bars: DataFrame, charts: Table, checkpoint: str, trigger: timedelta = GOLD_TRIGGER
) -> StreamingQuery:
    """Maintain each symbol's rolling chart, as seen by a dashboard that polls after every commit.

    ``charts`` holds one bounded row per symbol and is both the output and the state. Unlike grouped
    state in Python, this lets a batch with a long history for one symbol be spread across many tasks.
    """
    charts.create(StructType.fromDDL(_CHART_SCHEMA))

    def refresh_charts(batch: DataFrame, tag: str) -> None:
        charts.refresh(update_charts(charts.read(), batch), tag, RETAINED_SNAPSHOTS)

    return start_foreach_batch(bars, refresh_charts, checkpoint, trigger)


def update_charts(charts: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the charts updated with ``new_bars``, which must consist of complete commits.

    A symbol's latest bar as of each commit becomes a candidate chart point.
    """
    commits = (
        new_bars.filter(F.isnotnull("symbol"))
        .groupBy("symbol", F.col("commit_version").alias("seen_version"))
        .agg(
            F.count("*").alias("n_bars"),
            F.max(F.struct(*BAR_ORDER, "close")).alias("latest"),
        )
    )
    partial_aggregates = commits.unionByName(charts.select(commits.columns))
    series_spec = SeriesSpec(
        ["symbol"], ["seen_version"], [F.shiftright("seen_version", 12)]
    )
    aggregates = {
        "n_bars": RunningAggregate(F.sum, F.col("n_bars")),
        "latest": RunningAggregate(F.max, F.col("latest")),
    }
    point_cols = point_columns(F.col("latest.window_start"), F.col("latest.close"))
    candidates = (
        with_running_aggregates(partial_aggregates, series_spec, **aggregates)
        .filter(F.col("n_bars") >= MIN_BARS_TO_REPORT)
        .select("symbol", "seen_version", *point_cols)
    )
    points = (
        build_rolling_series(
            candidates.unionByName(charts.select("symbol", F.inline("points"))),
            series_spec,
        )
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct(candidates.columns[1:]))).alias(
                "points"
            )
        )
    )
    symbol_state = partial_aggregates.groupBy("symbol").agg(
        F.sum("n_bars").alias("n_bars"),
        F.max("seen_version").alias("seen_version"),
        F.max("latest").alias("latest"),
    )
    return symbol_state.join(points, "symbol", "left")


def explode_chart_points(charts: DataFrame) -> DataFrame:
    """Explode the stored charts into one row per point, numbered from 1, oldest first."""
    points = charts.select("symbol", F.posexplode("points").alias("index", "point"))
    seq = (F.col("index") + 1).alias("seq")
    return points.select(
        "symbol", seq, "point.window_start", "point.time", "point.price"
    )


def start_scoring(
    bars: DataFrame,
    detector: StoredDetector,
    scores: Table,
    alerts: Table,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
) -> StreamingQuery:
    """Score every new bar against the stored models, and alert once for each flagged minute.

    In ``scores``, ``bar_version`` is the Gold version that added the bar.
    """
    scores.create(StructType.fromDDL(_SCORE_SCHEMA))
    alerts.create(ALERTS_SCHEMA)

    def score_batch(batch: DataFrame, tag: str) -> None:
        scored = detector.score(batch).withColumnRenamed(
            "commit_version", "bar_version"
        )
        anomalies = scores.added_by(scores.append(scored, tag)).filter("is_anomaly")
        deduplicated = anomalies.groupBy(*BAR_KEY).agg(
            F.min_by("price", "bar_version").alias("price")
        )
        record_alerts(alerts, anomaly_alerts(deduplicated), tag)

    return start_foreach_batch(bars, score_batch, checkpoint, trigger)


def start_refit_alerts(
    bars: DataFrame,
    read_history: Callable[[], tuple[DataFrame, DataFrame]],
    alerts: Table,
    checkpoint: str,
    trigger: timedelta = GOLD_TRIGGER,
) -> StreamingQuery:
    """After each batch, refit on the history so far and alert if a symbol's latest bar is anomalous.

    ``read_history`` returns the source table's bars and its commit log. Only the symbols in a batch
    are refitted, since the others would get the same forest and prediction as before.
    """
    alerts.create(StructType([*ALERTS_SCHEMA, *StructType.fromDDL("alert_date date")]))

    def refit_and_alert(batch: DataFrame, tag: str) -> None:
        history, commits = read_history()
        batch_commits = commits.join(
            batch.select("commit_version").distinct(), "commit_version"
        )
        latest_commit_micros = batch_commits.agg(
            F.max(F.unix_micros("committed_at"))
        ).first()[0]
        as_of = F.timestamp_micros(F.lit(latest_commit_micros).cast("long"))
        snapshot = history.join(
            commits.filter(F.col("committed_at") <= as_of),
            "commit_version",
            "left_semi",
        )
        predictions = latest_anomaly(snapshot, only=batch.select("symbol").distinct())
        batch_alerts = anomaly_alerts(predictions.filter("anomaly_detected"))
        record_alerts(
            alerts, batch_alerts.withColumn("alert_date", utc_date(as_of)), tag
        )

    return start_foreach_batch(bars, refit_and_alert, checkpoint, trigger)
