"""Anomaly detection on Gold: training, scoring, alerting and evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlemill.models import evaluation
from candlemill.operators.versions import get_version_before
from candlemill.plans.moments import CUTOFF
from candlemill.schemas import BAR_KEY
from candlemill.sources.archive import read_archive
from candlemill.sources.lakehouse import Lakehouse
from candlemill.streaming.followers import start_refit_alerts, start_scoring
from candlemill.streaming.replay import (
    Replay,
    assign_delivery_by_date,
    assign_delivery_by_position,
)
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER


def anomaly_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit daily on past data only and score the following day to track alert rate drift."""
    return evaluation.evaluate_walk_forward(_read_bars(spark, data_dir))


def anomaly_holdout_evaluation(
    spark: SparkSession, data_dir: str, holdout_from: datetime = CUTOFF
) -> DataFrame:
    """Count the labelled incidents detected and the false positives on the holdout bars."""
    labels = read_archive(spark, data_dir, "bar_labels")
    return evaluation.evaluate_holdout(
        _read_bars(spark, data_dir), labels, holdout_from
    )


def stream_refit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Gold commits in daily batches, refit after each batch, and return the alerts raised."""
    commits = read_archive(spark, data_dir, "gold_commits")
    bars = _read_bars(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    alerts = lake.refit_alerts
    checkpoint = lake.checkpoint("refit_alerts")
    with Replay(
        bars.join(commits, "commit_version"), assign_delivery_by_date("committed_at")
    ) as replay:
        replay.run(
            start_refit_alerts(
                replay.stream(),
                lambda: (bars, commits),
                alerts,
                checkpoint,
                IMMEDIATE_TRIGGER,
            )
        )
    return alerts.read().select(*BAR_KEY, "alert_date", "price", "status")


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "gold_bars")
