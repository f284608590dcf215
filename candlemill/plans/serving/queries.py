"""Dashboard API responses and display state, computed in bulk for all requests and symbols."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlemill.jobs.serving import to_success_responses, build_price_series
from candlemill.operators import charts, polls, time_travel
from candlemill.operators.skew import repartition_small_scan
from candlemill.operators.versions import get_version_before
from candlemill.plans.moments import CUTOFF
from candlemill.sources.archive import read_archive, read_archive_or_empty
from candlemill.sources.lakehouse import Lakehouse
from candlemill.streaming.followers import explode_chart_points, start_live_charts
from candlemill.streaming.replay import Replay, assign_delivery_by_position
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER


def latest_bar_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar with its display labels and headline price."""
    return charts.headlines(_read_bars(spark, data_dir))


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last 20 closes, oldest first, with time labels."""
    return charts.recent_closes(_read_bars(spark, data_dir))


def price_history(
    spark: SparkSession, data_dir: str, before: datetime = CUTOFF
) -> DataFrame:
    """Return each symbol's time-travel response at the last version before the cutoff, with ``data`` as JSON."""
    version = (
        get_version_before(read_archive(spark, data_dir, "gold_commits"), before) or 0
    )
    bars = _read_bars(spark, data_dir).filter(F.col("commit_version") <= version)
    responses = to_success_responses(build_price_series(bars), version)
    return responses.withColumn(
        "data", F.to_json("data", {"ignoreNullFields": "false"})
    )


def price_history_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each time-travel request, return the symbol's last 20 closes as of the requested Gold version."""
    return time_travel.get_price_histories(
        _read_requests(spark, data_dir, "timetravel"),
        _read_bars(spark, data_dir),
        read_archive_or_empty(spark, data_dir, "gold_commits"),
    )


def time_travel_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each time-travel request, return the headline price at its version, or why it is unavailable."""
    return time_travel.get_headline_prices(
        _read_requests(spark, data_dir, "timetravel"),
        _read_bars(spark, data_dir),
        read_archive_or_empty(spark, data_dir, "gold_commits"),
    )


def status_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each status request, return the bar that was visible at request time."""
    return time_travel.get_status_at_request_time(
        _read_requests(spark, data_dir, "status"),
        _read_bars(spark, data_dir),
        read_archive_or_empty(spark, data_dir, "gold_commits"),
    )


def dashboard_rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each open dashboard's rolling 20-point chart from the responses it received."""
    return polls.build_dashboard_series(_read_responses(spark, data_dir))


def dashboard_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dashboard's headline price, anomaly badge and waiting state after every poll."""
    return polls.compute_live_state(_read_responses(spark, data_dir))


def dashboard_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent poll failures and the staleness of displayed bars, per symbol and hour."""
    return polls.compute_poll_health(_read_responses(spark, data_dir))


def stream_rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Gold commits in order and return the final state of each symbol's live 20-point chart."""
    bars = _read_bars(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    with Replay(
        bars, assign_delivery_by_position(bars, F.col("commit_version"))
    ) as replay:
        replay.run(
            start_live_charts(
                replay.stream(),
                lake.charts,
                lake.checkpoint("charts"),
                IMMEDIATE_TRIGGER,
            )
        )
    return explode_chart_points(lake.charts.read())


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Gold bars, treating a missing table as empty because requests can arrive before it exists."""
    return read_archive_or_empty(spark, data_dir, "gold_bars")


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_archive(spark, data_dir, "api_requests").filter(
        F.col("endpoint") == endpoint
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_archive(spark, data_dir, "status_responses"))
