"""Batched time travel queries that evaluate each request against its own version of the bar table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import HOUR, MILLISECOND, period_index
from candlemill.operators.charts import BAR_ORDER, CHART_POINTS, point_columns
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    as_of,
    get_first_n_per_key,
)
from candlemill.operators.skew import join_lookup
from candlemill.operators.status import MIN_BARS_TO_REPORT, readiness_text
from candlemill.operators.versions import version_series_spec
from candlemill.sources.scratch import truncate_lineage

# The fine-grained blocks distribute a burst of requests across many tasks.
_REQUEST_BLOCKS = (HOUR, 100 * MILLISECOND)


def get_price_histories(
    requests: DataFrame, bars: DataFrame, commits: DataFrame, count: int = CHART_POINTS
) -> DataFrame:
    """Return the last ``count`` closes of each request's ``symbol`` as of its ``commit_version``.

    ``status`` is ``success`` with one row per close, oldest first. It is ``empty`` if the symbol had
    no bars at that version, or ``error`` if the version does not exist; both return one row with ``seq`` 0.

    To avoid joining each request to all earlier bars, the latest bars are tracked as a running
    aggregate over each symbol's commits and attached to the requests with an as-of join.
    """

    def merge_latest_bars(bar_arrays: Column) -> Column:
        return F.slice(F.sort_array(F.flatten(bar_arrays), asc=False), 1, count)

    request_keys = requests.select(
        "request_id", F.upper("symbol").alias("symbol"), "commit_version"
    )
    pruned_bars = _prune_bars_to_requests(bars, request_keys)
    candidates = get_first_n_per_key(
        pruned_bars, ["symbol", "commit_version"], [F.desc("window_start")], count
    )
    recent = RunningAggregate(
        F.collect_list, F.array(F.struct(*BAR_ORDER, "close")), finish=merge_latest_bars
    )
    joined = _with_readable_flag(
        as_of(request_keys, candidates, version_series_spec("symbol"), recent=recent),
        commits,
    )

    points = F.when(F.col("is_readable"), F.reverse("recent"))
    status = F.when(F.isnull("is_readable"), "error").when(F.isnull("bar"), "empty")
    return joined.select("*", F.posexplode_outer(points).alias("index", "bar")).select(
        "request_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("seq"),
        "symbol",
        "commit_version",
        status.otherwise("success").alias("status"),
        *point_columns(F.col("bar.window_start"), F.col("bar.close")),
    )


def get_headline_prices(
    requests: DataFrame, bars: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the latest close of each request's ``symbol`` as of its ``commit_version``.

    See :func:`get_price_histories` for ``status``. A failed request has a ``reason`` (``no_version``,
    ``no_table`` or ``unknown_version``) and a user-facing ``message``, and does not affect other requests.
    """
    request_keys = requests.select(
        "request_id", F.upper("symbol").alias("symbol"), "commit_version"
    )
    latest = RunningAggregate(F.max, F.struct(*BAR_ORDER, "close"))
    joined = as_of(
        request_keys,
        _prune_bars_to_requests(bars, request_keys),
        version_series_spec("symbol"),
        latest=latest,
    )

    min_version, max_version = commits.agg(
        F.min("commit_version"), F.max("commit_version")
    ).first()
    if max_version is None:
        reason = "no_table"
        explanation = "there is no table"
    else:
        reason = "unknown_version"
        explanation = (
            f"it is not among the table's versions, {min_version} to {max_version}"
        )
    is_readable = F.isnotnull("is_readable")
    is_version_null = F.isnull("commit_version")
    message = F.concat(
        F.lit("Version "), "commit_version", F.lit(f" cannot be read: {explanation}")
    )
    bar = F.when(is_readable, F.col("latest"))
    return _with_readable_flag(joined, commits).select(
        "request_id",
        "symbol",
        "commit_version",
        F.when(~is_readable, "error")
        .when(F.isnull("latest"), "empty")
        .otherwise("success")
        .alias("status"),
        bar["window_start"].alias("window_start"),
        bar["close"].alias("price"),
        F.when(is_version_null, "no_version")
        .when(~is_readable, reason)
        .alias("reason"),
        F.when(is_version_null, "The request names no version")
        .when(~is_readable, message)
        .alias("message"),
    )


def get_status_at_request_time(
    requests: DataFrame, bars: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the table version and the latest bar that were visible when each request was made."""
    versioned_requests = as_of(
        requests.select(
            "request_id", F.upper("symbol").alias("symbol"), "requested_at"
        ),
        commits.withColumnRenamed("committed_at", "requested_at"),
        SeriesSpec(
            [],
            ["requested_at"],
            [period_index("requested_at", width) for width in _REQUEST_BLOCKS],
        ),
        commit_version=RunningAggregate(F.max, F.col("commit_version")),
    )
    joined = as_of(
        truncate_lineage(versioned_requests),
        bars,
        version_series_spec("symbol"),
        n_bars=RunningAggregate(F.sum, F.lit(1)),
        latest=RunningAggregate(F.max, F.struct(*BAR_ORDER, "close")),
    ).fillna(0, ["n_bars"])
    is_ready = F.col("n_bars") >= MIN_BARS_TO_REPORT
    return joined.select(
        "request_id",
        "symbol",
        F.col("commit_version").alias("visible_version"),
        "n_bars",
        readiness_text(is_ready).alias("status"),
        F.when(is_ready, F.col("latest.window_start")).alias("window_start"),
        F.when(is_ready, F.col("latest.close")).alias("close"),
    )


def _prune_bars_to_requests(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter bars to the requested symbols, up to the highest version requested for each."""
    max_versions = requests.groupBy("symbol").agg(
        F.max("commit_version").alias("reach")
    )
    return (
        join_lookup(bars, max_versions, ["symbol"])
        .filter("commit_version <= reach")
        .drop("reach")
    )


def _with_readable_flag(requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``is_readable``: true if the requested version exists, otherwise null.

    The join key may be skewed, since many requests can reference the same version.
    """
    versions = commits.select("commit_version", F.lit(True).alias("is_readable"))
    return join_lookup(requests, versions, ["commit_version"], "left")
