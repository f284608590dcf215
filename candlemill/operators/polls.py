"""Reconstruct dashboard charts and compute poll health metrics from status responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_index,
    period_start,
    to_utc_timestamp_ntz,
)
from candlemill.functions.labels import clock_label
from candlemill.functions.payloads import (
    variant_as_double,
    variant_as_string,
    get_json_value,
    once,
    with_json_variant,
)
from candlemill.operators.charts import CHART_POINTS, build_rolling_series
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    get_first_n_per_key,
    with_running_aggregates,
)
from candlemill.operators.skew import join_lookup

POLL_OUTCOMES = ("failed", "waiting", "unusable", "shown")

_POLL_ORDER = ("received_at", "response_id")

# Schema of the status response fields that dashboard charts use.
_BODY_SCHEMA = (
    "struct<status: string, timestamp: string, metrics: struct<close: variant>>"
)


def parse_poll_responses(responses: DataFrame) -> DataFrame:
    """Parse each response and add ``outcome``, ``bar_time`` (UTC) and ``price``.

    The outcome is ``failed`` without a 2xx status, ``waiting`` if the body reports that status, ``shown`` if the
    body is a valid JSON object with a parseable timestamp and a non-zero close, and ``unusable`` otherwise.
    """
    raw_timestamp = F.col("body.timestamp")
    bar_time = F.when(
        raw_timestamp.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d"),
        raw_timestamp.try_cast("timestamp_ntz"),
    )
    outcome = (
        F.when(~F.col("http_status").between(200, 299).eqNullSafe(True), "failed")
        .when(F.col("body.status") == "waiting", "waiting")
        .when(F.isnotnull("bar_time") & (F.col("price") != 0), "shown")
        .otherwise("unusable")
    )
    return (
        with_json_variant(responses, "payload", "body")
        .withColumn("body", get_json_value("body", "$", _BODY_SCHEMA))
        .withColumn("price", variant_as_double(F.col("body.metrics.close")))
        .withColumn("bar_time", once(bar_time))
        .withColumn("outcome", outcome)
        .drop("body")
    )


def build_dashboard_series(
    responses: DataFrame, max_points: int = CHART_POINTS
) -> DataFrame:
    """Reconstruct each viewer's chart series from the status responses it received."""
    candidate_points = (
        parse_poll_responses(_filter_since_last_symbol_switch(responses))
        .filter(F.col("outcome") == "shown")
        .select(
            "viewer_id",
            "symbol",
            *_POLL_ORDER,
            clock_label(F.col("bar_time")).alias("time"),
            "price",
        )
    )
    series = SeriesSpec(
        ["viewer_id"], _POLL_ORDER, [period_index("received_at", 10 * MINUTE)]
    )
    return build_rolling_series(candidate_points, series, max_points).select(
        "viewer_id", "seq", "symbol", "time", "price"
    )


def compute_live_state(responses: DataFrame) -> DataFrame:
    """Compute the dashboard state after each poll: ``waiting``, ``price`` and ``anomaly_badge``.

    The price is forward-filled from the viewer's latest response with a non-zero close, even across failed
    polls and symbol switches, so ``price_symbol`` identifies its symbol. The badge is hidden while waiting.
    """
    is_object = F.col("payload").rlike(r"\A\s*\{") & F.isnotnull("body")
    has_waiting_status = variant_as_string(
        get_json_value("body", "$.status", "variant")
    ).eqNullSafe("waiting")
    is_ready = F.coalesce(
        F.col("http_status").between(200, 299) & is_object & ~has_waiting_status,
        F.lit(False),
    )
    parsed_responses = with_json_variant(responses, "payload", "body").select(
        "viewer_id",
        "symbol",
        *_POLL_ORDER,
        (~is_ready).alias("waiting"),
        variant_as_double(get_json_value("body", "$.metrics.close", "variant")).alias(
            "price"
        ),
        (
            F.to_json(
                get_json_value("body", "$.ai_analysis.anomaly_detected", "variant")
            )
            == "true"
        ).alias("flagged"),
    )
    has_price = ~F.col("waiting") & (F.col("price") != 0)
    price_update = F.when(
        has_price, F.struct(*_POLL_ORDER, "price", "symbol", "flagged")
    )
    series = SeriesSpec(
        ["viewer_id"], _POLL_ORDER, [period_index("received_at", 10 * MINUTE)]
    )
    return with_running_aggregates(
        parsed_responses, series, shown=RunningAggregate(F.max, price_update)
    ).select(
        "response_id",
        "viewer_id",
        "symbol",
        "waiting",
        "shown.price",
        F.col("shown.symbol").alias("price_symbol"),
        (~F.col("waiting") & F.col("shown.flagged").eqNullSafe(True)).alias(
            "anomaly_badge"
        ),
    )


def compute_poll_health(responses: DataFrame) -> DataFrame:
    """Compute poll counts by outcome and displayed bar age (seconds since bar end), per symbol and hour."""
    micros_since_start = F.timestamp_diff(
        "MICROSECOND", F.col("bar_time"), to_utc_timestamp_ntz("received_at")
    )
    age_seconds = F.when(
        F.col("outcome") == "shown",
        (micros_since_start - to_micros(MINUTE)) / to_micros(SECOND),
    )
    return (
        parse_poll_responses(responses)
        .groupBy("symbol", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_polls"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in POLL_OUTCOMES
            ),
            F.avg(age_seconds).alias("mean_age_seconds"),
            F.max(age_seconds).alias("max_age_seconds"),
        )
    )


def _filter_since_last_symbol_switch(responses: DataFrame) -> DataFrame:
    """Keep each viewer's responses since the last symbol switch, because switching clears the chart.

    The cutoff is the last response for the viewer's second most recent symbol, exclusive.
    """
    poll_order = F.struct(*_POLL_ORDER)
    last_polls = responses.groupBy("viewer_id", "symbol").agg(
        F.max(poll_order).alias("switch")
    )
    switches = get_first_n_per_key(
        last_polls, ["viewer_id"], [F.desc("switch")], 2
    ).filter("place = 2")
    joined = join_lookup(
        responses, switches.select("viewer_id", "switch"), ["viewer_id"], "left"
    )
    return joined.filter(F.isnull("switch") | (poll_order > F.col("switch"))).drop(
        "switch"
    )
