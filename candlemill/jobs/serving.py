"""Dashboard queries against the Gold table, optionally filtered by symbol."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs.alerting import alert_on_status
from candlemill.operators.charts import CHART_POINTS, headlines, recent_closes
from candlemill.operators.status import market_status, status_records
from candlemill.operators.versions import latest_version
from candlemill.sources.archive import create_empty_df
from candlemill.sources.feed import create_symbols_df
from candlemill.sources.scratch import truncate_lineage
from candlemill.sources.tables import BarTable, Table, VersionUnavailable


def serve_status(
    gold: BarTable, symbols: Sequence[str] | None = None, alerts: Table | None = None
) -> DataFrame:
    """Return each symbol's status record. If Gold is missing, every requested symbol is reported as waiting.

    If an ``alerts`` table is given, each anomalous latest bar is also recorded there, without duplicates.
    """
    symbols = _normalise_symbols(symbols)
    requested_symbols = (
        None if symbols is None else create_symbols_df(gold.spark, symbols)
    )
    status = market_status(gold.read(symbols=symbols), requested_symbols)
    if alerts is not None:
        status = truncate_lineage(status)
        alert_on_status(status, alerts)
    return status_records(status)


def serve_latest_version(gold: BarTable) -> DataFrame:
    """Return the latest version, or 0 and an error message if Gold is missing."""
    return latest_version(gold.commits())


def serve_price_history(
    gold: BarTable,
    version: int,
    symbols: Sequence[str] | None = None,
    n_points: int = CHART_POINTS,
) -> DataFrame:
    """Return each symbol's recent closes as of a version in ``data``, an array of ``time`` and ``price`` structs.

    ``status`` is ``success``, ``empty`` if there are no bars, or ``error`` if the version cannot be read, with
    the reason in ``message``. If all symbols were requested, the error is a single row with a null symbol.
    """
    responses = _serve_at_version(
        gold, version, symbols, lambda bars: build_price_series(bars, n_points)
    )
    return responses.withColumn("data", F.coalesce("data", F.array()))


def serve_headlines(
    gold: BarTable, version: int, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return each symbol's latest bar and headline price as of a version, with ``status`` as in price history."""
    return _serve_at_version(gold, version, symbols, headlines)


def build_price_series(bars: DataFrame, n_points: int = CHART_POINTS) -> DataFrame:
    """Collect each symbol's most recent closing prices into a ``data`` array, oldest first."""
    points = F.sort_array(
        F.collect_list(F.struct("seq", F.struct("time", "price").alias("point")))
    )
    return (
        recent_closes(bars, n_points)
        .groupBy("symbol")
        .agg(points["point"].alias("data"))
    )


def to_success_responses(results: DataFrame, version: int) -> DataFrame:
    """Format per-symbol results as successful time-travel responses."""
    status_col = F.lit("success").alias("status")
    version_col = F.lit(version).cast("long").alias("version")
    return results.select(
        "symbol", status_col, version_col, *results.drop("symbol").columns
    )


def _serve_at_version(
    gold: BarTable,
    version: int,
    symbols: Sequence[str] | None,
    query: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    symbols = _normalise_symbols(symbols)
    message = None
    try:
        bars = gold.read(version, symbols)
    except VersionUnavailable as error:
        bars, message = create_empty_df(gold.spark, schemas.VERSIONED_BARS_SCHEMA), str(
            error
        )
        symbols = [None] if symbols is None else symbols
    responses = to_success_responses(query(bars), version)
    if symbols is not None:
        responses = create_symbols_df(gold.spark, symbols).join(
            responses, "symbol", "left"
        )
    defaults = {"status": "error" if message else "empty", "version": version}
    return responses.fillna(defaults).withColumn(
        "message", F.lit(message).cast("string")
    )


def _normalise_symbols(symbols: Sequence[str] | None) -> list[str] | None:
    return None if symbols is None else sorted({symbol.upper() for symbol in symbols})
