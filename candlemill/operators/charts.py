"""Price dashboard views: the latest bar, recent closes and the rolling chart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.labels import (
    asset_label,
    money_text,
    pair_label,
    utc_clock_label,
)
from candlemill.functions.numbers import is_finite
from candlemill.operators.ordered import (
    SeriesSpec,
    get_first_n_per_key,
    get_last_n_per_key,
)
from candlemill.schemas import BARS_SCHEMA

CHART_POINTS = 20
NO_PRICE_TEXT = "$---.--"

# The commit version breaks ties between bars for the same minute.
BAR_ORDER = ("window_start", "commit_version")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol, unchanged."""
    newest_first = [F.desc(name) for name in BAR_ORDER]
    return get_first_n_per_key(
        bars.filter(F.isnotnull("symbol")), ["symbol"], newest_first, 1
    ).drop("place")


def headlines(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with display labels and its close formatted as currency."""
    has_price = is_finite("close") & (F.col("close") != 0)
    return get_latest_bars(bars).select(
        *BARS_SCHEMA.names,
        asset_label("symbol").alias("asset"),
        pair_label("symbol").alias("pair_label"),
        F.when(has_price, money_text(F.col("close")))
        .otherwise(NO_PRICE_TEXT)
        .alias("price_text"),
    )


def recent_closes(bars: DataFrame, count: int = CHART_POINTS) -> DataFrame:
    """Return the closes of each symbol's last ``count`` bars (not minutes), oldest first, with time labels."""
    recent = get_last_n_per_key(
        bars.filter(F.isnotnull("symbol")), ["symbol"], BAR_ORDER, count
    )
    return recent.select(
        "symbol", "seq", *point_columns(F.col("window_start"), F.col("close"))
    )


def point_columns(window_start: Column, close: Column) -> Sequence[Column]:
    """Return the ``window_start``, ``time`` and ``price`` columns of a bar's chart point."""
    return (
        window_start.alias("window_start"),
        utc_clock_label(window_start).alias("time"),
        close.alias("price"),
    )


def build_rolling_series(
    updates: DataFrame, series: SeriesSpec, count: int = CHART_POINTS
) -> DataFrame:
    """Return the last ``count`` points of each live chart from its ordered ``time`` and ``price`` updates.

    Updates without a price are skipped. Consecutive updates with the same time label are deduplicated,
    keeping the first price seen for each minute.

    Each block of a series is reduced independently first. Only a block's first point depends on other
    blocks, so keeping the last ``count + 1`` points per block is sufficient.
    """
    points = updates.filter(
        F.isnotnull("time") & (F.col("price") != 0) & ~F.isnan("price")
    )
    for block in reversed(series.blocks):
        with_block = points.withColumn("block", block)
        points = _get_last_n_changes(
            with_block, [*series.keys, "block"], series.order, count + 1
        )
    return _get_last_n_changes(
        points.select(updates.columns), series.keys, series.order, count
    )


def _get_last_n_changes(
    updates: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` updates per key whose time label differs from the previous update's."""
    lagged = updates.withColumn(
        "before", F.lag("time").over(Window.partitionBy(*keys).orderBy(*order))
    )
    return get_last_n_per_key(
        lagged.filter(~F.equal_null("time", "before")).drop("before"),
        keys,
        order,
        count,
    )
