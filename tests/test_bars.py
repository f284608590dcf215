"""Tests for OHLCV bar aggregation, deduplication, gap filling and reconciliation."""

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators.bars import current_bars, fill_gaps, build_ohlcv_bars
from candlemill.operators.gold import reconcile
from tests.support import (
    INF,
    NAN,
    assert_rows,
    timestamp_at,
    bar,
    create_bars_df,
    trade,
    create_trades_df,
)

ANY_TRADE = st.builds(
    trade,
    second=st.sampled_from([None, -0.001, 0, 1, 59.999, 60]),
    price=st.sampled_from([None, NAN, INF, -1.0, 2.0, 3.0]),
    trade_id=st.sampled_from([None, 1, 2]),
    symbol=st.sampled_from([None, "AAA", "aaa"]),
    volume=st.sampled_from([None, NAN, 0.5, 2.0]),
)


def rank(value):
    """Return a sort key that matches Spark's ordering: nulls first, NaN last."""
    return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)


def plain_bars(trades):
    trades_by_bar = defaultdict(list)
    for timestamp, symbol, price, volume, _, trade_id, _ in trades:
        if timestamp is not None:
            sort_key = timestamp, rank(trade_id), rank(price)
            trades_by_bar[timestamp.replace(second=0, microsecond=0), symbol].append(
                (sort_key, price, volume)
            )
    for key, rows in trades_by_bar.items():
        _, prices, volumes = zip(*sorted(rows, key=lambda row: row[0]), strict=True)
        sorted_prices = sorted(
            (price for price in prices if price is not None), key=rank
        ) or [None]
        non_null_volumes = [volume for volume in volumes if volume is not None]
        yield *key, prices[0], sorted_prices[-1], sorted_prices[0], prices[-1], (
            sum(non_null_volumes) if non_null_volumes else None
        )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    trades=st.lists(ANY_TRADE, min_size=20, max_size=60), partitions=st.integers(1, 5)
)
def test_bars_match_python_reference_under_any_partitioning(spark, trades, partitions):
    assert_rows(
        build_ohlcv_bars(create_trades_df(spark, trades).repartition(partitions)),
        plain_bars(trades),
    )


def test_current_bars_keeps_latest_version_even_with_nulls(spark):
    bars_df = create_bars_df(spark, [bar(0, 5.0), bar(0, None, volume=None, version=2)])
    assert_rows(current_bars(bars_df), [bar(0, None, volume=None, version=2)])


def test_fills_gaps_across_midnight_but_skips_outages(spark):
    filled_df = fill_gaps(
        create_bars_df(spark, [bar(-60, 1.0), bar(1, 2.0), bar(63, 3.0)])
    )
    filled_rows = [
        (timestamp_at(minutes=minute), 1.0, 0.0, True) for minute in range(-59, 1)
    ]
    original_rows = [
        (timestamp_at(minutes=minute), close, 1.0, False)
        for minute, close in ((-60, 1.0), (1, 2.0), (63, 3.0))
    ]
    assert_rows(
        filled_df,
        original_rows + filled_rows,
        "window_start",
        "open",
        "total_volume",
        "is_filled",
    )


def test_reconcile_tolerates_rounding_error_but_reports_mismatches(spark):
    trades = [
        trade(0, 1.0, volume=0.1),
        trade(1, 1.0, volume=0.2),
        trade(60, NAN),
        trade(120, 1.0),
    ]
    trades += [trade(180, 1.0), trade(240, 1.0)]
    bars = [bar(0, 1.0, volume=0.3), bar(1, NAN), bar(2, 1.0, high=2.0)]
    bars += [bar(3, 1.0, volume=1.001), bar(9, 1.0)]
    counts_df = reconcile(create_bars_df(spark, bars), create_trades_df(spark, trades))
    assert_rows(
        counts_df,
        [(2, 2, 1, 1)],
        "n_matching",
        "n_differing",
        "n_missing",
        "n_unverified",
    )
