"""Tests for trade-level analytics on skewed data, where many trades are duplicates or fall in one minute."""

from collections import Counter
from random import Random

import pytest

from candlemill.operators import skew
from candlemill.operators.markouts import markouts
from candlemill.operators.silver import deduplicate
from candlemill.operators.trades import price_spikes
from candlemill.operators.turnover import turnover_bars
from tests.support import NAN, assert_rows, trade, create_trades_df, collect_tuples


@pytest.mark.parametrize(
    "price", [0.5, 7_000.0, 25_000.0], ids=["worthless", "within a bar", "beyond a bar"]
)
def test_turnover_bars_with_duplicates_match_sequential_assignment(spark, price):
    prices = [1_234.0, *[price] * 9_000, 3.0]
    trades = [
        trade(second, trade_price)
        for second, trade_price in zip([0, *[1] * 9_000, 600], prices, strict=True)
    ]
    expected_counts = Counter()
    cumulative_turnover = 0
    for trade_price in prices:
        expected_counts[cumulative_turnover // 10_000] += 1
        cumulative_turnover += int(trade_price)
    assert_rows(
        turnover_bars(create_trades_df(spark, trades)),
        expected_counts.items(),
        "bar_no",
        "n_trades",
    )


def test_very_large_trades_skip_turnover_bar_numbers_without_overflow(spark):
    prices = [1e19, 1.2345678901234567e21, 5.0, 1e300, 7.0, 8.0]
    expected_bar_numbers = [0, 10**15, (10**19 + int(prices[1])) // 10_000, 2**63 - 1]
    bars_df = turnover_bars(
        create_trades_df(
            spark, [trade(second, price) for second, price in enumerate(prices)]
        )
    )
    assert_rows(bars_df, zip(expected_bar_numbers, [1, 1, 2, 2]), "bar_no", "n_trades")


@pytest.mark.parametrize("operator", [turnover_bars, markouts, price_spikes])
def test_splitting_skewed_groups_preserves_results(monkeypatch, spark, operator):
    rng = Random(1)
    seconds = [
        *range(-2000, 2000, 70),
        *rng.choices([-3, 0, 2, 60, 119.999, 120], k=400),
    ]
    trade_ids = [None, -1, 0, 2**16 - 1, 2**16, 2**40]
    trades_df = create_trades_df(
        spark,
        [
            trade(second, rng.uniform(1, 5000), rng.choice(trade_ids))
            for second in seconds
        ],
    )
    expected = collect_tuples(operator(trades_df))
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 30)
    assert_rows(operator(trades_df), expected)


def test_markout_horizon_is_inclusive_and_ties_resolve_to_last_trade(spark):
    tied_trades = [trade(4, 30.0), trade(4, 9.0, 1), trade(4, 4.0, 2), trade(4, 5.0, 2)]
    trades_df = create_trades_df(
        spark, [*[trade(-1, 10.0, m=True)] * 50, *tied_trades, trade(4.001, 99.0)]
    )
    assert_rows(
        markouts(trades_df, [5]).filter("side = 'sell'"),
        [("AAA", "sell", 5, 50, 0, 50, 0.5)],
    )


def test_price_spikes_include_duplicates_in_median_and_output(spark):
    prices = [10.0] * 3 + [12.0] + [100.0] * 2
    spikes_df = price_spikes(
        create_trades_df(spark, [trade(0, price) for price in prices])
    )
    assert_rows(spikes_df, [(100.0, 11.0, 6)] * 2, "price", "median_price", "n_trades")


def test_deduplicate_keeps_earliest_ingested_record_with_nulls_last(spark):
    duplicates = [
        trade(0, 1.0, 7, ingested=9),
        trade(0, None, 7, ingested=5),
        trade(0, NAN, 7, ingested=5),
    ]
    deduplicated_df = deduplicate(
        create_trades_df(spark, [*duplicates, trade(0, 2.0), trade(0, 2.0)])
    )
    assert_rows(deduplicated_df, [(NAN, 3), (2.0, 1), (2.0, 1)], "price", "copies")
