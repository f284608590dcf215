"""Tests for pairwise symbol correlation and connected-component clustering."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from candlemill.operators.components import find_connected_components
from candlemill.operators.correlation import correlated_pairs
from tests.support import assert_rows, bar, create_bars_df, table


@pytest.mark.parametrize("symbols_per_block", [3, 100])
def test_correlated_pairs_match_pandas_across_symbol_and_time_blocks(
    spark, symbols_per_block
):
    rng = np.random.default_rng(6)
    minutes = [10_000 * week + minute for week in range(4) for minute in range(25)]
    market_returns = rng.normal(0, 0.01, len(minutes))
    symbol_returns = {
        f"S{n:02}": market_returns * (n > 0)
        + rng.normal(0, n / 1000, len(market_returns))
        for n in range(14)
    }
    closes = np.exp(pd.DataFrame(symbol_returns, minutes).cumsum()).mask(
        rng.random((len(minutes), 14)) < 0.3
    )
    rows = [
        bar(*point, symbol)
        for symbol in closes
        for point in closes[symbol].dropna().items()
    ]

    returns = np.log(closes.reindex(range(minutes[-1] + 1))).diff()
    correlations = returns.corr(min_periods=20)
    expected = [
        (a, b, len(returns[[a, b]].dropna()), correlations[a][b])
        for a, b in combinations(closes, 2)
        if correlations[a][b] >= 0.7
    ]

    assert len(expected) > 10
    assert_rows(
        correlated_pairs(
            create_bars_df(spark, rows), symbols_per_block=symbols_per_block
        ),
        expected,
    )


def test_shuffled_chain_and_star_graphs_each_form_one_component(spark):
    nodes = Random(9).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair]
    edges_df = table(
        spark, "node int, lower int", [(max(edge), min(edge)) for edge in edges]
    )

    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_rows(find_connected_components(edges_df), expected)
