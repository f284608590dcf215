"""Test that approximate aggregates stay within their error bounds relative to the exact values."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import collect_by_key


def assert_quantile(estimate, quantile, values):
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    assert any(
        abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1 for rank in ranks
    )


def test_trade_size_quantiles(result_of, sql):
    rows = collect_by_key(result_of("trade_size_quantiles"), "symbol")
    groups = sql(
        "SELECT symbol, list(volume) AS volumes FROM {{valid_trades}} GROUP BY ALL"
    )
    assert len(rows) == len(groups)
    for group in groups:
        row = rows[group["symbol"]]
        volumes = group["volumes"]
        assert (row["n_trades"], row["max_volume"]) == (len(volumes), max(volumes))
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], percentile / 100, volumes)


def test_ingest_lag_quantiles(result_of, sql):
    lags_by_hour = defaultdict(list)
    for trade in sql(
        'SELECT "timestamp", ingested_at FROM silver_trades WHERE "timestamp" IS NOT NULL'
    ):
        hour = trade["ingested_at"].replace(minute=0, second=0, microsecond=0)
        lags_by_hour[hour].append(
            (trade["ingested_at"] - trade["timestamp"]) // timedelta(milliseconds=1)
        )
    rows = collect_by_key(result_of("ingest_lag_quantiles"), "hour_start")
    assert set(rows) == set(lags_by_hour)
    for hour, lags in lags_by_hour.items():
        expected = len(lags), sum(lag > 10_000 for lag in lags), max(lags)
        assert (
            tuple(rows[hour][name] for name in ("n_trades", "n_over_10s", "max_ms"))
            == expected
        )
        for percentile in (50, 95, 99):
            assert_quantile(rows[hour][f"p{percentile}_ms"], percentile / 100, lags)


def test_distinct_price_estimates(result_of, sql):
    rows = collect_by_key(
        result_of("distinct_price_estimates"), "symbol", "grain", "first_date"
    )
    expected_rows = sql("""
        SELECT symbol, if(day IS NULL, 'all', 'day'), min("timestamp")::DATE, count(*), count(DISTINCT price)
        FROM (SELECT *, "timestamp"::DATE AS day FROM {{valid_trades}})
        GROUP BY symbol, ROLLUP (day)
        """)
    assert len(rows) == len(expected_rows)
    for *key, n_trades, n_prices in (row.values() for row in expected_rows):
        assert rows[tuple(key)]["n_trades"] == n_trades
        assert rows[tuple(key)]["distinct_prices"] == pytest.approx(
            n_prices, rel=0.05, abs=2
        )
