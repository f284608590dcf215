"""Compare indicators with Python reference implementations on series that span many blocks."""

from random import Random
from statistics import fmean

import numpy as np
import pytest

from candlemill.operators import falls, indicators
from tests.support import assert_rows, timestamp_at, bar, create_bars_df


@pytest.fixture(scope="module")
def history():
    """Generate (minute, close) pairs for a multi-week random walk with gaps."""
    rng = Random(8)
    minute = 0
    close = 100.0
    points = []
    for _ in range(13_000):
        minute += rng.choice([1, 1, 1, 2, 9])
        close = round(close * (1 + rng.gauss(0, 0.002)), 2)
        points.append((minute, close))
    return points


@pytest.fixture
def bars(spark, history):
    return create_bars_df(spark, [bar(*point) for point in history])


def test_ema_and_rsi_match_recurrence_over_full_history(bars, history):
    fast_ema = slow_ema = prev_close = history[0][1]
    avg_gain = avg_loss = 0.0
    expected = []
    for row_number, (minute, close) in enumerate(history, 1):
        fast_ema = fast_ema + (close - fast_ema) * 2 / 13
        slow_ema = slow_ema + (close - slow_ema) * 2 / 27
        decay = 1 if row_number <= 15 else 13 / 14
        avg_gain = decay * avg_gain + max(close - prev_close, 0) / 14
        avg_loss = decay * avg_loss + max(prev_close - close, 0) / 14
        rsi = 100 * avg_gain / (avg_gain + avg_loss) if row_number > 14 else None
        expected.append(("AAA", timestamp_at(minutes=minute), fast_ema, slow_ema, rsi))
        prev_close = close
    assert_rows(indicators.compute_trend_indicators(bars), expected)


def test_bollinger_bands_match_20_bar_rolling_statistics(bars, history):
    expected = []
    for end in range(20, len(history) + 1):
        closes = [close for _, close in history[end - 20 : end]]
        middle = fmean(closes)
        half_width = 2 * float(np.std(closes))
        expected.append(
            (
                timestamp_at(minutes=history[end - 1][0]),
                middle,
                middle + half_width,
                middle - half_width,
            )
        )
    assert_rows(
        indicators.compute_bollinger_bands(bars).drop("symbol", "close"), expected
    )


def test_max_drawdown_spans_days_and_breaks_ties_by_earliest_timestamp(spark):
    closes = {
        "TIED": [4, 4, 2, 3, 2, 4, 8, 4],
        "RISING": [1, 1, 2],
        "SUNK": [5, 4, 5, 1, 2],
    }
    rows = [
        bar(1440 * day, close, symbol)
        for symbol in closes
        for day, close in enumerate(closes[symbol])
    ]
    expected = [
        (
            "TIED",
            timestamp_at(days=0),
            4.0,
            timestamp_at(days=2),
            2.0,
            0.5,
            timestamp_at(days=5),
        ),
        ("RISING", timestamp_at(days=0), 1.0, timestamp_at(days=0), 1.0, 0.0, None),
        ("SUNK", timestamp_at(days=0), 5.0, timestamp_at(days=3), 1.0, 0.8, None),
    ]
    assert_rows(falls.max_drawdown(create_bars_df(spark, rows)), expected)


def test_flash_crash_across_midnight_is_one_episode_with_one_hour_recovery_window(
    spark,
):
    def build_crash_bars(symbol, recovery_minute):
        return [
            bar(*point, symbol)
            for point in [(-2, 100.0), (-1, 90.0), (0, 80.0), (recovery_minute, 99.0)]
        ]

    episodes_df = falls.detect_flash_crashes(
        create_bars_df(
            spark, build_crash_bars("QUICK", 60) + build_crash_bars("SLOW", 61)
        )
    )
    episode = timestamp_at(minutes=-1), timestamp_at(minutes=0), 2, 100.0, 80.0, 0.2
    assert_rows(
        episodes_df,
        [("QUICK", *episode, timestamp_at(minutes=60)), ("SLOW", *episode, None)],
    )
