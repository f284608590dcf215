"""Tests that partitioning an ordered series into blocks does not change results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.operators.charts import build_rolling_series
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    as_of,
    split_into_overlapping_blocks,
    with_running_aggregates,
    with_previous_row,
)
from tests.support import NAN, assert_rows, table, collect_tuples


@pytest.fixture(scope="module")
def points():
    rng = Random(3)
    return [
        (key, position, rng.choice([None, *range(9)]))
        for key, count in (("hot", 300), ("cold", 4), (None, 10))
        for position in sorted(rng.sample(range(-200, 200), count))
    ]


@pytest.fixture
def rows(spark, points):
    return table(spark, "key string, position bigint, value bigint", points)


@pytest.fixture
def whole(spark):
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(params=[[], [3], [6, 2]], ids=["unblocked", "blocked", "nested"])
def series(spark, request):
    return SeriesSpec(
        ["key"],
        ["position"],
        [F.shiftright("position", bits) for bits in request.param],
    )


def test_running_aggregates_match_full_series_window(rows, series, whole):
    value = F.col("value")
    aggregates_df = with_running_aggregates(
        rows,
        series,
        through=RunningAggregate(F.sum, value),
        before=RunningAggregate(F.max, value, inclusive=False),
    )
    preceding_window = whole.rowsBetween(Window.unboundedPreceding, -1)
    assert_rows(
        aggregates_df,
        collect_tuples(
            rows.select(
                "*", F.sum(value).over(whole), F.max(value).over(preceding_window)
            )
        ),
    )


def test_previous_row_matches_lag_across_empty_blocks(rows, series, whole):
    lagged_df = with_previous_row(rows, series, "value").withColumn(
        "previous", F.col("previous.value")
    )
    assert_rows(lagged_df, collect_tuples(rows.select("*", F.lag("value").over(whole))))


def test_as_of_join_aggregates_history_up_to_probe_position(
    spark, points, rows, series
):
    lookup_keys = [
        (key, position)
        for key in ("hot", "cold", "new", None)
        for position in (None, -999, -1, 0, 64)
    ]
    probes = [
        (probe_id, *lookup_key)
        for probe_id, lookup_key in enumerate(lookup_keys + [points[100][:2]] * 40)
    ]

    def count_as_of(key, position):
        if key is None or position is None:
            return None
        return (
            sum(
                key == row_key and row_position <= position
                for row_key, row_position, _ in points
            )
            or None
        )

    probes_df = table(spark, "probe bigint, key string, position bigint", probes)
    joined_df = as_of(probes_df, rows, series, seen=RunningAggregate(F.sum, F.lit(1)))
    assert_rows(
        joined_df,
        [(probe_id, count_as_of(*lookup_key)) for probe_id, *lookup_key in probes],
        "probe",
        "seen",
    )


def test_overlapping_blocks_match_full_series_range_window(rows, whole):
    blocks_df = split_into_overlapping_blocks(
        rows, F.col("position"), size=8, behind=11, ahead=3
    )
    block_window = (
        Window.partitionBy("key", "block").orderBy("position").rangeBetween(-11, 3)
    )
    sums_df = (
        blocks_df.withColumn("nearby", F.sum("value").over(block_window))
        .filter("is_own")
        .drop("block", "is_own")
    )
    assert_rows(
        sums_df,
        collect_tuples(
            rows.select("*", F.sum("value").over(whole.rangeBetween(-11, 3)))
        ),
    )


def test_rolling_series_matches_sequential_reference(spark, series):
    rng = Random(5)
    candidates = [
        (
            key,
            position,
            rng.choice("aaab"),
            rng.choice([None, NAN, 0.0, *[position + 0.5] * 5]),
        )
        for key in range(40)
        for position in range(rng.randint(1, 140))
    ]
    charts = {}
    for key, _, label, price in candidates:
        chart = charts.setdefault(key, [])
        if price and price is not NAN and (not chart or chart[-1][0] != label):
            chart.append((label, price))

    candidates_df = table(
        spark, "key int, position int, time string, price double", candidates
    )
    rolling_df = build_rolling_series(candidates_df, series, 2)

    expected = [
        (key, seq, *point)
        for key in charts
        for seq, point in enumerate(charts[key][-2:], 1)
    ]
    assert_rows(rolling_df, expected, "key", "seq", "time", "price")
