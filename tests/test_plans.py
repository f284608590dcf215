"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from candlemill.plans.catalog import discover_queries
from tests.support import get_physical_plan, get_recorded_data_dir


@pytest.fixture
def plan_of(spark):
    data_dir = get_recorded_data_dir("sf0.001")
    return lambda name: get_physical_plan(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name", ["ohlcv_minute_bars", "vwap_taker_flow_bars", "open_close_order_audit"]
)
def test_bar_queries_shuffle_once_after_partial_aggregation(plan_of, name):
    assert re.findall(r"Exchange|functions=\[partial_", plan_of(name)) == [
        "Exchange",
        "functions=[partial_",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("trade_size_quantiles")
    assert "GreaterThan(price,0.0)" in plan
    assert (
        "ReadSchema: struct<timestamp:timestamp,symbol:string,price:double,volume:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["recent_closes", "latest_bar_headlines", "largest_trades_daily"]
)
def test_top_n_queries_limit_rows_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["typed_trades", "trade_events", "dashboard_rolling_series"]
)
def test_filters_do_not_reparse_json(plan_of, name):
    plan = plan_of(name)
    assert max(plan.count("from_json"), plan.count("parseJson")) == 1


def test_markouts_sort_each_block_once(plan_of):
    assert plan_of("trade_markouts").count("Sort [") == 1


def test_only_gap_boundary_rows_are_shuffled(plan_of):
    plan = plan_of("trade_id_gaps")
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )
    assert not re.search(
        "SortMergeJoin|Cartesian|Python|Pandas|Arrow|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["running_daily_vwap", "turnover_bars", "trade_markouts", "max_drawdown"]
)
def test_ordered_queries_avoid_joins_python_udfs_and_single_partition(plan_of, name):
    assert not re.search(
        "Join|Cartesian|Python|Pandas|Arrow|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name", ["price_history_at_version", "time_travel_headlines"])
def test_time_travel_filters_bars_before_shuffle(plan_of, name):
    plans_above_scans = re.split("FileScan.*gold_bars", plan_of(name))[:-1]
    assert plans_above_scans and all(
        "<= reach" in plan.rpartition("Exchange")[2] for plan in plans_above_scans
    )


def test_price_history_pushes_version_filter_to_source_scan(plan_of):
    assert re.search(
        r"FileScan.*gold_bars.*LessThanOrEqual\(commit_version",
        plan_of("price_history"),
    )
