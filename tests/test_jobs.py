"""Tests that maintenance jobs are idempotent and serving requests handle any Gold table state."""

from pathlib import Path
from random import Random

import pytest

from candlemill import schemas
from candlemill.jobs import maintenance, serving
from tests.support import (
    NAN,
    assert_rows,
    timestamp_at,
    bar,
    create_bars_df,
    event,
    records,
    table,
    trade,
    create_trades_df,
    collect_tuples,
)


@pytest.fixture
def topic_records(spark):
    # The truncated payload is synthetic.
    payloads = [
        event(1, 10, 1),
        event(2, 20, 2),
        event(2, 21, 2),
        event(3, 30),
        '{"s": "AAA", "t": 3',
    ]
    return table(
        spark,
        schemas.BRONZE_SCHEMA,
        [
            (0, offset, timestamp_at(9), payload.encode())
            for offset, payload in enumerate(payloads)
        ],
    )


def test_rebuild_is_idempotent(lake, topic_records):
    for _ in range(2):
        maintenance.rebuild(topic_records, lake.silver, lake.gold)

    assert_rows(
        lake.silver.read(),
        collect_tuples(lake.silver.read(1), *schemas.SILVER_SCHEMA.names),
        *schemas.SILVER_SCHEMA.names,
    )
    assert_rows(
        lake.gold.read(), [bar(0, 30.0, volume=4.0, version=2, open=10.0, low=10.0)]
    )


def test_replay_inserts_only_missing_trades_and_is_idempotent(
    spark, lake, topic_records
):
    existing_trades = [
        trade(1, 9.0, 1),
        trade(1, 9.0, 1),
        trade(1, 9.0, 2, symbol="BBB"),
    ]
    lake.silver.append(create_trades_df(spark, existing_trades))
    for _ in range(2):
        maintenance.replay_into_silver(
            topic_records, lake.silver, lake.unidentified_records
        )

    assert_rows(
        lake.silver.read(),
        [*existing_trades, trade(2, 20.0, 2, ingested=9)],
        *schemas.SILVER_SCHEMA.names,
    )
    unidentified = collect_tuples(topic_records.filter("record_offset > 2"))
    assert_rows(
        lake.unidentified_records.read(), unidentified, *schemas.BRONZE_SCHEMA.names
    )


def test_repair_commits_one_version_and_rerun_writes_no_bars(spark, lake):
    existing_bars = [bar(0, 1.0), bar(0, 1.0, None), bar(5, 1.0)]
    lake.gold.append(create_bars_df(spark, existing_bars))
    trades_df = create_trades_df(
        spark, [trade(0, None), trade(0, NAN, symbol=None), trade(60, 3.0)]
    )

    merged_df = maintenance.repair_gold(lake.gold, trades_df)
    maintenance.repair_gold(lake.gold, trades_df)

    expected_actions = [
        (None, "updated"),
        (NAN, "updated"),
        (3.0, "inserted"),
        (1.0, "kept"),
    ]
    assert_rows(merged_df, expected_actions, "close", "action")
    assert_rows(lake.gold.read(1), existing_bars)
    assert lake.gold.added_by(3).isEmpty()


def test_repair_replaces_incorrect_bars_regardless_of_partitioning(spark, lake):
    for close in (998.0, 999.0):
        lake.gold.append(create_bars_df(spark, [bar(0, close), bar(60, close)]))
    rng = Random(1)
    trades_df = create_trades_df(
        spark, [trade(n / 4, 10.0, volume=rng.random()) for n in range(2_400)]
    )

    for n_partitions in (3, 7):
        maintenance.repair_gold(lake.gold, trades_df.repartition(n_partitions))

    [history] = records(serving.serve_price_history(lake.gold, 4, ["aaa"]))
    assert [point["price"] for point in history["data"]] == [*[10.0] * 10, 998.0, 999.0]
    assert [lake.gold.read(version).count() for version in (2, 3)] == [4, 12]
    assert lake.gold.added_by(4).isEmpty()


def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    monkeypatch, spark, lake
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    old_trades = [trade(0, 1.0), trade(0, 1.0), trade(None, NAN)]
    recent_trade = trade(90_000, 2.0)
    late_trade = trade(5, 3.0, ingested=50)
    lake.silver.append(create_trades_df(spark, [*old_trades, recent_trade]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.silver, "replace", raise_interrupted)
        maintenance.archive_old_trades(
            lake.silver, lake.silver_archive, timestamp_at(10)
        )
    lake.silver.append(create_trades_df(spark, [late_trade]))
    for _ in range(2):
        maintenance.archive_old_trades(
            lake.silver, lake.silver_archive, timestamp_at(days=1)
        )

    assert_rows(lake.silver.read(), [recent_trade], *schemas.SILVER_SCHEMA.names)
    assert_rows(
        lake.silver_archive.read(),
        [*old_trades, late_trade],
        *schemas.SILVER_SCHEMA.names,
    )
    partition_dirs = {
        Path(file).parent.name for file in lake.silver_archive.read().inputFiles()
    }
    assert partition_dirs == {"date_key=2025-01-01", "date_key=none"}


def test_headlines_return_requested_version_or_error_message(spark, lake):
    for close in (1234.5, 9.0):
        lake.gold.create().append(create_bars_df(spark, [bar(0, close)]))

    def get_headlines(version, symbols):
        response = serving.serve_headlines(lake.gold, version, symbols)
        return collect_tuples(response, "symbol", "status", "price_text", "message")

    assert get_headlines(1, ["aaa", "b"]) == [
        ("AAA", "success", "$1,234.50", None),
        ("B", "empty", None, None),
    ]
    message = "Version 7 cannot be read: the table has versions 0 to 2"
    assert get_headlines(7, None) == [(None, "error", None, message)]


def test_missing_gold_table_returns_waiting_status_and_version_errors(lake):
    assert_rows(
        serving.serve_status(lake.gold, ["aaa"]), [("AAA", "waiting", None, None, None)]
    )
    assert_rows(serving.serve_latest_version(lake.gold), [(0, None, "no table")])
    message = f"Version 0 cannot be read: there is no table at {lake.gold.path}"
    assert_rows(
        serving.serve_price_history(lake.gold, 0, ["aaa"]),
        [("AAA", "error", 0, [], message)],
    )


def test_status_requires_two_bars_and_returns_nested_metrics(spark, lake):
    lake.gold.append(
        create_bars_df(
            spark, [bar(0, 1.0), bar(65, None, open=2.0), bar(0, 1.0, "ONE")]
        )
    )
    expected = {
        "symbol": "AAA",
        "status": "ready",
        "timestamp": "2025-01-01 01:05:00",
        "metrics": {
            "open": 2.0,
            "high": None,
            "low": None,
            "close": None,
            "volume": 1.0,
        },
        "ai_analysis": {"anomaly_detected": False, "status": "Normal"},
    }

    assert records(serving.serve_status(lake.gold, ["aaa", "Aaa"])) == [expected]
    assert_rows(
        serving.serve_status(lake.gold),
        [("AAA", "ready"), ("ONE", "waiting")],
        "symbol",
        "status",
    )


def test_price_history_returns_empty_success_or_error_by_version(spark, lake):
    lake.gold.create().append(
        create_bars_df(spark, [bar(minute, float(minute)) for minute in range(21)])
    )
    lake.gold.append(create_bars_df(spark, [bar(21, 99.0)]))
    points = [
        {"time": f"12:{minute:02} AM", "price": float(minute)}
        for minute in range(1, 21)
    ]

    def get_price_history(version, symbols):
        return collect_tuples(
            serving.serve_price_history(lake.gold, version, symbols),
            "symbol",
            "status",
            "data",
        )

    assert get_price_history(0, ["aaa"]) == [("AAA", "empty", [])]
    assert get_price_history(1, ["aaa", "bbb"]) == [
        ("AAA", "success", points),
        ("BBB", "empty", []),
    ]
    assert get_price_history(3, None) == [(None, "error", [])]
