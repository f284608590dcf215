"""Streaming tests for late data, restarts and failures. Most restart the query for each input batch."""

import logging
import os
import signal
import time
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlemill.functions.clock import HOUR, SECOND
from candlemill.jobs.maintenance import compact_files
from candlemill.sources.feed import stream_frames, create_symbols_df
from candlemill.sources.tables import Table
from candlemill.sources.topics import FolderTopic
from candlemill.streaming import bars, followers, medallion
from candlemill.streaming.control import Streams
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER, start_foreach_batch
from tests.support import (
    BASE_TIMESTAMP,
    assert_rows,
    timestamp_at,
    bar,
    create_bars_df,
    event,
    create_events_df,
    trade,
    create_trades_df,
    collect_tuples,
)

OHLCV_COLUMNS = ("window_start", "open", "high", "low", "close", "total_volume")


@pytest.fixture
def topic(spark, lake):
    return FolderTopic(spark, lake.path("bronze"), records_per_file=2)


def catch_up(query):
    with Streams(query) as streams:
        streams.catch_up()
    return query


def append_and_run_stream(lake, start_query, trades, table_name="windows"):
    """Append trades to Silver and run a windowed streaming query over them from its checkpoint."""
    lake.silver.append(create_trades_df(lake.spark, trades))
    checkpoint = lake.checkpoint(table_name)
    return catch_up(
        start_query(
            lake.silver.stream(checkpoint),
            lake.table(table_name),
            checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )


def inject_failure_after_write(monkeypatch, table):
    """Fail the first batch that commits rows to the table, before Spark checkpoints it as complete."""

    def commit_then_fail(*args, **kwargs):
        version = Table._commit(table, *args, **kwargs)
        if not table.added_by(version).isEmpty():
            monkeypatch.undo()
            raise ConnectionError("crashed after the commit")
        return version

    monkeypatch.setattr(table, "_commit", commit_then_fail)


def test_restarts_preserve_open_bars_and_drop_late_trades_only_for_finalized_bars(
    spark, lake, topic
):
    def publish_and_process(*events):
        topic.publish(create_events_df(spark, events))
        medallion.catch_up_medallion(topic, lake)
        return lake.gold.latest_version()

    publish_and_process(event(30, 12), event(5, 10), event(69.999, 20))
    assert lake.gold.read().isEmpty()

    version = publish_and_process(event(20, 15), event(70, 21))
    first_bar = (timestamp_at(0), 10.0, 15.0, 10.0, 12.0, 3.0)
    assert_rows(lake.gold.read(), [first_bar], *OHLCV_COLUMNS)

    publish_and_process(event(40, 99), event(130, 30, symbol="BBB"))
    assert_rows(
        lake.gold.read(),
        [first_bar, (timestamp_at(60), 20.0, 21.0, 20.0, 21.0, 2.0)],
        *OHLCV_COLUMNS,
    )
    assert_rows(lake.gold.read(version), [first_bar], *OHLCV_COLUMNS)
    assert lake.gold.read(0).isEmpty()
    assert lake.silver.read().count() == 7


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_failure_stops_both_streams_and_retry_is_idempotent(
    monkeypatch, spark, lake, topic, layer
):
    topic.publish(create_events_df(spark, [event(5, 10), event(75, 20)]))
    inject_failure_after_write(monkeypatch, getattr(lake, layer))
    streams = medallion.start_medallion(
        topic, lake, "earliest", IMMEDIATE_TRIGGER, IMMEDIATE_TRIGGER
    )
    with pytest.raises(
        StreamingQueryException, match="crashed after the commit"
    ), streams:
        streams.wait(120)
    assert not any(query.isActive for query in streams.queries)

    topic.publish(create_events_df(spark, [event(80, 30), event(135, 40)]))
    medallion.catch_up_medallion(topic, lake)

    assert lake.silver.read().count() == 4
    expected = [
        (timestamp_at(0), 10.0, 10.0, 10.0, 10.0, 1.0),
        (timestamp_at(60), 20.0, 30.0, 20.0, 30.0, 2.0),
    ]
    assert_rows(lake.gold.read(), expected, *OHLCV_COLUMNS)


def test_sigterm_lets_in_flight_batch_finish(caplog, spark, lake, topic):
    def write_batch(batch_df, tag):
        if lake.silver.latest_version():
            time.sleep(1)
            signal.raise_signal(signal.SIGTERM)
            time.sleep(1)
        lake.silver.append(batch_df)

    topic.publish(create_events_df(spark, [event(0, 1)] * 4).coalesce(1))
    checkpoint = lake.checkpoint("silver")
    query = start_foreach_batch(
        topic.stream(checkpoint, "earliest", max_records=2), write_batch, checkpoint
    )
    with caplog.at_level(logging.INFO, "candlemill"), Streams(query) as streams:
        streams.run_until_signalled()

    assert lake.silver.read().count() == 4
    assert "batch 0 read 2 rows" in caplog.text


def test_clock_skew_limit_prevents_future_trade_from_advancing_watermark(
    spark, lake, topic
):
    for events in ([event(5, 10), event(10**10, 99)], [event(20, 11), event(75, 12)]):
        topic.publish(create_events_df(spark, events))
        with medallion.start_medallion(
            topic, lake, "earliest", IMMEDIATE_TRIGGER, IMMEDIATE_TRIGGER, HOUR
        ) as streams:
            streams.catch_up()
    assert_rows(
        lake.gold.read(),
        [(timestamp_at(0), 10.0, 11.0, 10.0, 11.0, 2.0)],
        *OHLCV_COLUMNS,
    )


def test_latest_starting_offset_applies_only_to_first_start(spark, lake, topic):
    for price in (1, 2):
        topic.publish(create_events_df(spark, [event(0, price)]))
        catch_up(
            medallion.start_silver(
                topic,
                lake.silver,
                lake.checkpoint("silver"),
                "latest",
                IMMEDIATE_TRIGGER,
            )
        )
    assert_rows(lake.silver.read(), [(2.0,)], "price")


def test_backfill_respects_commit_size_limit_and_is_idempotent(spark, lake, topic):
    topic.publish(
        create_events_df(spark, [event(0, price) for price in range(11)]).coalesce(1)
    )
    for _ in range(2):
        catch_up(
            medallion.start_backfill(
                topic, lake.silver, lake.checkpoint("silver"), 5, IMMEDIATE_TRIGGER
            )
        )

    commit_sizes = [
        size
        for (size,) in collect_tuples(
            lake.silver.read().groupBy("commit_version").count(), "count"
        )
    ]
    assert sum(commit_sizes) == 11
    assert max(commit_sizes) <= 5


def test_backfill_splits_oversized_file_and_recovers_from_failure(
    monkeypatch, spark, lake
):
    events_df = create_events_df(spark, [event(0, n) for n in range(3_500)])
    FolderTopic(spark, lake.path("bronze")).publish(events_df.coalesce(1))
    topic = FolderTopic(spark, lake.path("bronze"), records_per_file=1_000)

    def run_backfill():
        catch_up(
            medallion.start_backfill(
                topic, lake.silver, lake.checkpoint("silver"), trigger=IMMEDIATE_TRIGGER
            )
        )

    inject_failure_after_write(monkeypatch, lake.silver)
    with pytest.raises(StreamingQueryException):
        run_backfill()
    run_backfill()

    assert collect_tuples(lake.silver.read(), "price") == [
        (float(n),) for n in range(3_500)
    ]
    assert collect_tuples(
        lake.silver.read().groupBy("commit_version").count(), "count"
    ) == [(500,), *[(1_000,)] * 3]


def test_backfill_job_count_does_not_grow_with_commit_count(spark, lake):
    topic = FolderTopic(spark, lake.path("bronze"))
    topic.publish(create_events_df(spark, [event(0, n) for n in range(60)]).coalesce(1))

    def run_backfill_and_count_jobs(limit):
        silver = lake.table(f"by_{limit}")
        checkpoint = lake.checkpoint(f"by_{limit}")
        query = catch_up(
            medallion.start_backfill(
                topic, silver, checkpoint, limit, IMMEDIATE_TRIGGER
            )
        )
        expected = [(float(n), 1 + n // limit) for n in range(60)]
        assert_rows(silver.read(), expected, "price", "commit_version")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))

    assert 0 < run_backfill_and_count_jobs(3) <= run_backfill_and_count_jobs(30)


def test_rate_limited_backfill_resumes_partway_through_oversized_files(
    monkeypatch, spark, lake
):
    for prices in (range(9), range(9, 14)):
        events_df = create_events_df(spark, [event(0, price) for price in prices])
        FolderTopic(spark, lake.path("bronze")).publish(events_df.coalesce(1))
    topic = FolderTopic(spark, lake.path("bronze"), records_per_file=2)

    def run_backfill():
        catch_up(
            medallion.start_backfill(
                topic, lake.silver, lake.checkpoint("silver"), 4, SECOND / 4
            )
        )

    inject_failure_after_write(monkeypatch, lake.silver)
    with pytest.raises(StreamingQueryException):
        run_backfill()
    assert lake.silver.read().count() == 4
    run_backfill()

    assert collect_tuples(lake.silver.read(), "price") == [
        (float(n),) for n in range(14)
    ]
    assert (
        collect_tuples(lake.silver.read().groupBy("commit_version").count(), "count")
        == [(1,)] * 2 + [(4,)] * 3
    )
    assert all(
        later.epoch_ms - earlier.epoch_ms >= 250
        for earlier, later in pairwise(lake.silver.log()[2:])
    )


def test_silver_ingests_restored_file_with_old_modification_time(spark, lake, topic):
    for tag in ("recent", "restored"):
        topic.publish(create_events_df(spark, [event(0, 1)]), tag)
        for file in Path(topic.path).glob("batch-restored/*"):
            os.utime(file, (0, time.time() - 400 * 86_400))
        catch_up(
            medallion.start_silver(
                topic,
                lake.silver,
                lake.checkpoint("silver"),
                "earliest",
                IMMEDIATE_TRIGGER,
            )
        )
    assert lake.silver.read().count() == 2


def test_gold_is_readable_while_both_streams_run_with_default_triggers(
    spark, lake, topic
):
    with medallion.start_medallion(topic, lake) as streams:
        topic.publish(create_events_df(spark, [event(5, 10), event(75, 20)]))
        deadline = time.monotonic() + 120
        while not lake.gold.latest_version() and time.monotonic() < deadline:
            assert not streams.wait(0.5)

        assert_rows(
            lake.gold.read(1),
            [(timestamp_at(0), 10.0, 10.0, 10.0, 10.0, 1.0)],
            *OHLCV_COLUMNS,
        )
        assert all(query.isActive for query in streams.queries)
        triggers = [query._jsq.streamingQuery().trigger() for query in streams.queries]
        assert [trigger.intervalMs() for trigger in triggers] == [5_000, 10_000]


@pytest.mark.parametrize(
    ("start", "measure", "expected"),
    [
        (bars.start_final_bars, "total_volume", 3),
        (bars.start_bar_upserts, "n_trades", 4),
        (bars.start_deduplicated_bars, "n_trades", 3),
        (bars.start_sliding_ticker, "n_trades", 15),
        (bars.start_silence_alerts, "n_trades", 3),
    ],
)
def test_first_batch_keeps_trades_at_and_before_epoch(lake, start, measure, expected):
    epoch = -BASE_TIMESTAMP.timestamp()
    append_and_run_stream(
        lake,
        start,
        [trade(second, 1.0, 1) for second in (epoch - 10**9, epoch - 400, epoch, 0)],
    )
    assert collect_tuples(lake.table("windows").read().agg(F.sum(measure))) == [
        (expected,)
    ]


def test_custom_width_bars_are_aligned_to_epoch(lake):
    def start_query(*args):
        return bars.start_final_bars(*args, width=7 * SECOND)

    epoch = -BASE_TIMESTAMP.timestamp()
    append_and_run_stream(lake, start_query, [trade(epoch - 1, 1.0), trade(0, 1.0)])
    assert_rows(
        lake.table("windows").read(), [(timestamp_at(epoch - 7),)], "window_start"
    )


def test_ingest_is_exactly_once_after_failure_between_quarantine_and_publish(
    monkeypatch, spark, lake, topic
):
    input_dir = Path(lake.path("frames"))
    input_dir.mkdir(parents=True)
    # The truncated frame is synthetic test data.
    (input_dir / "frames.txt").write_text(
        "\n".join([event(0, 1), '{"e": "tr', event(0, 1, symbol="BBB")])
    )

    def run_ingest():
        frames_df = stream_frames(spark, str(input_dir), "text")
        symbols_df = create_symbols_df(spark, ["aaa"])
        checkpoint = lake.checkpoint("ingest")
        catch_up(
            medallion.start_ingest(
                frames_df, topic, symbols_df, lake.rejected_frames, checkpoint
            )
        )

    inject_failure_after_write(monkeypatch, lake.rejected_frames)
    with pytest.raises(StreamingQueryException):
        run_ingest()
    run_ingest()

    assert_rows(topic.read(), [(event(0, 1).encode(),)], "payload")
    assert_rows(
        lake.rejected_frames.read(),
        [('{"e": "tr', "invalid_json")],
        "payload",
        "reason",
    )


def test_finalized_bars_are_evicted_from_state(lake):
    query = append_and_run_stream(
        lake,
        bars.start_final_bars,
        [trade(60 * minute + 30, 1.0) for minute in range(50)],
    )
    assert lake.table("windows").read().count() == 49
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_running_bars_include_all_late_trades_and_overwrite_table(lake):
    append_and_run_stream(
        lake, bars.start_running_bars, [trade(30, 2.0), trade(86_400, 5.0)]
    )
    append_and_run_stream(lake, bars.start_running_bars, [trade(10, 1.0)])

    result_df = lake.table("windows").read().select("window.*", "open", "volume")
    assert_rows(
        result_df,
        [
            (timestamp_at(0), timestamp_at(60), 1.0, 2.0),
            (timestamp_at(86_400), timestamp_at(86_460), 5.0, 1.0),
        ],
    )


def test_upserts_allow_one_hour_lateness_and_write_only_changed_bars(lake):
    on_time_trades = [trade(0, 1.0), trade(60, 1.0, symbol=None), trade(3660, 1.0)]
    for trades in (on_time_trades, [trade(1, 2.0), trade(61, 2.0, symbol=None)]):
        append_and_run_stream(lake, bars.start_bar_upserts, trades, "upserted_bars")

    expected = [
        (timestamp_at(0), 1.0, 1),
        (timestamp_at(60), 2.0, 2),
        (timestamp_at(3660), 1.0, 1),
    ]
    assert_rows(
        lake.table("upserted_bars").read(),
        expected,
        "window_start",
        "close",
        "n_trades",
    )
    assert (
        lake.spark.read.parquet(
            *lake.table("upserted_bars").read().inputFiles()
        ).count()
        == 4
    )
    compact_files(lake.table("upserted_bars"), 1)
    assert_rows(
        lake.table("upserted_bars").read(),
        expected,
        "window_start",
        "close",
        "n_trades",
    )


def test_deduplicates_trades_across_restart(lake):
    duplicate = trade(30, 1.0, 1)
    repriced = trade(30, 2.0, 1)
    at_watermark = trade(10, 9.0, 3)
    append_and_run_stream(
        lake, bars.start_deduplicated_bars, [duplicate, duplicate, trade(310, 1.0, 2)]
    )
    append_and_run_stream(
        lake,
        bars.start_deduplicated_bars,
        [duplicate, repriced, at_watermark, trade(360, 1.0, 4)],
    )
    assert_rows(
        lake.table("windows").read(),
        [(timestamp_at(0), 1.0, 2.0, 1.0, 2.0, 2.0)],
        *OHLCV_COLUMNS,
    )


def test_session_window_survives_restart_and_closes_when_other_symbols_advance_watermark(
    lake,
):
    append_and_run_stream(lake, bars.start_silence_alerts, [trade(0, 1.0)])
    append_and_run_stream(
        lake,
        bars.start_silence_alerts,
        [trade(300, None), trade(610, 1.0, symbol="BBB")],
    )
    assert_rows(
        lake.table("windows").read().drop("commit_version"),
        [("AAA", timestamp_at(0), timestamp_at(300), timestamp_at(600), 2)],
    )


def test_live_charts_stay_bounded_and_survive_restart(spark, lake):
    def update_charts():
        checkpoint = lake.checkpoint("charts")
        catch_up(
            followers.start_live_charts(
                lake.gold.stream(checkpoint), lake.charts, checkpoint, IMMEDIATE_TRIGGER
            )
        )

    lake.gold.import_history(
        create_bars_df(spark, [bar(n, float(n), version=n) for n in range(1, 31)])
    )
    update_charts()
    lake.gold.append(create_bars_df(spark, [bar(30, 99.0)]))
    lake.gold.append(create_bars_df(spark, [bar(31, 31.0), bar(32, 32.0)]))
    update_charts()

    expected_prices = map(float, [*range(12, 31), 32])
    assert_rows(
        followers.explode_chart_points(lake.charts.read()),
        enumerate(expected_prices, 1),
        "seq",
        "price",
    )
    assert collect_tuples(lake.charts.read().select(F.size("points"))) == [(20,)]
