"""Tests for versioned tables: time travel, retries, schema evolution, compaction and streaming reads."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs.maintenance import compact_files, compact_history
from candlemill.sources import tables
from candlemill.sources.folders import Folder
from candlemill.sources.tables import VersionUnavailable
from candlemill.streaming.control import Streams
from candlemill.streaming.sinks import start_foreach_batch
from tests.support import (
    assert_rows,
    timestamp_at,
    bar,
    create_bars_df,
    get_physical_plan,
    table,
    collect_tuples,
)


@pytest.fixture
def numbers(spark, lake):
    """Return a table where versions 1 to 3 each append one row with the version number as its ID."""
    numbers = lake.table("numbers").create(spark.range(0).schema)
    for version in (1, 2, 3):
        numbers.append(spark.range(version, version + 1, numPartitions=1))
    return numbers


def ids(df):
    return [row_id for (row_id,) in collect_tuples(df, "id")]


def read_stream_ids(source_table, checkpoint):
    """Start or resume a streaming read of the table and return the IDs it consumes."""
    consumed_ids = []
    query = start_foreach_batch(
        source_table.stream(checkpoint),
        lambda df, tag: consumed_ids.extend(ids(df)),
        checkpoint,
    )
    with Streams(query) as streams:
        streams.catch_up()
    return consumed_ids


def test_missing_table_is_empty_and_has_no_version(lake):
    assert lake.gold.read().schema == schemas.VERSIONED_BARS_SCHEMA
    assert lake.gold.read().isEmpty()
    assert lake.gold.latest_version() is None
    with pytest.raises(VersionUnavailable):
        lake.gold.read(0)


def test_later_writes_leave_earlier_versions_unchanged(spark, numbers):
    numbers.create()
    numbers.replace(spark.range(7, 8))
    numbers.append(spark.range(8, 9))

    assert [ids(numbers.read(version)) for version in range(6)] == [
        [],
        [1],
        [1, 2],
        [1, 2, 3],
        [7],
        [7, 8],
    ]
    assert ids(numbers.added_by(2)) == [2]
    for version in (-1, 6):
        with pytest.raises(VersionUnavailable):
            numbers.read(version)


def test_append_is_idempotent_per_tag(spark, numbers):
    assert [numbers.append(spark.range(4, 5), tag="query_a.7") for _ in range(2)] == [
        4,
        4,
    ]
    assert ids(numbers.read()) == [1, 2, 3, 4]


def test_failed_write_is_not_visible_to_readers(spark, numbers):
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        numbers.append(failing_df.toDF("id"))
    assert (numbers.latest_version(), ids(numbers.read())) == (3, [1, 2, 3])


def test_new_columns_require_merge_schema_and_type_changes_are_rejected(spark, numbers):
    evolved_df = spark.range(4, 5).withColumn("note", F.lit("new"))
    with pytest.raises(ValueError, match="merge_schema"):
        numbers.append(evolved_df)
    with pytest.raises(ValueError, match="stored as bigint"):
        numbers.append(evolved_df.select(F.col("note").alias("id")), merge_schema=True)

    old_files = set(numbers.read().inputFiles())
    numbers.append(evolved_df, merge_schema=True)

    assert_rows(
        numbers.read(), [(1, None), (2, None), (3, None), (4, "new")], "id", "note"
    )
    assert old_files < set(numbers.read().inputFiles())
    assert "note" not in numbers.read(3).columns


def test_partitioning_preserves_symbols_and_symbol_filter_prunes_partitions(
    spark, lake
):
    symbols = ["AAA", "BBB", "aaa", "007", "", " ", None, "a/b=c%", "延迟", "L" * 300]
    rows = [bar(0, 1.0, symbol) for symbol in symbols]
    lake.gold.append(create_bars_df(spark, rows))

    filtered_df = lake.gold.read(symbols=["007", "aaa"])

    assert_rows(lake.gold.read(), rows)
    assert_rows(filtered_df, [("007",), ("aaa",)], "symbol")
    assert "PartitionFilters: [symbol_key" in get_physical_plan(filtered_df)
    assert {Path(file).parent.name for file in filtered_df.inputFiles()} == {
        "symbol_key=007",
        "symbol_key=-other",
    }
    assert lake.gold.read(symbols=["CCC"]).isEmpty()


def test_streaming_appends_auto_compact_and_preserve_versions(monkeypatch, spark, lake):
    monkeypatch.setattr(tables, "PACK_COMMITS", 3)
    rows = [bar(version, float(version), version=version) for version in range(1, 14)]
    for row in rows:
        lake.gold.create().append_batch(
            create_bars_df(spark, [row]), f"query.{row[-1]}"
        )

    assert (
        lake.gold.append_batch(create_bars_df(spark, []), "query.14")
        == lake.gold.latest_version()
        == 13
    )
    assert len(lake.gold.read(symbols=["AAA"]).inputFiles()) == 3
    for version in (0, 1, 5, 9, 11, 13):
        assert_rows(lake.gold.read(version), rows[:version])
    compact_history(lake.gold, 4)
    assert_rows(lake.gold.read(), [(*row[:-1], max(row[-1], 4)) for row in rows])


def test_concurrent_writers_cannot_commit_same_version(
    monkeypatch, spark, lake, numbers
):
    original_publish = numbers._publish

    def publish_after_concurrent_write(*args):
        lake.table("numbers").append(spark.range(4, 5))
        return original_publish(*args)

    monkeypatch.setattr(numbers, "_publish", publish_after_concurrent_write)
    with pytest.raises(RuntimeError, match="Another writer"):
        numbers.append(spark.range(9, 10))

    assert [commit.version for commit in numbers.log()] == [0, 1, 2, 3, 4]
    assert ids(numbers.read()) == [1, 2, 3, 4]


def test_refresh_retains_only_latest_snapshots(spark, numbers):
    for version in range(4, 9):
        numbers.refresh(
            spark.range(version, version + 1), f"query.{version}", keep_copies=2
        )

    assert [commit.version for commit in numbers.log()] == [0, 1, 2, 3, 7, 8]
    assert ids(numbers.read(7)) == [7]
    with pytest.raises(VersionUnavailable, match="expired"):
        numbers.read(5)


def test_import_history_preserves_versions_and_allows_appends(spark, lake):
    commits = [
        (0, timestamp_at(0), "create"),
        (4, timestamp_at(4), "append"),
        (6, timestamp_at(6), "append"),
        (9, timestamp_at(9), "append"),
    ]
    history_df = create_bars_df(spark, [bar(0, 1.0, version=4), bar(1, 2.0, version=6)])
    lake.gold.import_history(history_df, table(spark, schemas.COMMITS_SCHEMA, commits))
    lake.gold.append(create_bars_df(spark, [bar(2, 3.0)]))

    assert [lake.gold.read(version).count() for version in (0, 4, 9, 10)] == [
        0,
        1,
        2,
        3,
    ]
    assert collect_tuples(lake.gold.commits(), "commit_version") == [
        (0,),
        (4,),
        (6,),
        (9,),
        (10,),
    ]


def test_compaction_keeps_latest_bars_and_expires_older_versions(spark, lake):
    rows = [
        bar(0, 1.0, version=1),
        bar(1, 5.0, version=1),
        bar(0, 2.0, version=2),
        bar(0, 3.0, version=3),
    ]
    lake.gold.import_history(create_bars_df(spark, rows))

    compact_history(lake.gold, 2)
    commit_log = lake.gold.log()
    compact_history(lake.gold, 2)

    assert lake.gold.log() == commit_log
    assert_rows(lake.gold.read(2), [bar(0, 2.0, version=2), bar(1, 5.0, version=2)])
    assert_rows(
        lake.gold.read(), [bar(0, 2.0, version=2), bar(1, 5.0, version=2), rows[3]]
    )
    assert lake.gold.superseded_folders() == []
    with pytest.raises(VersionUnavailable):
        lake.gold.read(1)


def test_interrupted_compaction_leaves_table_unchanged(monkeypatch, numbers):
    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(Folder, "publish_as", raise_interrupted)
    with pytest.raises(InterruptedError):
        compact_files(numbers, 2)

    assert [ids(numbers.read(version)) for version in (1, 3)] == [[1], [1, 2, 3]]


def test_superseded_folders_can_be_archived(spark, numbers, tmp_path):
    compact_files(numbers, 3)
    for folder in map(Path, numbers.superseded_folders()):
        folder.rename(tmp_path / folder.name)

    assert len(numbers.log()) == 1
    assert collect_tuples(numbers.commits(), "commit_version") == [(3,)]
    assert ids(numbers.read(numbers.append(spark.range(4, 5)))) == [1, 2, 3, 4]


def test_streams_started_before_or_after_compaction_read_each_row_once(
    spark, lake, numbers
):
    assert read_stream_ids(numbers, lake.checkpoint("early")) == [1, 2, 3]

    compact_files(numbers, 2)
    numbers.append(spark.range(4, 5))

    assert read_stream_ids(numbers, lake.checkpoint("early")) == [4]
    assert read_stream_ids(numbers, lake.checkpoint("late")) == [1, 2, 3, 4]
