"""Tests for topics, shared scratch storage and session configuration."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.session import session_defaults
from candlemill.sources.folders import Folder
from candlemill.sources.scratch import (
    CHECKPOINT_SETTING,
    truncate_lineage,
    create_scratch_folder,
)
from candlemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_to_bronze,
    open_topic,
)
from candlemill.streaming.replay import Replay
from candlemill.streaming.sinks import start_foreach_batch
from tests.support import assert_rows, timestamp_at, create_events_df, table


def test_open_topic_resolves_kafka_uri_or_folder_path(spark):
    assert open_topic(spark, "kafka://a:1,b:2/trades") == KafkaTopic(
        spark, "a:1,b:2", "trades"
    )
    assert open_topic(spark, "/topics/trades") == FolderTopic(spark, "/topics/trades")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://a:1")


@pytest.mark.usefixtures("spark")
def test_kafka_options_limit_rate_tolerate_data_loss_and_require_all_acks():
    """The Kafka connector is not bundled with PySpark, so only the options passed to it are checked."""
    mock_spark = MagicMock()
    mock_events_df = MagicMock()
    topic = KafkaTopic(mock_spark, "broker:9092", "trades")

    topic.stream("checkpoint", "earliest", max_records=1000)
    topic.publish(mock_events_df)

    source_options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "failOnDataLoss": "false",
    }
    assert (
        source_options.items()
        <= mock_spark.readStream.format().options.call_args.kwargs.items()
    )
    sink_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "topic": "trades",
    }
    assert (
        mock_events_df.select().write.format().options.call_args.kwargs == sink_options
    )


def test_converts_kafka_messages_to_bronze_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    bronze_df = kafka_to_bronze(
        table(spark, kafka_schema, [(None, b"{}", "trades", 2, 40, timestamp_at(1))])
    )
    assert bronze_df.schema == schemas.BRONZE_SCHEMA
    assert_rows(bronze_df, [(2, 40, timestamp_at(1), b"{}")])


def test_folder_topic_publish_is_idempotent_per_tag(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for tag in ("first", "first", "second"):
        topic.publish(create_events_df(spark, ['{"s": "é"}']), tag)
    assert_rows(topic.read(), [('{"s": "é"}'.encode(),)] * 2, "payload")


def test_folder_topic_rejects_max_records_below_records_per_file(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), records_per_file=100)
    with pytest.raises(ValueError, match="records_per_file"):
        topic.stream(str(tmp_path / "checkpoint"), "earliest", max_records=10)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert truncate_lineage(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert create_scratch_folder(spark, "test").path.startswith(shared_dir)


def test_replay_emits_batches_in_order_and_deletes_staged_files(spark):
    batch_sizes = []
    with Replay(spark.range(-2, 12), F.floor(F.col("id") / 10)) as replay:
        checkpoint = create_scratch_folder(spark, "test").path
        replay.run(
            start_foreach_batch(
                replay.stream(),
                lambda df, tag: batch_sizes.append(df.count()),
                checkpoint,
            )
        )
    assert batch_sizes == [2, 10, 2]
    assert not Folder(spark, replay.topic().path).exists()


def test_scratch_folder_has_no_local_fallback_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "test")


def test_session_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {explicit_key: "3", unset_key: "3"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
