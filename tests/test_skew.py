"""Tests for skewed joins and repartitioning of small inputs."""

import pytest
from pyspark.sql import functions as F

from candlemill.operators import skew
from candlemill.session import session_defaults
from tests.support import assert_rows, get_physical_plan, table, collect_tuples

# Prevent Spark from auto-broadcasting the small test tables or coalescing their partitions.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows are identical."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id") % 1001)
    return spark.range(8000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    """Return a lookup table whose join key has a narrower type than the key in `rows`."""
    return table(
        spark, "key int, name string", [(key, f"name {key}") for key in range(900)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [0, skew.MAX_BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_salted_and_broadcast_joins_match_plain_join(
    monkeypatch, rows, names, how, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    assert_rows(
        skew.join_lookup(rows, names, ["key"], how),
        collect_tuples(rows.join(names, "key", how)),
    )


def test_small_lookup_join_avoids_shuffle(spark, rows, names):
    with session_defaults(spark, NO_BROADCAST_CONF):
        assert "hashpartitioning" not in get_physical_plan(
            skew.join_lookup(rows, names, ["key"])
        )


def test_large_lookup_join_distributes_duplicates_across_partitions(
    monkeypatch, spark, rows, names
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    with session_defaults(spark, NO_BROADCAST_CONF):
        joined_df = skew.join_lookup(rows, names, ["key"], "left")
        hot_key_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("key") == 0).alias("n")
        )

        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert max(collect_tuples(hot_key_counts_df, "n")) <= (2000,)


def test_only_inputs_with_too_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert skew.repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        skew.repartition_small_scan(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        >= parallelism / 2
    )
