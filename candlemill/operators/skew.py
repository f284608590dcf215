"""Utilities for balancing tasks when keys are skewed or small inputs are expensive to process."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.functions.numbers import ceil_div
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import truncate_lineage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Groups with more rows than this are too large to sort in a single task.
MAX_GROUP_ROWS = 1_000_000

# Skew is detected per hash bucket, so the number of counts is independent of key cardinality. Every key
# in a skewed bucket is salted, so more buckets mean less unnecessary replication of lookup rows.
_BUCKETS_PER_TASK = 16


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins with large, skewed data."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = truncate_lineage(rows)
        self._keys = list(keys)
        self.n_bytes = (
            self.rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner joins and all left join types.

        A small enough lookup is broadcast to avoid shuffling ``rows``. Otherwise both sides are
        shuffled, and each skewed key is salted across tasks in proportion to its row count.
        """
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), self._keys, how)
        n_tasks = get_shuffle_partitions(rows.sparkSession)
        # Cast the join keys, since equal values only hash the same if their types match.
        typed_keys = [
            F.col(key).try_cast(self.rows.schema[key].dataType) for key in self._keys
        ]
        bucket = F.pmod(F.xxhash64(*typed_keys), _BUCKETS_PER_TASK * n_tasks)
        skewed_buckets = F.broadcast(
            _find_skewed_buckets(rows.select(bucket.alias("_bucket")), n_tasks)
        )

        def with_salt_count(df: DataFrame) -> DataFrame:
            bucketed = df.withColumn("_bucket", bucket).join(
                skewed_buckets, "_bucket", "left"
            )
            return bucketed.fillna(1, ["_salts"]).drop("_bucket")

        # Salting by input partition ID distributes even exact duplicate rows.
        salted = with_salt_count(rows).withColumn(
            "_salt", F.spark_partition_id() % F.col("_salts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated = with_salt_count(self.rows).withColumn("_salt", all_salts)
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )


def _find_skewed_buckets(buckets: DataFrame, n_tasks: int) -> DataFrame:
    """Return the salt count (``_salts``) for each bucket with more rows than the per-task average.

    The result always has fewer than ``n_tasks`` rows.
    """
    counts = truncate_lineage(buckets.groupBy("_bucket").count())
    rows_per_task = (counts.agg(F.sum("count")).first()[0] or 0) // n_tasks + 1
    skewed_buckets = counts.filter(F.col("count") > rows_per_task)
    return skewed_buckets.select(
        "_bucket", ceil_div(F.col("count"), rows_per_task).alias("_salts")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup`."""
    return Lookup(lookup, keys).join_to(rows, how)


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> Lookup | None:
    """Return the groups too large for one task and their split count (``n_parts``), or None if all fit."""
    sizes = rows.groupBy(*keys).agg(
        ceil_div(F.count("*"), MAX_GROUP_ROWS).alias("n_parts")
    )
    skewed_groups = Lookup(sizes.filter(F.col("n_parts") > 1), keys)
    return skewed_groups if skewed_groups.n_bytes else None


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group rows by key for compute-intensive Python UDFs.

    Adaptive query execution coalesces partitions by byte size, which would leave this work to a few
    tasks. An explicit partition count prevents that.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle.

    JSON compresses so well that one small file can take minutes to parse. Inputs that already have
    enough partitions, including all large ones, are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if 0 < rows.rdd.getNumPartitions() <= cores / 2
        else rows
    )
