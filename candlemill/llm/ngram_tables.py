"""Lookup tables that map n-gram keys to fixed-width numeric values, range-partitioned into shards.

Each row stores one shard's sorted keys and their values as packed arrays. Keys hash the whole n-gram, so
frequent words do not cause skew. A block of documents sends each shard one request for its distinct keys.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.llm import arrays
from candlemill.llm.arrays import (
    Batches,
    to_binary_row,
    iter_single_rows,
    pack_by_shard,
    unpack_binary_column,
)
from candlemill.session import get_shuffle_partitions

ENTRIES_SCHEMA = "shard int, keys binary, values binary"

_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class NgramTable:
    """A sharded lookup table of ``ENTRIES_SCHEMA`` rows, with ``width`` doubles per key."""

    rows: DataFrame
    width: int
    n_shards: int

    def plus(self, entries: DataFrame) -> "NgramTable":
        """Return a new table with ``entries`` merged in, summing the values of duplicate keys."""
        width = self.width

        def merge_shard(rows: pa.Table) -> pa.Table:
            keys = unpack_binary_column(rows["keys"], np.uint64)
            indices, sums = sum_by_key(
                keys, unpack_binary_column(rows["values"], float).reshape(-1, width)
            )
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    **to_binary_row(keys=keys[indices], values=sums),
                }
            )

        by_shard = repartition_and_group(
            self.rows.union(entries), ["shard"], self.n_shards
        )
        return replace(self, rows=by_shard.applyInArrow(merge_shard, ENTRIES_SCHEMA))

    def answers(
        self, blocks: DataFrame, get_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Fetch the ``values`` of the requested keys per ``block`` and ``shard``, for :func:`lookup_values`.

        When there are more blocks than shards, the requests are salted (``lane``) and the table is replicated
        for each salt value, so that a small table never concentrates a large corpus in a few tasks.
        """
        width, n_shards = self.width, self.n_shards

        def build_requests(batches: Batches) -> Batches:
            for row in iter_single_rows(batches):
                keys = arrays.sorted_distinct(get_keys(row))
                requests = pack_by_shard(assign_shards(keys, n_shards), keys=keys)
                yield requests.append_column(
                    "block", pa.repeat(row["block"][0], len(requests))
                )

        def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            shard_keys = unpack_binary_column(shard["keys"], np.uint64)
            requested_keys = unpack_binary_column(requests["keys"], np.uint64)
            results = np.zeros((len(requested_keys), width))
            if len(shard_keys):
                indices = np.minimum(
                    np.searchsorted(shard_keys, requested_keys), len(shard_keys) - 1
                )
                values = unpack_binary_column(shard["values"], float).reshape(-1, width)
                np.multiply(
                    values.take(indices, 0),
                    (shard_keys[indices] == requested_keys)[:, None],
                    out=results,
                )
            offsets = (
                arrays.lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy())
                // requested_keys.itemsize
            )
            return requests.select(["shard", "block"]).append_column(
                "values", arrays.pack_binary_column(results, offsets)
            )

        n_salts = blocks.count() // (n_shards + 1) + 1
        requests = blocks.mapInArrow(
            build_requests, "shard int, keys binary, block long"
        )
        requests = requests.withColumn("lane", F.pmod(F.hash("block"), n_salts))
        replicas = self.rows.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        grouped_requests, grouped_replicas = (
            repartition_and_group(side, ["shard", "lane"], n_shards * n_salts)
            for side in (requests, replicas)
        )
        return grouped_requests.cogroup(grouped_replicas).applyInArrow(
            lookup_in_shard, "shard int, block long, values binary"
        )


def lookup_values(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return one row of values per key from a block's shard responses. Keys not in the table get zeros."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unpack_binary_column(responses.sort_by("shard")["values"], float)
        .reshape(len(distinct_keys), -1)
        .take(inverse, 0)
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so results for sorted keys stay sorted when read in shard order."""
    return (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence and the summed values for each distinct key, in ascending order."""
    order = np.argsort(keys)
    starts = arrays.run_starts(keys[order])
    return order[starts], np.add.reduceat(values.take(order, 0), starts)


def repartition_and_group(df: DataFrame, keys: list[str], n_groups: int) -> GroupedData:
    """Group by ``keys``, using enough partitions for ``n_groups`` groups of a few megabytes each."""
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_groups // _GROUPS_PER_TASK
    )
    return df.repartition(n_partitions, *keys).groupBy(keys)
