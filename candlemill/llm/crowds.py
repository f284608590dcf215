"""Prefix filtering to split oversized groups of sets that share boilerplate, such as a licence or a template.

Follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. With
shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter of their suffixes
starting at the first shared shingle. Similar sets must therefore share one of their rarest shingles.
Boilerplate sorts last, so it only produces candidates among sets that contain little else.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    pack_binary_column,
    pack_by_shard,
    unpack_binary_column,
)
from candlemill.llm.chosen_paths import LEAF_SIZE, screen_leaves
from candlemill.llm.shingles import signature, signatures_to_sketches
from candlemill.llm.workspace import Workspace, union_all
from candlemill.operators.skew import join_lookup, repartition_and_group

# Approximate number of shingles that a task counts or sorts at once.
BLOCK_SHINGLES = 500_000

_COUNTS_SCHEMA = "block long, shingles binary, counts binary"


def split_oversized_groups(
    groups: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    recall: float,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized groups into small groups and residual cores that together cover their similar pairs.

    ``groups`` has columns ``group``, ``doc_id`` and ``n_shingles``, and both results add a ``pivot``. Sets that
    share a rare shingle are screened like a tree leaf. A group's core holds the sets that could match on
    frequent shingles alone, and its pivot is the set with the highest fraction of such shingles.
    """
    with Workspace() as scratch:
        members = scratch.store(
            join_lookup(sets, groups.drop("group").distinct(), ["doc_id"])
        )
        prefixes = scratch.store(_build_prefixes(members, threshold))
        shingle_stats = (
            prefixes.groupBy("shingle", "n_shingles")
            .agg(F.count("*").alias("n"), F.max("reach").alias("reach"))
            .groupBy("shingle")
            .agg(
                F.sum("n").alias("n_sets"),
                F.collect_list(F.struct("n_shingles", "reach")).alias("sizes"),
            )
            .filter("n_sets > 1")
        )
        has_candidate = F.exists(
            "sizes",
            lambda other: (other.n_shingles <= F.col("reach"))
            & (F.col("n_shingles") <= other.reach),
        )
        candidates = scratch.store(
            join_lookup(prefixes, shingle_stats, ["shingle"])
            .filter(has_candidate)
            .drop("sizes")
        )

        is_rare = F.col("n_sets") <= LEAF_SIZE
        leaves = candidates.filter(is_rare).selectExpr(
            "shingle AS node", "doc_id", "n_shingles"
        )
        small_groups = screen_leaves(
            leaves.join(_compute_sketches(members), "doc_id"), float(threshold), recall
        ).distinct()

        centrality = F.max(F.col("reach") / F.col("n_shingles")).alias("centrality")
        core_members = candidates.filter(~is_rare).groupBy("doc_id").agg(centrality)
        cores = scratch.store(groups.join(core_members, "doc_id"))
        pivots = cores.groupBy("group").agg(
            F.max(F.struct("centrality", "doc_id")).doc_id.alias("pivot")
        )
        cores = join_lookup(cores, pivots, ["group"]).select(small_groups.columns)
        return workspace.store(small_groups), workspace.store(cores)


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``reach`` is the maximum size of the other set in that case. Whole sets are partitioned into blocks of
    bounded size, and the shingle frequencies are shuffled to those blocks.
    """

    def extract_prefixes(block: pa.Table) -> pa.Table:
        members = block.filter(block["doc_id"].is_valid())
        shared_counts = block.filter(block["doc_id"].is_null())
        shingles = unpack_binary_column(members["shingles"], np.int64)
        sizes = members["n_shingles"].to_numpy()
        indices = pc.index_in(
            shingles,
            pa.array(unpack_binary_column(shared_counts["shingles"], np.int64)),
        )
        frequencies = (
            pa.array(unpack_binary_column(shared_counts["counts"], np.int64))
            .take(indices)
            .fill_null(1)
            .to_numpy()
        )
        row_ids = np.repeat(np.arange(len(members)), sizes)
        frequent_first = np.lexsort((shingles, -frequencies, row_ids))
        n_remaining = np.arange(len(row_ids)) - lengths_to_offsets(sizes)[row_ids] + 1
        n_shingles = sizes[row_ids]
        is_in_prefix = (
            n_remaining * threshold.denominator >= n_shingles * threshold.numerator
        )
        return pa.table(
            {
                "shingle": shingles[frequent_first],
                "doc_id": members["doc_id"].take(row_ids),
                "n_shingles": n_shingles,
                "reach": n_remaining
                * (threshold.numerator + threshold.denominator)
                // threshold.numerator
                - n_shingles,
            }
        ).filter(is_in_prefix & (frequencies[frequent_first] > 1))

    n_blocks = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1
    blocks = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
    blocks_with_counts = repartition_and_group(
        union_all([blocks, _count_shared_shingles(blocks, n_blocks)]), "block"
    )
    return blocks_with_counts.applyInArrow(
        extract_prefixes, "shingle long, doc_id long, n_shingles long, reach long"
    )


def _count_shared_shingles(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return each block's ``shingles`` that occur in multiple sets, with their global ``counts``.

    Counts are pre-aggregated, so a block sends a shingle to its shard once, however many of its sets contain it.
    """

    def count_block(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            unpack_binary_column(block["shingles"], np.int64), return_counts=True
        )
        rows = pack_by_shard(shingles % n_shards, shingles=shingles, counts=counts)
        return pa.table(rows).add_column(
            1, "block", pa.repeat(block["block"][0], len(rows))
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        shingles = unpack_binary_column(shard["shingles"], np.int64)
        counts = unpack_binary_column(shard["counts"], np.int64)
        _, codes = np.unique(shingles, return_inverse=True)
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
        sizes = pc.binary_length(shard["shingles"]).to_numpy() // shingles.itemsize
        offsets = lengths_to_offsets(totals > 1)[lengths_to_offsets(sizes)]
        return pa.table(
            {
                "block": shard["block"],
                "shingles": pack_binary_column(shingles[totals > 1], offsets),
                "counts": pack_binary_column(totals[totals > 1], offsets),
            }
        )

    partial_counts = repartition_and_group(blocks, "block").applyInArrow(
        count_block, f"shard int, {_COUNTS_SCHEMA}"
    )
    return repartition_and_group(partial_counts, "shard").applyInArrow(
        merge_counts, _COUNTS_SCHEMA
    )


def _compute_sketches(sets: DataFrame) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "shingles"):
            signatures = [
                signature(np.frombuffer(packed, np.uint64))
                for packed in batch["shingles"].to_pylist()
            ]
            sketches = pack_binary_column(
                signatures_to_sketches(np.array(signatures)), np.arange(len(batch) + 1)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "sketch": sketches})

    return sets.mapInArrow(sketch_partition, "doc_id long, sketch binary")
