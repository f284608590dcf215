"""Candidate generation for a set similarity join, using chosen-path trees.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", ICDE 2018. A node picks
two MinHash signature positions and assigns each of its sets to one child per position, keyed by the set's
MinHash value there. Similar sets are likely to share at least one path, while others separate quickly.

A small node becomes a leaf, and all of its pairs are screened by signature. A node also stops splitting
when it retains most of its parent's sets, because they are so similar that splitting would only duplicate them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import Batches, mix64, unpack_binary_column, rebatch_by_key
from candlemill.llm.shingles import (
    N_MINHASHES,
    SKETCH_COLLISION_PROBABILITY,
    count_sketch_matches,
    label_connected_components,
)
from candlemill.llm.workspace import Workspace, union_all
from candlemill.operators.skew import Lookup
from candlemill.session import get_shuffle_partitions

LEAF_SIZE = 48

_BRANCHING_FACTOR = 2
# Children that retain more than this fraction of their parent's sets have more pairs in total than the parent.
_STALLED_SHARE = _BRANCHING_FACTOR**-0.5
# A path advances at most ``_BRANCHING_FACTOR * _STRIDES`` positions per level, so it never reuses a position.
_STRIDES = 5
_MAX_DEPTH = N_MINHASHES // (_BRANCHING_FACTOR * _STRIDES)
# Fraction of the false-negative budget reserved for leaf screening.
_SCREENING_SHARE = 0.05

GROUPS_SCHEMA = "group long, doc_id long, n_shingles long, pivot long"


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of independent trees needed to find a pair at ``threshold`` with probability ``recall``."""
    match_rate = np.arange(N_MINHASHES + 1) / N_MINHASHES
    miss_prob = np.zeros_like(match_rate)
    for _ in range(_MAX_DEPTH):
        miss_prob = (1 - match_rate + match_rate * miss_prob) ** _BRANCHING_FACTOR
    for n_trees in range(1, N_MINHASHES + 1):
        if _agreement_distribution(threshold) @ miss_prob**n_trees <= (1 - recall) * (
            1 - _SCREENING_SHARE
        ):
            return n_trees
    raise ValueError(
        f"A recall of {recall} is out of reach at a similarity of {threshold}"
    )


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, workspace: Workspace
) -> DataFrame:
    """Build candidate groups so that two sets at ``threshold`` share a group with probability ``recall``.

    ``sets`` has columns ``doc_id``, ``n_shingles``, ``signature`` and ``sketch`` (a compact signature). The
    result has one row per member of each ``group``, with the group's lowest ``doc_id`` as its ``pivot``.
    """
    n_trees = required_tree_count(threshold, recall)
    roots = sets.withColumn("node", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    first_position = F.col("node") * (N_MINHASHES // n_trees)
    frontier = roots.withColumns({"position": first_position, "size": F.lit(math.inf)})
    leaves, oversized_groups = [], []
    for depth in range(1, _MAX_DEPTH + 1):
        children = workspace.store(_split_nodes(frontier))
        node_sizes = children.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("pivot")
        )
        large_nodes = Lookup(node_sizes.filter(F.col("size") > LEAF_SIZE), ["node"])
        leaves.append(
            large_nodes.join_to(children, "left_anti").select("node", "doc_id")
        )
        large_node_rows = workspace.store(large_nodes.join_to(children))
        is_stalled = (F.col("size") > _STALLED_SHARE * F.col("parent_size")) | F.lit(
            depth == _MAX_DEPTH
        )
        oversized_groups.append(
            large_node_rows.filter(is_stalled).selectExpr(
                "node AS group", "doc_id", "n_shingles", "pivot"
            )
        )
        if large_node_rows.filter(~is_stalled).count() == 0:
            break
        frontier = large_node_rows.filter(~is_stalled).join(
            sets.select("doc_id", "signature"), "doc_id"
        )
    leaf_sketches = union_all(leaves).join(
        sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    return union_all(
        [screen_leaves(leaf_sketches, threshold, recall).distinct(), *oversized_groups]
    )


def _agreement_distribution(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching positions in two signatures."""
    n_matches = np.arange(N_MINHASHES + 1)
    coefficients = np.array(
        [math.comb(N_MINHASHES, count) for count in n_matches], float
    )
    return (
        coefficients
        * similarity**n_matches
        * (1 - similarity) ** (N_MINHASHES - n_matches)
    )


def _split_nodes(members: DataFrame) -> DataFrame:
    stride = (
        1
        + F.col("branch")
        + _BRANCHING_FACTOR * F.pmod(F.xxhash64("node", "branch"), _STRIDES)
    )
    position = ((F.col("position") + stride) % N_MINHASHES).cast("int")
    minhash = F.substring("signature", 4 * position + 1, 4)
    return members.withColumn(
        "branch", F.explode(F.lit(list(range(_BRANCHING_FACTOR))))
    ).select(
        F.xxhash64("node", "branch", minhash).alias("node"),
        position.alias("position"),
        F.col("size").alias("parent_size"),
        "doc_id",
        "n_shingles",
    )


def screen_leaves(leaves: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Compare sketches pairwise within each leaf and group candidate pairs into connected components."""
    match_cdf = np.cumsum(
        _agreement_distribution(
            threshold + (1 - threshold) * SKETCH_COLLISION_PROBABILITY
        )
    )
    min_matches = int(np.searchsorted(match_cdf, (1 - recall) * _SCREENING_SHARE))

    def screen_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "node"):
            nodes, doc_ids, sizes = (
                batch[name].to_numpy() for name in ("node", "doc_id", "n_shingles")
            )
            sketches = unpack_binary_column(batch["sketch"], np.uint8).reshape(
                len(batch), -1
            )
            pairs = []
            for offset in range(1, LEAF_SIZE):
                pair_sizes = sizes[:-offset], sizes[offset:]
                passes_size_filter = np.minimum(
                    *pair_sizes
                ) + 1 > threshold * np.maximum(*pair_sizes)
                left = np.flatnonzero(
                    (nodes[:-offset] == nodes[offset:]) & passes_size_filter
                )
                left = left[
                    count_sketch_matches(sketches[left], sketches[left + offset])
                    >= min_matches
                ]
                pairs.append(np.stack([left, left + offset]))
            components = label_connected_components(len(batch), *np.hstack(pairs))
            # Derive the group ID from its members, so leaves that find the same group emit identical rows.
            group_ids = np.zeros(len(batch), np.uint64)
            np.add.at(group_ids, components, mix64(~doc_ids.view(np.uint64)))
            members = {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "pivot": doc_ids[components],
            }
            groups = pa.record_batch(
                {"group": group_ids[components].view(np.int64), **members}
            )
            yield groups.filter(np.bincount(components)[components] > 1)

    by_node = leaves.repartition(get_shuffle_partitions(leaves.sparkSession), "node")
    return by_node.sortWithinPartitions("node", "doc_id").mapInArrow(
        screen_partition, GROUPS_SCHEMA
    )
