"""Near-duplicate detection: a chosen-path MinHash join with candidates verified on full shingle sets.

Identical sets are deduplicated before the join. The members of a candidate group are first compared with
one pivot, which resolves a group of near-identical documents of any size in linear time. Only members left
outside the group's largest component are then compared with all its members, in tiles of bounded size. If
they do not fit in one tile, :mod:`candlemill.llm.crowds` first splits the group and picks a better pivot for
its core. Each tile emits only enough edges to connect its matches, so a group's pairs are never materialised.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import ceil_div
from candlemill.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    pack_binary_column,
    unpack_binary_column,
)
from candlemill.llm.chosen_paths import find_candidate_groups
from candlemill.llm.corpus import get_document_texts, deduplicate_by_key
from candlemill.llm.crowds import split_oversized_groups
from candlemill.llm.shingles import (
    label_connected_components,
    count_overlaps,
    iter_shingle_sets,
    signature,
    signatures_to_sketches,
)
from candlemill.llm.workspace import Workspace, stored, union_all
from candlemill.operators.components import find_connected_components
from candlemill.operators.skew import join_lookup, repartition_and_group

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TARGET_RECALL = 0.9995

# Approximate limits on the number of shingles and sets on each side of a tile.
TILE_SHINGLES = 1_000_000
TILE_SETS = 256

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Each
    connected component is identified by its lowest ``doc_id``, which is the document kept. A match exactly
    at the threshold is found with probability ``recall``, and more similar pairs with higher probability.
    Texts with no words never match.
    """
    texts = get_document_texts(docs)
    with Workspace() as workspace:
        with Workspace() as search_workspace:
            members, distinct_sets = _deduplicate_sets(
                _compute_signatures(texts, shingle_words), search_workspace
            )
            members = workspace.store(members)
            groups = workspace.store(
                find_candidate_groups(
                    distinct_sets, threshold, recall, search_workspace
                )
            )
        candidates = join_lookup(
            texts, groups.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        shingle_sets = workspace.store(_compute_shingle_sets(candidates, shingle_words))
        edges = _find_similarity_edges(
            groups,
            shingle_sets,
            Fraction(threshold).limit_denominator(10**6),
            recall,
            workspace,
        )

        joined = join_lookup(
            members, find_connected_components(edges), ["node"], "left"
        )
        components = joined.select(
            "doc_id", "n_shingles", F.coalesce("lower", "node").alias("component_id")
        )
        return stored(
            components.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` keeps, with all their columns."""
    duplicates = (
        group_near_duplicates(docs, **settings).filter("NOT kept").select("doc_id")
    )
    return join_lookup(
        deduplicate_by_key(docs), duplicates, ["doc_id"], "left_anti"
    ).select(docs.columns)


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def minhash_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            signatures = np.array([signature(shingles) for shingles in shingle_sets])
            offsets = np.arange(len(shingle_sets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": pack_binary_column(signatures, offsets),
                    "sketch": pack_binary_column(
                        signatures_to_sketches(signatures), offsets
                    ),
                }
            )

    return texts.mapInArrow(minhash_batches, _SIGNATURES_SCHEMA)


def _deduplicate_sets(
    signatures: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the documents, each with its set's representative ``node``, and the distinct non-empty sets."""
    set_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    ]
    with Workspace() as signature_workspace:
        signatures = signature_workspace.store(signatures)
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        distinct_sets = workspace.store(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *set_aggs)
        )
        joined = signatures.join(
            distinct_sets.selectExpr("digest", "doc_id AS node"), "digest", "left"
        )
        members = joined.select(
            "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")
        )
        return workspace.store(members), distinct_sets


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            packed_sets = [
                shingles.tobytes()
                for shingles in iter_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed_sets})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles binary")


def _find_similarity_edges(
    groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    recall: float,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges (``node``, ``lower``) that connect the matching documents within each group."""
    edges = _find_pivot_edges(groups, shingle_sets, threshold, workspace)
    unresolved = _find_unresolved_members(groups, edges, workspace)
    is_oversized = F.col("n_probes") > TILE_SETS
    if not unresolved.filter(is_oversized).isEmpty():
        # Every tree rediscovers the same oversized group, so merge groups that share a majority label.
        oversized_groups = (
            unresolved.filter(is_oversized)
            .selectExpr("majority AS group", "doc_id", "n_shingles")
            .distinct()
        )
        small_groups, cores = split_oversized_groups(
            oversized_groups, shingle_sets, threshold, recall, workspace
        )
        edges = find_connected_components(
            edges.union(_find_pivot_edges(cores, shingle_sets, threshold, workspace))
        )
        unresolved = _find_unresolved_members(
            union_all([unresolved.filter(~is_oversized), small_groups, cores]),
            edges,
            workspace,
        )
    return edges.union(
        workspace.store(_verify_candidates(unresolved, shingle_sets, threshold))
    )


def _find_pivot_edges(
    groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return the edges found by comparing each member with the ``pivot`` of one of its groups."""
    doc_id, pivot = F.col("doc_id"), F.col("pivot")
    non_pivots = (
        groups.filter(doc_id != pivot)
        .groupBy("doc_id", "n_shingles")
        .agg(F.min(pivot).alias("pivot"))
    )
    pivots = groups.filter(doc_id == pivot).select(non_pivots.columns).distinct()
    member_columns = {"group": pivot, "label": doc_id, "is_probe": doc_id == pivot}
    pivot_groups = non_pivots.union(pivots).withColumns(member_columns)
    return workspace.store(
        _verify_candidates(workspace.store(pivot_groups), shingle_sets, threshold)
    )


def _find_unresolved_members(
    groups: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of groups that ``edges`` do not connect into a single component.

    Members without their group's most common label (``majority``) are flagged as probes.
    """
    joined = groups.join(edges.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    label = F.coalesce("lower", "doc_id").alias("label")
    labelled = workspace.store(joined.select("group", "doc_id", "n_shingles", label))
    majority = F.max(F.struct("count", "label")).label.alias("majority")
    unresolved_groups = (
        labelled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(majority, (F.sum("count") - F.max("count")).alias("n_probes"))
        .filter("n_probes > 0")
    )
    return join_lookup(labelled, unresolved_groups, ["group"]).withColumn(
        "is_probe", F.expr("label != majority")
    )


def _verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each group's probes with all its members and return edges connecting the labels of matches.

    A member's ``label`` is the id of a document already known to be in the same component.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        sizes = tile["n_shingles"].to_numpy()
        intersection = count_overlaps(
            unpack_binary_column(tile["shingles"], np.uint64), sizes, left, right
        )
        union = sizes[left, None] + sizes[right] - intersection
        left_matches, right_matches = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
        roots = labels[
            label_connected_components(
                len(labels),
                label_idx[left[left_matches]],
                label_idx[right[right_matches]],
            )
        ]
        return pa.table(
            {"node": labels[roots < labels], "lower": roots[roots < labels]}
        )

    tiled = _tiled(members).join(shingle_sets, "doc_id").drop("doc_id")
    return repartition_and_group(tiled, "group", "tile").applyInArrow(
        compare_tile, "node long, lower long"
    )


def _tiled(members: DataFrame) -> DataFrame:
    """Hash a group's probes to grid rows and all its members to columns, and replicate each to its tiles."""
    weight = F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_SETS))
    grid_shapes = members.groupBy("group").agg(
        ceil_div(F.sum(F.when(F.col("is_probe"), weight)), TILE_SHINGLES).alias(
            "n_rows"
        ),
        ceil_div(F.sum(weight), TILE_SHINGLES).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row = F.pmod(F.hash("doc_id"), n_rows)
    column = F.pmod(F.xxhash64("doc_id"), n_columns)
    row_start = row * n_columns
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = F.when(F.col("is_probe"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return (
        join_lookup(members, grid_shapes, ["group"])
        .withColumn("tile", F.explode(tiles))
        .select(
            *("group", "tile", "doc_id", "n_shingles", "label"),
            (
                F.col("is_probe")
                & (F.col("tile") - row_start).between(0, n_columns - 1)
            ).alias("is_left"),
            (F.col("tile") % n_columns == column).alias("is_right"),
        )
    )
