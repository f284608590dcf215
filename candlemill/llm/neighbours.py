"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Each vector is assigned to one bucket per hash table. A query probes several buckets per table, and the
candidates in those buckets are scored exactly. The bucket count scales with the dataset size, and the probe
count is tuned against brute-force results on a query sample to maintain recall across data distributions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import ceil_div
from candlemill.llm.arrays import (
    BATCH_BYTES,
    Batches,
    split_batches_by_bytes,
    pack_binary_column,
    run_starts,
    iter_run_bounds,
    unpack_binary_column,
)
from candlemill.llm.corpus import deduplicate_by_key
from candlemill.llm.cross_polytope import CrossPolytopeLSH
from candlemill.llm.workspace import Workspace, stored
from candlemill.operators.skew import Lookup, repartition_and_group
from candlemill.session import get_shuffle_partitions

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Target average number of vectors per bucket. Buckets larger than BLOCK_ROWS are split into blocks.
BUCKET_ROWS = 200
BLOCK_ROWS = 1_000

_MAX_SCORES = 250_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_tables: int = 12,
    tuning_queries: int = 200,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding self-matches.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. The score is the double-precision inner product, with ties broken by the
    smaller id. Vectors that are null, all zero, or contain a null or non-finite value are dropped; shorter
    vectors are zero-padded. The ``recall`` target is met on a sample of at most ``tuning_queries`` queries.
    Queries with fewer than ``k`` candidates in their buckets fall back to brute-force search.
    """
    with Workspace() as workspace:
        vectors_df, queries_df, dimension = _prepare_vectors(
            vectors, queries, workspace
        )
        n_rows = vectors_df.count()
        lsh = CrossPolytopeLSH(
            dimension, max(1, round(math.log2(max(n_rows, 1) / BUCKET_ROWS))), n_tables
        )
        sample_df = workspace.store(
            queries_df.orderBy(F.xxhash64("vec_id")).limit(tuning_queries)
        )
        n_probes = _tune_probe_count(lsh, vectors_df, sample_df, k, recall)

        index_df = workspace.store(_with_lsh_buckets(vectors_df, lsh, 1))
        neighbours_df = workspace.store(
            _search_buckets(
                _explode_buckets(index_df),
                _explode_buckets(_with_lsh_buckets(queries_df, lsh, n_probes)),
                k,
            )
        )
        complete_ids_df = neighbours_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries_df = workspace.store(
            queries_df.join(complete_ids_df, "vec_id", "left_anti")
        )
        if fallback_queries_df.count():
            neighbours_df = neighbours_df.join(
                complete_ids_df.toDF("query_id"), "query_id"
            ).union(_brute_force_search(vectors_df, fallback_queries_df, k))
        return stored(neighbours_df)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return exact neighbours by brute force, as ground truth for :func:`find_nearest_neighbours`."""
    with Workspace() as workspace:
        vectors_df, queries_df, _ = _prepare_vectors(vectors, queries, workspace)
        return stored(_brute_force_search(vectors_df, queries_df, k))


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``found``, or 1.0 if ``exact`` is empty."""
    n_exact = exact.count()
    return (
        exact.join(found, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _prepare_vectors(
    vectors: DataFrame, queries: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, int]:
    """Return the deduplicated, valid rows of both inputs and their common dimension.

    Embeddings are zero-padded to that dimension and packed as doubles into a binary ``vector`` column.
    """

    def clean_embeddings(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
        is_non_zero = F.exists("embedding", lambda value: value != 0)
        return deduplicate_by_key(typed_df, "vec_id", "embedding").filter(
            is_finite & is_non_zero
        )

    vectors, queries = clean_embeddings(vectors), clean_embeddings(queries)
    dimension = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1

    def pad_embeddings(batches: Batches) -> Batches:
        for batch in batches:
            matrix = np.zeros((len(batch), dimension))
            lengths = batch["embedding"].value_lengths().to_numpy()
            matrix[np.arange(dimension) < lengths[:, None]] = (
                batch["embedding"].flatten().to_numpy()
            )
            yield batch.select(["vec_id"]).append_column(
                "vector", pack_binary_column(matrix, np.arange(len(batch) + 1))
            )

    padded_dfs = [
        df.mapInArrow(pad_embeddings, "vec_id long, vector binary")
        for df in (vectors, queries)
    ]
    return *map(workspace.store, padded_dfs), dimension


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_binary_column(column, np.float64).reshape(len(column), -1)


def _tune_probe_count(
    lsh: CrossPolytopeLSH,
    rows: DataFrame,
    sample_queries: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of probes per hash table that achieves ``recall`` on the sampled queries."""
    ground_truth_df = _brute_force_search(rows, sample_queries, k).join(
        sample_queries.toDF("query_id", "query"), "query_id"
    )
    # Safe to broadcast and collect: the sample is bounded and has at most k rows per query.
    pairs = (
        rows.join(F.broadcast(ground_truth_df), "vec_id")
        .select("query", "vector")
        .toArrow()
    )
    if not len(pairs):
        return 1
    query_vectors, query_idx = np.unique(
        _to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    buckets_by_table = [
        lsh.buckets(_to_matrix(pairs["vector"]), table_idx)
        for table_idx in range(lsh.n_tables)
    ]
    probe_limit, required_probes = 16, math.inf
    while required_probes > probe_limit:
        probe_limit *= 4
        min_probes = np.full(len(pairs), math.inf)
        for table_idx, neighbour_buckets in enumerate(buckets_by_table):
            pair_idx, probe_idx = np.nonzero(
                lsh.buckets(query_vectors, table_idx, probe_limit)[query_idx]
                == neighbour_buckets
            )
            min_probes[pair_idx] = np.minimum(min_probes[pair_idx], probe_idx + 1)
        required_probes = np.sort(min_probes)[math.ceil(recall * len(pairs)) - 1]
    return int(required_probes)


def _with_lsh_buckets(
    rows: DataFrame, lsh: CrossPolytopeLSH, n_probes: int
) -> DataFrame:
    """Add a ``buckets`` column listing the bucket ids to probe. Ids are unique across hash tables."""

    def assign_buckets(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(
            batches, "vector", BATCH_BYTES // (n_probes + 8)
        ):
            vectors, table_indices = _to_matrix(batch["vector"]), range(lsh.n_tables)
            buckets = np.hstack(
                [
                    lsh.buckets(vectors, t, n_probes) * lsh.n_tables + t
                    for t in table_indices
                ]
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * buckets.shape[1]
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.reshape(-1))
            )

    return rows.mapInArrow(
        assign_buckets, "vec_id long, vector binary, buckets array<long>"
    )


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "vector", F.explode("buckets").alias("bucket"))


def _brute_force_search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    single_bucket = F.lit(0).cast("long")
    return _search_buckets(
        rows.withColumn("bucket", single_bucket),
        queries.withColumn("bucket", single_bucket),
        k,
    )


def _search_buckets(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Score queries against the rows in the same ``bucket`` and return the top ``k`` per query.

    Each task buffers one block of rows at a time and streams the queries against it.
    """
    block_counts = Lookup(
        rows.groupBy("bucket").agg(ceil_div(F.count("*"), BLOCK_ROWS).alias("n")),
        ["bucket"],
    )
    salted_vectors_df = block_counts.join_to(rows).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("n"))
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    replicated_queries_df = block_counts.join_to(queries).withColumn("part", all_salts)
    combined_df = salted_vectors_df.withColumn("is_probe", F.lit(False)).unionByName(
        replicated_queries_df.withColumn("is_probe", F.lit(True))
    )

    def score_blocks(batches: Batches) -> Batches:
        current_block, vector_batches = None, []
        for batch in batches:
            for start, stop in iter_run_bounds(batch["block"].to_numpy()):
                if batch["block"][start] != current_block:
                    current_block = batch["block"][start]
                    vector_batches = []
                n_vectors = stop - start - batch["is_probe"][start:stop].true_count
                if n_vectors:
                    vector_batches.append(batch[start : start + n_vectors])
                if vector_batches and start + n_vectors < stop:
                    query_batch = batch[start + n_vectors : stop]
                    yield from _top_k_in_block(
                        pa.Table.from_batches(vector_batches), query_batch, k
                    )

    def merge_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            ids, unique_idx = np.unique(
                np.append(ids, unpack_binary_column(batch["ids"], np.int64)),
                return_index=True,
            )
            scores = np.append(
                scores, unpack_binary_column(batch["scores"], np.float64)
            )[unique_idx]
            top_k_idx = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k_idx], scores[top_k_idx]
        ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
        top_k_columns = {"rank": ranks, "vec_id": ids, "score": scores}
        yield pa.record_batch(
            {"query_id": pa.repeat(key[0], len(ids)), **top_k_columns}
        )

    candidates_df = (
        combined_df.select(
            F.xxhash64("bucket", "part").alias("block"), "is_probe", "vec_id", "vector"
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "block")
        .sortWithinPartitions("block", "is_probe")
        .mapInArrow(score_blocks, "query_id long, ids binary, scores binary")
    )
    return repartition_and_group(candidates_df, "query_id").applyInArrow(
        merge_top_k, NEIGHBOURS_SCHEMA
    )


def _top_k_in_block(rows: pa.Table, queries: pa.RecordBatch, k: int) -> Batches:
    """Yield the ``k`` highest-scoring rows for each query, excluding self-matches."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    chunk_size = max(_MAX_SCORES // len(ids), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = _to_matrix(chunk["vector"])
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -math.inf)
        # Rounding in a matrix product depends on position, so rescore every possible top-k candidate
        # with a fixed summation order.
        tolerance = 1e-12 * np.abs(query_vectors).sum(1) * np.abs(vectors).max()
        threshold = (
            np.partition(approx_scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            is_not_self & ~(approx_scores < threshold[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(query_vectors.T.copy(), vectors.T.copy()):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        query_starts = run_starts(query_idx[top_k_idx])
        offsets = np.append(query_starts, len(top_k_idx))
        packed_columns = {
            "ids": pack_binary_column(ids[row_idx[top_k_idx]], offsets),
            "scores": pack_binary_column(scores[top_k_idx], offsets),
        }
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k_idx][query_starts]],
                **packed_columns,
            }
        )
