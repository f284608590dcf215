"""Tests comparing nearest-neighbour search with a brute-force reference."""

import math

import numpy as np
import pytest

from candlemill.llm import neighbours
from candlemill.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from candlemill.llm.neighbours import (
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from candlemill.llm.queries import EXACT_NEIGHBOURS_SQL, embedding_neighbours
from tests.llm.texts import query_duckdb
from tests.support import assert_rows, collect_by_key, table, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, bucket int"


def reference_nearest_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in range(len(vectors)) if vec_id != query_id)
        ranked = sorted(
            (-math.fsum(vectors[query_id] * vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_transform_matches_hadamard_matrix():
    base = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(base, np.kron(base, base)) / math.sqrt(8)
    )


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    lsh = CrossPolytopeLSH(5, 6, 2)
    vectors = np.random.default_rng(1).normal(size=(50, 5))
    probes = lsh.buckets(vectors, 1, 1_000)
    assert (probes[:, :1] == lsh.buckets(vectors * 7, 1)).all()
    assert (np.sort(probes) == np.arange(64)).all()


def test_recall_on_recorded_embeddings(spark, corpus_dir):
    approx = collect_by_key(
        embedding_neighbours(spark, corpus_dir), "query_id", "vec_id"
    )
    exact = collect_by_key(
        query_duckdb(EXACT_NEIGHBOURS_SQL, corpus_dir), "query_id", "vec_id"
    )
    matched_pairs = approx.keys() & exact.keys()
    assert len(approx) == len(exact) and len(matched_pairs) >= 0.9 * len(exact)
    assert all(
        approx[pair]["score"] == pytest.approx(exact[pair]["score"], abs=1e-14)
        for pair in matched_pairs
    )


def test_handles_varying_norms_and_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 20)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.5, (3_000, 1))
    matrix[::3] = matrix[0] * 5
    vectors = table(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    exact = find_exact_neighbours(vectors, queries)
    approx = find_nearest_neighbours(vectors, queries, tuning_queries=60)

    expected = reference_nearest_neighbours(matrix, range(0, 3_000, 20), 20)
    assert_rows(exact, expected)
    assert 0.9 <= measure_recall(approx, exact) < 1
    assert_rows(
        approx.filter("query_id = 60"), [row for row in expected if row[0] == 60]
    )


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [-1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]], 4
    )
    vectors = table(spark, VECTORS_SCHEMA, rows)
    actual = find_nearest_neighbours(vectors, vectors.filter("vec_id % 4 = 0"))
    assert collect_tuples(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()
