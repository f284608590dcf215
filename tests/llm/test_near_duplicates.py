"""Tests comparing near-duplicate groups with a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from candlemill.llm import crowds, near_duplicates
from candlemill.llm.chosen_paths import required_tree_count
from candlemill.llm.near_duplicates import group_near_duplicates
from candlemill.llm.queries import word_pair_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import assert_rows


def reference_near_duplicates(texts, shingle_words):
    def get_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {
            words[i : i + shingle_words]
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }

    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if (
            components[a] != components[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], components[doc_id] == doc_id)
        for doc_id in sets
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_recorded_corpus_matches_reference(spark, corpus_dir, corpus):
    assert_rows(
        word_pair_duplicates(spark, corpus_dir), reference_near_duplicates(corpus, 2)
    )


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = make_synthetic_text(1, 400).split()
    long_text = make_synthetic_text(2, 60_000)
    texts = {
        **EDGE_CASE_TEXTS,
        **{
            1: "Two Words",
            2: "two\n\twords ",
            3: "É",
            4: "é",
            5: "",
            6: long_text,
            7: apply_random_edits(long_text, 7, 300),
        },
        # Document 10 has 80 of document 11's 100 shingles; document 12 has 79 of document 13's.
        **{10: " ".join(words[:84]), 11: " ".join(words[:104])},
        **{12: " ".join(words[104:187]), 13: " ".join(words[104:208])},
        # A chain in which each document matches only the adjacent ones.
        **{
            30 - step: " ".join(words[210 + 8 * step : 314 + 8 * step])
            for step in range(10)
        },
    }
    expected = reference_near_duplicates(texts, 5)
    assert {(11, 100, 10, False), (13, 100, 13, True), (30, 100, 21, False)} <= set(
        expected
    )
    assert_rows(group_near_duplicates(documents(spark, texts)), expected)


def test_tiles_large_duplicate_groups_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 64)
    template = make_synthetic_text(3, 90)
    texts = {i: apply_random_edits(template, i, 1 + i % 3) for i in range(400)}
    texts |= {1_000 + i: make_synthetic_text(4, 50) for i in range(200)}
    texts |= {
        2_000 + i: f"{make_synthetic_text(5, 30)} {make_synthetic_text(i, 30)}"
        for i in range(300)
    }
    expected = reference_near_duplicates(texts, 5)
    assert 20 < sum(is_kept for doc_id, _, _, is_kept in expected if doc_id < 400) < 380
    assert_rows(group_near_duplicates(documents(spark, texts)), expected)


def test_shared_passage_and_outlier_pivot_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}w{i}" for i in range(n_words))

    def tiled_spy(members):
        tiles = original_tiled(members)
        tiled_row_counts.append(tiles.count())
        return tiles

    original_tiled = near_duplicates._tiled
    tiled_row_counts = []
    monkeypatch.setattr(near_duplicates, "_tiled", tiled_spy)
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 32)
    # The document with the lowest id differs too much from the template to match the other copies.
    texts = {
        i: apply_random_edits(make_text("template", 200), i, 2 if i else 13)
        for i in range(400)
    }
    texts |= {
        1_000 + i: f"{make_text('passage', 90)} {make_text(i, 16)}" for i in range(400)
    }
    # Each shares 104 shingles with one document from the previous group, out of 130 in their union.
    texts |= {
        2_000
        + i: f"{make_text('passage', 90)} {make_text(i, 15)} {make_text(f'x{i}', 25)}"
        for i in range(10)
    }
    expected = reference_near_duplicates(texts, 2)
    assert {(0, 199, 0, True), (399, 199, 1, False), (2_009, 129, 1_009, False)} <= set(
        expected
    )
    assert_rows(
        group_near_duplicates(documents(spark, texts), shingle_words=2), expected
    )
    assert sum(tiled_row_counts) < 5 * len(texts)


@pytest.mark.parametrize("n_common", [0, 40])
def test_prefixes_use_full_sets_and_global_shingle_frequencies(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 200)
    rng = random.Random(6)
    sets = {
        doc_id: [100 + doc_id, *rng.sample(range(-25, 25), n_common)]
        for doc_id in range(30)
    }
    sets |= {
        doc_id: list(range(100 * doc_id, 100 * doc_id + 90)) for doc_id in range(30, 60)
    }
    frequency = Counter(shingle for shingles in sets.values() for shingle in shingles)
    expected = [
        (shingle, doc_id, len(shingles), 9 * n_remaining // 4 - len(shingles))
        for doc_id, shingles in sets.items()
        for n_remaining, shingle in enumerate(
            sorted(shingles, key=lambda s: (-frequency[s], s)), 1
        )
        if frequency[shingle] > 1 and 5 * n_remaining >= 4 * len(shingles)
    ]
    rows = [
        (doc_id, len(shingles), np.array(shingles, np.int64).tobytes())
        for doc_id, shingles in sets.items()
    ]
    members = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, shingles binary"
    )
    assert len(expected) == 6 * n_common
    assert_rows(crowds._build_prefixes(members, Fraction(4, 5)), expected)


def test_empty_input_returns_no_groups(spark):
    groups = group_near_duplicates(documents(spark, {}))
    assert (
        groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups.isEmpty()
    )


def test_tree_count_increases_with_higher_recall_and_lower_threshold():
    assert (
        required_tree_count(0.8, 0.9)
        < required_tree_count(0.8, 0.9995)
        < required_tree_count(0.65, 0.9995)
    )
    with pytest.raises(ValueError, match="out of reach"):
        required_tree_count(0.1, 0.9995)
