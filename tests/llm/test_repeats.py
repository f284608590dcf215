"""Test repeated substring removal against a brute-force reference that counts every byte window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.anchors import ByteWindows
from candlemill.llm.queries import repeats_removed
from candlemill.llm.repeats import remove_repeats
from candlemill.session import session_defaults
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import assert_rows, records


def reference_remove_repeats(texts, window_size):
    """Return each document's byte length, removed spans and remaining bytes, keyed by ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + window_size]
        for text in encoded.values()
        for i in range(len(text) - window_size + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        results[doc_id] = (
            len(text),
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
            remaining,
        )
    return results


def collect_removal_results(spark, texts, window_size):
    rows = records(remove_repeats(documents(spark, texts), window_size))
    return {row["doc_id"]: (row["n_bytes"], row["spans"], row["kept"]) for row in rows}


@given(
    st.binary(min_size=30, max_size=30), st.binary(max_size=40), st.binary(max_size=40)
)
def test_window_anchor_is_independent_of_surrounding_bytes(window, prefix, suffix):
    starts, _, n_windows = ByteWindows(30).anchors(prefix + window + suffix)
    assert (
        starts.repeat(n_windows)[len(prefix)] - len(prefix)
        == ByteWindows(30).anchors(window)[0][0]
    )


def test_recorded_corpus_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (n_bytes, spans, remaining) in reference_remove_repeats(
            corpus, 200
        ).items()
    ]
    assert_rows(repeats_removed(spark, corpus_dir), expected)


def test_handles_edge_cases_overlaps_and_threshold_boundary(spark):
    a, b, c, d = (make_synthetic_text(seed, 100) for seed in range(4))
    texts = {
        **EDGE_CASE_TEXTS,
        **{1: f"<{a[:199]}>", 2: f"[{a[:199]}]", 3: f"<{b[:200]}>", 4: b[:200]},
        **{5: "x" * 200, 6: "y" * 201, 7: "abcde" * 100_000, 8: f"{c}|{c}"},
        **{
            9: d[:150],
            10: d[150:300],
            11: d[:300],
            12: "é" * 101 + "è",
            13: f"{make_synthetic_text(9, 30_000)}{c[:250]}",
        },
    }
    actual = collect_removal_results(spark, texts, 200)
    assert actual == reference_remove_repeats(texts, 200)
    assert {doc_id for doc_id in actual if actual[doc_id][1]} == {3, 4, 6, 7, 8, 12, 13}


def test_removes_dense_repeats_and_shared_passage_across_arrow_batches(spark):
    rng = random.Random(1)
    passage = make_synthetic_text(1, 6)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(10, 400)))
        for doc_id in range(150)
    }
    texts |= {
        1_000
        + i: make_synthetic_text(i, 3)
        + passage
        + make_synthetic_text(-i - 0.5, 3)
        for i in range(300)
    }
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert collect_removal_results(spark, texts, 20) == reference_remove_repeats(
            texts, 20
        )


def test_handles_empty_input_and_rejects_threshold_below_minimum(spark):
    assert collect_removal_results(spark, {}, 200) == {}
    with pytest.raises(ValueError, match="A repeat must have"):
        remove_repeats(documents(spark, {}), 5)
