"""Tests comparing sketches with the exact shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from candlemill.llm import fingerprints
from candlemill.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import get_physical_plan, records, table, collect_tuples


def shingles(text):
    words = tuple((text or "").lower().encode().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words}


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark):
    texts = {
        **EDGE_CASE_TEXTS,
        1: "a b " * 500,
        2: make_synthetic_text(2, 100_000),
        3: make_synthetic_text(3, 200),
        4: make_synthetic_text(3, 200).upper(),
    }
    docs = documents(spark, texts)
    full, scaled = (
        dict(collect_tuples(fingerprint_documents(docs, scale=scale)))
        for scale in (1, 8)
    )

    assert full.keys() == texts.keys()
    assert all(
        len(full[doc_id]) == len(shingles(text)) for doc_id, text in texts.items()
    )
    assert scaled == {
        doc_id: [value for value in hashes if value < 2**60]
        for doc_id, hashes in full.items()
    }
    assert scaled[3] == scaled[4] == sorted(scaled[3])
    assert len(scaled[2]) == pytest.approx(len(full[2]) / 8, rel=0.05)


def test_estimates_are_accurate_for_very_different_document_lengths(spark):
    short_a = make_synthetic_text(1, 1_500)
    short_b = make_synthetic_text(2, 1_500)
    long_text = make_synthetic_text(3, 60_000)
    pairs = [
        (short_a, f"{long_text} {short_a}"),
        (f"{short_a} {short_b}", f"{short_a} {long_text}"),
        (short_a, short_b),
    ]
    left = sketch(F.col("a"))
    right = sketch(F.col("b"))
    estimates = table(spark, "a string, b string", pairs).withColumns(
        {
            "within": estimate_containment(left, right),
            "alike": estimate_jaccard(left, right),
        }
    )
    for row in records(estimates):
        a, b = shingles(row["a"]), shingles(row["b"])
        assert row["within"] == pytest.approx(len(a & b) / len(a), abs=0.07)
        assert row["alike"] == pytest.approx(len(a & b) / len(a | b), abs=0.01)


def test_sketch_merge_hex_round_trip_and_empty_estimates(spark):
    words = make_synthetic_text(1, 400).split()
    head, tail, full = (
        sketch(F.lit(" ".join(part))) for part in (words[:204], words[200:], words)
    )
    empty = sketch(F.lit(None))
    checks = spark.range(1).select(
        fingerprints.merge_sketches(head, tail) == full,
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(full)) == full,
        estimate_jaccard(empty, empty),
        estimate_jaccard(empty, full),
        estimate_containment(empty, full),
    )
    assert tuple(checks.first()) == (True, True, 1, 0, None)


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(documents(spark, {})).isEmpty()
