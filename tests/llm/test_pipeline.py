"""Test the corpus pipeline stages on injected duplicates, secrets and edge-case rows."""

import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import records

CLEAN_TEXTS = {
    doc_id: make_synthetic_text(doc_id, 120, ("aa", "bb")[doc_id % 2])
    for doc_id in range(40)
}
SHARED_PASSAGE = make_synthetic_text(100, 60)
INJECTED_TEXTS = {
    50: CLEAN_TEXTS[0],
    52: CLEAN_TEXTS[2] + " kalo",
    54: f"{make_synthetic_text(54, 120)}<{SHARED_PASSAGE}>",
    56: f"[{SHARED_PASSAGE}]{make_synthetic_text(56, 120)}",
    # This is a fake credential used only for testing.
    58: f'{make_synthetic_text(58, 40)} password = "made-up-1234" {make_synthetic_text(59, 40)}',
    60: SHARED_PASSAGE,
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return their output rows, keyed by stage name."""
    texts = {**EDGE_CASE_TEXTS, **CLEAN_TEXTS, **INJECTED_TEXTS}
    output_dir = tmp_path_factory.mktemp("stages")
    docs_df = input_df = documents(
        spark, texts, {doc_id: ("aa", "bb")[doc_id % 2] for doc_id in CLEAN_TEXTS}
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        rows_by_stage[name] = records(docs_df)
    return rows_by_stage


def get_texts_by_id(rows):
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row["text"] for row in rows}


def test_each_stage_changes_only_targeted_documents(outputs):
    expected = {
        **CLEAN_TEXTS,
        **INJECTED_TEXTS,
        -2: EDGE_CASE_TEXTS[-2],
        2**62: EDGE_CASE_TEXTS[2**62],
    }
    assert get_texts_by_id(outputs["language_id"]) == expected
    del expected[50], expected[52]
    assert get_texts_by_id(outputs["near_dedup"]) == expected
    expected = {
        doc_id: text.replace(SHARED_PASSAGE, "")
        for doc_id, text in expected.items()
        if doc_id != 60
    }
    assert get_texts_by_id(outputs["suffix_array_dedup"]) == expected
    expected[58] = expected[58].replace("made-up-1234", "[SECRET]")
    assert get_texts_by_id(outputs["secret_scan"]) == expected
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["secret_scan"])
    assert sorted(
        doc_id for row in outputs["best_fit_packing"] for doc_id in row["doc_ids"]
    ) == sorted(expected)


@pytest.mark.parametrize("name", ["near_dedup", "suffix_array_dedup", "secret_scan"])
def test_downstream_stages_preserve_edge_case_rows(spark, name):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert (
        result_df.dtypes == docs_df.dtypes
        and get_texts_by_id(records(result_df)) == EDGE_CASE_TEXTS
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.isEmpty() and "doc_ids" in sequences_df.columns
