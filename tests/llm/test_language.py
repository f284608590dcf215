"""Tests for language identification: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from candlemill.llm.corpus import read_table
from candlemill.llm.language import Ftrl, fit_language_model, identify_languages
from candlemill.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, make_synthetic_text
from tests.support import collect_by_key, collect_tuples


def make_labelled_documents(spark, doc_ids, n_words, wrong_every=0):
    """Return documents and labels cycling through three languages.

    If ``wrong_every`` is set, documents whose id is a multiple of it are mislabelled.
    """
    languages = list(SYLLABLES)
    texts = {
        doc_id: make_synthetic_text(doc_id, n_words, languages[doc_id % 3])
        for doc_id in doc_ids
    }
    labels = {
        doc_id: languages[
            (doc_id + bool(wrong_every and doc_id % wrong_every == 0)) % 3
        ]
        for doc_id in doc_ids
    }
    return documents(spark, texts, labels), labels


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_documents(spark, range(2_400), 12)[0], examples_per_language=500
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    expected = collect_by_key(read_table(spark, corpus_dir), "doc_id")
    predictions = collect_by_key(document_languages(spark, corpus_dir), "doc_id")
    held_out = [
        doc_id for doc_id in expected if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]

    assert predictions.keys() == expected.keys()
    assert {doc_id for doc_id in predictions if predictions[doc_id]["held_out"]} == set(
        held_out
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == expected[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        >= 0.95
    )
    assert all(0.25 <= row["score"] <= 1 for row in predictions.values())


def test_sharded_training_on_sample_yields_sparse_accurate_model(spark, model):
    test_docs, labels = make_labelled_documents(spark, range(10_000, 10_300), 3)
    assert (
        dict(
            collect_tuples(identify_languages(test_docs, model), "doc_id", "lang_pred")
        )
        == labels
    )
    assert 0 < np.count_nonzero(model.weights) < 0.05 * model.weights.size


def test_regularisation_zeroes_and_shrinks_weights():
    z, n = np.array([0.5, -0.5, -3.0]), np.ones(3)
    assert Ftrl(alpha=1, beta=1, l1=1, l2=2).weights(z, n).tolist() == [0, 0, 0.5]


def test_scores_are_calibrated_to_noisy_labels(spark):
    noisy_model = fit_language_model(
        make_labelled_documents(spark, range(3_000), 12, wrong_every=4)[0]
    )
    test_docs, labels = make_labelled_documents(
        spark, range(10_000, 10_600), 12, wrong_every=4
    )
    predictions = collect_by_key(identify_languages(test_docs, noisy_model), "doc_id")
    accuracy = np.mean(
        [predictions[doc_id]["lang_pred"] == lang for doc_id, lang in labels.items()]
    )
    assert np.mean([row["score"] for row in predictions.values()]) == pytest.approx(
        accuracy, abs=0.08
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    texts = {**EDGE_CASE_TEXTS, 1: "1 " * 300_000 + make_synthetic_text(1, 40, "cc")}
    predictions = collect_by_key(
        identify_languages(documents(spark, texts), model), "doc_id"
    )

    assert predictions.keys() == texts.keys()
    assert {
        doc_id for doc_id in predictions if predictions[doc_id]["lang_pred"] == "und"
    } == {-5, -4, -3, -1}
    assert predictions[-5]["score"] == 0 and predictions[1]["lang_pred"] == "cc"


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_language_model(docs)
    assert set(
        collect_tuples(identify_languages(docs, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(documents(spark, {}), model).isEmpty()
