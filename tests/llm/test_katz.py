"""Tests comparing Katz backoff scores with a reference model that normalises over its full vocabulary."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from candlemill.llm.katz import (
    KatzModel,
    fit_katz,
    good_turing_discounts,
    score_documents,
)
from candlemill.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from candlemill.session import session_defaults
from tests.llm.texts import EDGE_CASE_TEXTS, documents, query_duckdb
from tests.support import assert_rows, records, collect_tuples


def tokens_of(text):
    return ("start", *(text or "").encode().lower().split(), "end")


def build_reference_scorer(texts, order):
    ngram_counts = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        for i in range(1, len(tokens)):
            for start in range(max(i - order + 1, 0), i + 1):
                ngram_counts[tokens[start:i]][tokens[i]] += 1
    discounts = [
        good_turing_discounts(
            Counter(
                c
                for ctx in ngram_counts
                if len(ctx) == n
                for c in ngram_counts[ctx].values()
            )
        )
        for n in range(order)
    ]
    vocab = [
        *ngram_counts[()],
        *(("unseen", i) for i in range(len(ngram_counts[()]) + 1)),
    ]

    @cache
    def get_distribution(context):
        backoff = (
            get_distribution(context[1:]) if context else dict.fromkeys(vocab, 1.0)
        )
        counts = ngram_counts.get(context, Counter())
        discounted = {
            word: c * (discounts[len(context)][c] if c <= 5 else 1)
            for word, c in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        weight = (1 - sum(discounted.values()) / total) / sum(
            backoff[word] for word in vocab if word not in discounted
        )
        return {
            word: (
                discounted[word] / total
                if word in discounted
                else weight * backoff[word]
            )
            for word in vocab
        }

    def score(text):
        tokens = tokens_of(text)
        distributions = [
            get_distribution(tokens[max(i - order + 1, 0) : i])
            for i in range(1, len(tokens))
        ]
        return sum(
            math.log10(probs.get(token, probs["unseen", 0]))
            for probs, token in zip(distributions, tokens[1:])
        )

    return score


def make_zipf_texts(seed, count):
    rng = random.Random(seed)
    return {
        seed
        + i: " ".join(
            f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40))
        )
        for i in range(count)
    }


def test_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        (1 - discounts[c]) * c * count_of_counts[c] for c in range(1, 6)
    ) == pytest.approx(1000)
    assert good_turing_discounts({}) == good_turing_discounts({1: 5}) == [1.0] * 6


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    training = {**EDGE_CASE_TEXTS, **make_zipf_texts(0, 300)}
    texts = {
        **EDGE_CASE_TEXTS,
        **make_zipf_texts(1_000, 40),
        5: training[5],
        6: "w1 w2 new " * 20_000,
    }
    fit_katz(documents(spark, training), order, n_waves=1).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))

    reference_scorer = build_reference_scorer(training.values(), order)
    assert all(min(discounts) < 1 for discounts in model.summary.discounts)
    # Use tiny Arrow batches to produce more blocks than shards.
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        scores = score_documents(documents(spark, texts), model, n_waves=1)
    assert_rows(
        scores,
        [(doc_id, reference_scorer(text)) for doc_id, text in texts.items()],
        "doc_id",
        "score",
    )


def test_recorded_corpus_matches_duckdb(spark, corpus_dir):
    actual = language_model_scores(spark, corpus_dir).toArrow()
    expected = query_duckdb(UNIGRAM_SCORES_SQL, corpus_dir)
    assert_rows(actual, collect_tuples(expected), *expected.schema.names)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in records(actual)
    )
    assert all(-math.inf < row["score"] < 0 for row in records(actual))


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_katz(documents(spark, {}), n_waves=1)
    assert collect_tuples(
        score_documents(documents(spark, {1: "a b"}), model, n_waves=1)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, {}), model, n_waves=1).isEmpty()
