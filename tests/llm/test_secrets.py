"""Test secret spans against a Python regex reference, and model accuracy on held-out data.

All credentials in this file are fake and used only for testing.
"""

import hashlib
import random
import re
import string

import pytest

from candlemill.llm.corpus import read_table
from candlemill.llm.queries import secret_spans
from candlemill.llm.secret_samples import build_labelled_samples
from candlemill.llm.secrets import find_secrets, fit_secret_model, redact_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import (
    collect_by_key,
    get_physical_plan,
    get_recorded_data_dir,
    records,
    table,
    collect_tuples,
)

# Secret kind -> (pattern, capture group containing the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zk2Xv9Lp0Wm4Rb8Tn1Yc6H"


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secret_spans(spark, texts, model):
    rows = records(find_secrets(documents(spark, texts), model))
    return {
        row["doc_id"]: [tuple(span.values()) for span in row["spans"]] for row in rows
    }


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        build_labelled_samples(
            documents(spark, {i: make_synthetic_text(i, 50) for i in range(20)})
        )
    )


def test_recorded_corpus_matches_reference_without_python_udfs_or_shuffle(spark):
    corpus_dir = get_recorded_data_dir("sf0.01")
    corpus = dict(collect_tuples(read_table(spark, corpus_dir), "doc_id", "text"))
    result_df = secret_spans(spark, corpus_dir)
    actual = collect_by_key(result_df, "doc_id")
    assert actual.keys() == corpus.keys() and any(
        row["n_assign"] for row in actual.values()
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Exchange")
    )
    for doc_id, text in corpus.items():
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert actual[doc_id]["spans"] == serialized_spans
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            actual[doc_id][f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in RULES
        )


def test_patterns_match_reference_on_edge_case_random_and_long_texts(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        *"=: \"'😀\n",
        "abc",
        "AKIA",
        HEX,
        ACCESS,
    ]
    texts = {
        **EDGE_CASE_TEXTS,
        **{doc_id: "".join(rng.choices(parts, k=25)) for doc_id in range(500)},
    }
    texts |= {
        600: "token: token : abcdefgh",
        601: f"é {HEX} " * 5_000,
        602: "a" * 200_000,
    }
    actual = collect_secret_spans(spark, texts, model)
    assert {
        doc_id: [span for span in spans if span[0] in RULES]
        for doc_id, spans in actual.items()
    } == {doc_id: reference_secret_spans(text) for doc_id, text in texts.items()}


def test_assignment_span_starts_at_keyword(spark, model):
    texts = {
        1: f'😀 Token = "{HEX}"',
        2: f"my_api_key:{RANDOM}",
        3: "secret=short passwd=longer",
    }
    assert collect_secret_spans(spark, texts, model) == {
        1: [("assign", 2, 43), ("hex", 11, 43)],
        2: [("assign", 3, 35)],
        3: [("assign", 13, 26)],
    }


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(24, 40)))
        for i in range(300)
    ]
    identifiers = """
        calculateMonthlyInterest internationalization MAXIMUM_RECONNECT_ATTEMPTS shopping_cart_summary
        AbstractSingletonProxyFactoryBean src/main/resources/images navigation-drawer-toggle-2024
        Donaudampfschifffahrt convertUtf8ToLatin1String 4111111111111111
    """.split()
    actual = collect_secret_spans(
        spark, dict(enumerate(f"see {sample}." for sample in keys + identifiers)), model
    )
    n_detected = sum(
        actual[doc_id] == [("random", 4, 4 + len(key))]
        for doc_id, key in enumerate(keys)
    )
    assert n_detected >= 0.95 * len(keys)
    assert [
        identifier
        for doc_id, identifier in enumerate(identifiers, len(keys))
        if actual[doc_id]
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = {
        **EDGE_CASE_TEXTS,
        1: f'😀 token = "x{HEX}_{HEX}y"﻿ {RANDOM}',
        2: f"{ACCESS}﻿ end",
    }
    docs_df = documents(spark, texts)
    redacted_df = redact_secrets(docs_df, model)
    actual = collect_by_key(redacted_df, "doc_id")
    expected = {
        **EDGE_CASE_TEXTS,
        1: '😀 token = "[SECRET]"﻿ [SECRET]',
        2: "[SECRET]﻿ end",
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert redacted_df.columns == docs_df.columns and actual[1]["n_chars"] == len(
        expected[1]
    )


def test_model_trained_on_single_class_adds_no_spans(spark):
    rows = [(RANDOM, True), (None, False), ("word", None)]
    samples_df = table(spark, "sample string, is_random boolean", rows)
    model = fit_secret_model(samples_df)
    assert collect_secret_spans(spark, {1: f"{RANDOM} {HEX}"}, model) == {
        1: [("hex", 25, 57)]
    }
    assert collect_secret_spans(spark, {}, model) == {}
