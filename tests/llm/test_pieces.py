"""Test SentencePiece encoding against the sentencepiece library, and the encode/decode round trip."""

import hashlib
import pickle
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from candlemill.llm.lattice import encode_words
from candlemill.llm.piece_model import PieceModel
from candlemill.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from candlemill.llm.queries import sentence_pieces
from candlemill.llm.tokens import tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import collect_by_key, get_physical_plan, table, collect_tuples

# Appending these bytes to a serialized model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def proto():
    return Path(tokenizer_path(DEFAULT_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(proto):
    return SentencePieceProcessor(model_proto=proto)


def test_recorded_corpus_matches_sentencepiece(spark, corpus_dir, corpus, library):
    actual = collect_by_key(sentence_pieces(spark, corpus_dir), "doc_id")
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        assert actual[doc_id]["ids"] == library.encode(text)
        assert actual[doc_id]["n_pieces"] == len(actual[doc_id]["ids"])
        assert (
            actual[doc_id]["decoded_sha256"]
            == hashlib.sha256(text.encode()).hexdigest()
        )


def test_edge_cases_round_trip_with_few_broadcast_words(spark, library):
    rng = random.Random(1)
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    samples = [
        *("".join(rng.choices(vocabulary, k=12)) for _ in range(1_500)),
        *("".join(rng.choices("etanois -=*.\r", k=40)) for _ in range(500)),
        *(f"a{char * n}b" for char in " -=*.a#_/" for n in range(1, 70)),
        "-" * 50_000,
        make_synthetic_text(1, 30_000),
    ]
    texts = {**EDGE_CASE_TEXTS, **dict(enumerate(samples))}
    actual = collect_by_key(
        decode_pieces(encode_pieces(documents(spark, texts), common_words=100)),
        "doc_id",
    )

    assert actual.keys() == texts.keys()
    assert [
        text
        for doc_id, text in texts.items()
        if actual[doc_id]["ids"] != library.encode(text or "")
    ] == []
    assert all(
        actual[doc_id]["text"] == (text or "").replace("▁", " ")
        for doc_id, text in texts.items()
    )


def test_single_occurrence_words_are_not_broadcast(spark, monkeypatch, library):
    def broadcast_spy(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    broadcast = spark.sparkContext.broadcast
    sizes = []
    rng = random.Random(2)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    words = ["".join(rng.choices("etanois", k=14)) for _ in range(4_000)]
    texts = {doc_id: " and the ".join(words[doc_id::20]) for doc_id in range(20)}
    actual = dict(
        collect_tuples(encode_pieces(documents(spark, texts)), "doc_id", "ids")
    )

    assert actual == {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert 0 < sum(sizes) < len(words)


def test_unigram_model_finds_best_scoring_path_without_python_udfs(spark, proto):
    model = PieceModel(proto + UNIGRAM_MODEL_TYPE_BYTES)
    words = {
        f" {word}"
        for lang in ("aa", "cc")
        for word in make_synthetic_text(1, 300, lang).split()
        if word[0].isascii()
    }
    encoded_df = encode_words(
        table(spark, "word string", [(word,) for word in words]), model
    )

    assert model.is_unigram and not any(
        name in get_physical_plan(encoded_df) for name in ("Python", "InArrow")
    )
    for word, ids in collect_tuples(encoded_df):
        assert model.processor.decode(ids) == word[1:]
        best_ids = model.processor.encode(word[1:])
        assert sum(model.processor.get_score(ids)) == sum(
            model.processor.get_score(best_ids)
        )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, library):
    hello_ids = library.encode("hello")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, None, 2]),
        (4, [library.piece_to_id("<0xE2>")]),
    ]
    decoded_df = decode_pieces(table(spark, "doc_id long, ids array<int>", rows))
    assert dict(collect_tuples(decoded_df, "doc_id", "text")) == {
        1: "",
        2: "",
        3: "hello",
        4: "�",
    }


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(documents(spark, {}))).isEmpty()
