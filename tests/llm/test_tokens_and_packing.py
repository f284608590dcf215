"""Test token IDs against the tokenizers library, packing invariants and bounds, and token file I/O."""

import io
import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.packing import pack_documents, assign_sequences
from candlemill.llm.packing_plan import (
    find_best_configuration,
    plan_sequences,
    solve_configurations,
)
from candlemill.llm.queries import packed_pieces, stored_token_ids
from candlemill.llm.shard_format import ShardReader, ShardWriter
from candlemill.llm.token_files import read_token_files, write_token_files
from candlemill.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_synthetic_text
from tests.support import assert_rows, records, table


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))

    def encode(text, eos_id):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )

    return encode


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())

    @settings(deadline=None, max_examples=300)
    @given(
        st.text(" \n\t\x0b\x1c\xa0́aAbΣİ'st1.<|")
        | st.text()
        | st.just(EDGE_CASE_TEXTS[2**62])
    )
    @example("İ< İt. ª! µ, ÿ's ÀÐ'")
    def assert_ids_match(text):
        ids = np.frombuffer(encoder.encode(pa.array([text]), 7)[0].as_py(), "<u4")
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ]

    assert_ids_match()


@given(
    st.lists(st.tuples(st.integers(2, 12), st.integers(0, 9)), min_size=1, max_size=4)
)
def test_knapsack_solution_is_optimal(items):
    sizes, prices = np.array(items).T
    candidates = [np.array(counts) for counts in product(range(7), repeat=len(items))]
    selected = list(find_best_configuration(sizes, prices.astype(float), 12))
    assert sizes[selected].sum() <= 12
    assert prices[selected].sum() == max(
        counts @ prices for counts in candidates if counts @ sizes <= 12
    )


def test_linear_program_outperforms_best_fit_decreasing():
    """On this input, best-fit decreasing uses 11/9 times the optimal number of sequences."""
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    histogram = np.bincount(sizes, demand, 101).astype(np.int64)
    assert sum(solve_configurations(sizes, demand, 100).values()) == pytest.approx(
        9e9, rel=0.01
    )
    assert sum(
        n_sequences for _, n_sequences in plan_sequences(histogram)
    ) == pytest.approx(9e9, rel=0.01)


@settings(deadline=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 300), st.integers(1, 10**6), max_size=150))
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    histogram = np.zeros(301, np.int64)
    planned_counts = Counter()
    histogram[list(counts)] = list(counts.values())
    for lengths, n_sequences in plan_sequences(histogram):
        assert sum(lengths) <= 300 and n_sequences > 0
        for length in lengths:
            planned_counts[length] += n_sequences
    assert planned_counts == counts


def test_recorded_corpus_packs_contiguously_near_lower_bound(
    spark, corpus_dir, corpus, ids_of
):
    actual, expected, sequences = (
        packed_pieces(spark, corpus_dir).toArrow(),
        [],
        defaultdict(list),
    )
    for doc_id, text in corpus.items():
        ids = ids_of(text, 1)
        chunks = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, i, i * 4096, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert_rows(actual, expected, "doc_id", "piece", "start", "length", "ids_crc32")

    for row in records(actual):
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert len(sequences) <= math.ceil(sum(row[3] for row in expected) / 4096) + 1


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_documents(
    spark, ids_of
):
    texts = {
        **EDGE_CASE_TEXTS,
        1: make_synthetic_text(1, 3_000),
        2: "a " * 63,
        **{10 + i: "the same" for i in range(90)},
    }
    actual, expected = Counter(), Counter()
    for row in records(pack_documents(documents(spark, texts), capacity=32)):
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] <= 32
        actual.update(
            zip(row["doc_ids"], map(bytes, np.split(ids, np.cumsum(row["lengths"]))))
        )
    for doc_id, text in texts.items():
        ids = ids_of(text, 1)
        expected.update(
            (doc_id, bytes(chunk)) for chunk in np.split(ids, range(32, len(ids), 32))
        )
    assert actual == expected


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="no length between 1 and 8"):
        assign_sequences(
            table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=12), max_size=6),
    st.integers(1, 9),
)
def test_shard_supports_random_access_reads(chunks, block_size):
    file = io.BytesIO()
    arrays = [np.array(chunk, "<u4") for chunk in chunks]
    writer = ShardWriter(file, block_size)
    for ids in arrays:
        writer.write(ids.tobytes())
    writer.finish()
    reader = ShardReader(file)
    offsets = accumulate(map(len, chunks), initial=0)
    for offset, ids in reversed(list(zip(offsets, arrays))):
        assert reader.read(offset, len(ids)) == ids.tobytes()
    with pytest.raises(IndexError):
        reader.read(reader.n_ids, 1)
    with pytest.raises(ValueError, match="Not a complete file"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def reference_token_offsets(texts, encode, transform):
    ids_by_doc = {doc_id: encode(texts[doc_id], 2) for doc_id in sorted(texts)}
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), transform(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def test_recorded_corpus_round_trips_through_token_files(
    spark, corpus_dir, corpus, ids_of
):
    assert_rows(
        stored_token_ids(spark, corpus_dir),
        reference_token_offsets(corpus, ids_of, zlib.crc32),
    )


def test_token_files_round_trip_edge_cases_and_ignore_orphaned_shard(
    spark, tmp_path, ids_of
):
    texts = {
        **EDGE_CASE_TEXTS,
        **{i: make_synthetic_text(i, 40) for i in range(40)},
        50: make_synthetic_text(50, 50_000),
    }
    write_token_files(
        documents(spark, texts), str(tmp_path), n_shards=4, block_ids=1_000
    )
    shards = list((tmp_path / "shards").iterdir())
    (tmp_path / "shards" / "from-0-lost.tokens").write_bytes(b"half a file")

    expected = reference_token_offsets(texts, ids_of, bytes)
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    assert len(shards) == 4
    assert sum(shard.stat().st_size for shard in shards) < 2 * sum(
        row[2] for row in expected
    )


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(documents(spark, {}), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
