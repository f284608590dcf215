"""SentencePiece encoding and decoding of a corpus, with token ids matching the ``sentencepiece`` library.

Each distinct word in the corpus is segmented once, by :mod:`candlemill.llm.lattice`. The most frequent words
are broadcast to avoid skewed join keys; the remaining words are joined back to their documents.
"""

from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    Batches,
    TokenisedTexts,
    split_batches_by_bytes,
    split_batches_by_size,
    mix64,
    lengths_to_offsets,
)
from candlemill.llm.corpus import get_document_texts
from candlemill.llm.lattice import LATTICE_SETTINGS, encode_words
from candlemill.llm.piece_model import PieceModel
from candlemill.llm.tokens import tokenizer_path
from candlemill.llm.workspace import Workspace, stored

DEFAULT_MODEL = "piece_bpe_32k.model"

# Lattice segmentation is quadratic in word length. A document with a word longer than this, such as
# a line of dashes, falls back to the ``sentencepiece`` library, which produces the same ids.
MAX_WORD_CHARS = 96

# Maximum number of broadcast words and maximum bytes per word. Only repeated words are broadcast.
COMMON_WORDS = 1_000_000
COMMON_WORD_BYTES = 32

# Batch sizes within a task: bytes of text to encode, and token ids to decode.
_ENCODE_BATCH_BYTES = 2 * 1024 * 1024
_DECODE_BATCH_IDS = 200_000


class _CommonWordLookup(NamedTuple):
    """Words and their token ids, sorted by hash so that lookups need no scan or copy."""

    hashes: np.ndarray
    words: pa.Array
    ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build the lookup from a table with ``word`` and ``ids`` columns."""
        words = table["word"].combine_chunks()
        ids = table["ids"].combine_chunks()
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        return cls(hashes[order], words.take(order), ids.take(order))

    def rows_of(self, words: pa.Array) -> pa.Array:
        """Return each word's row index, or null if not found. On a hash collision, only the first entry is found."""
        hashes = _hash_words(words)
        row_idx = np.empty(len(words), np.int64)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        row_idx[order] = np.searchsorted(self.hashes, hashes[order])
        row_idx = pa.array(row_idx, mask=row_idx == len(self.hashes))
        return pc.if_else(pc.equal(self.words.take(row_idx), words), row_idx, None)


def encode_pieces(
    docs: DataFrame,
    model_file: str = DEFAULT_MODEL,
    common_words: int = COMMON_WORDS,
    decoded: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, without BOS or EOS. Empty text yields no ids.

    ``decoded`` adds the same ``text`` column as :func:`decode_pieces`, without a second Python worker per task.
    """
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    proto = Path(tokenizer_path(model_file)).read_bytes()
    with Workspace() as workspace:
        word_counts = workspace.store(_count_words(texts, proto))
        encoded = workspace.store(
            encode_words(word_counts, PieceModel(proto)), LATTICE_SETTINGS
        )
        common_encoded = workspace.store(
            encoded.join(_select_common_words(word_counts, common_words), "word")
        )
        lookup_broadcast = spark.sparkContext.broadcast(
            _CommonWordLookup.of(common_encoded.toArrow())
        )

        def extract_rare_words(batches: Batches) -> Batches:
            model = _load_model(proto)
            for batch in split_batches_by_bytes(batches, n_bytes=_ENCODE_BATCH_BYTES):
                words = model.split(batch["text"])
                _, first_positions, _ = _locate_rare_words(
                    words, lookup_broadcast.value.rows_of(words.distinct)
                )
                row_idx = np.searchsorted(words.offsets, first_positions, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_idx),
                        "place": (first_positions - words.offsets[row_idx]).astype(
                            np.int32
                        ),
                        "word": words.distinct.take(words.codes[first_positions]),
                    }
                )

        rare_words = texts.mapInArrow(
            extract_rare_words, "doc_id long, place int, word string"
        ).join(encoded, "word")
        ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids"))).ids
        rare_ids_by_doc = stored(
            rare_words.groupBy("doc_id").agg(ordered_ids.alias("rare"))
        )

    def encode_partition(batches: Batches) -> Batches:
        model = _load_model(proto)
        decompressor = zstandard.ZstdDecompressor()

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            decompressed = pa.array(
                map(decompressor.decompress, batch["text"].to_pylist()), pa.string()
            )
            ids = _assemble_token_ids(
                decompressed, lookup_broadcast.value, batch["rare"].flatten(), model
            )
            return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

        with_ids = map(
            encode_batch,
            split_batches_by_size(
                batches, lambda batch: batch["n_bytes"], _ENCODE_BATCH_BYTES
            ),
        )
        return _decode_batches(model, with_ids) if decoded else with_ids

    schema = "doc_id long, ids array<int>" + (", text string" if decoded else "")
    return (
        _compress_texts(texts)
        .join(rare_ids_by_doc, "doc_id", "left")
        .mapInArrow(encode_partition, schema)
    )


def decode_pieces(encoded: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. Null arrays and null ids decode to empty strings.

    Invalid UTF-8 is replaced with U+FFFD. An id outside the model's vocabulary raises an error.
    """
    proto = Path(tokenizer_path(model_file)).read_bytes()
    encoded = encoded.drop("text")
    schema = encoded.withColumn("text", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(
        lambda batches: _decode_batches(_load_model(proto), batches), schema
    )


@lru_cache(maxsize=1)
def _load_model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _decode_batches(model: PieceModel, batches: Batches) -> Batches:
    surface_forms = model.surfaces()
    for batch in split_batches_by_size(
        batches, lambda b: b["ids"].value_lengths(), _DECODE_BATCH_IDS
    ):
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            offsets, surface_forms.take(batch["ids"].flatten()).fill_null(b"")
        )
        raw_texts = pc.binary_join(token_bytes, b"").to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(model.prefix) for raw in raw_texts
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _count_words(texts: DataFrame, proto: bytes) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        model = _load_model(proto)
        for batch in split_batches_by_bytes(batches):
            words = model.split(batch["text"])
            counts = pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )
            yield counts.filter(
                pc.less_equal(pc.utf8_length(words.distinct), MAX_WORD_CHARS)
            )

    return (
        texts.mapInArrow(count_per_batch, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from its length and its first ``COMMON_WORD_BYTES`` bytes."""
    n_lanes = -(-COMMON_WORD_BYTES // 8)
    padded = pc.binary_slice(
        pc.ascii_rpad(words, 8 * n_lanes).cast(pa.binary()), 0, 8 * n_lanes
    )
    lanes = np.frombuffer(padded.buffers()[2], np.uint64, n_lanes * len(words)).reshape(
        -1, n_lanes
    )
    hashes = pc.binary_length(words).to_numpy().astype(np.uint64)
    for lane in lanes.T:
        hashes = mix64(hashes) + lane
    return hashes


def _locate_rare_words(
    words: TokenisedTexts, common_idx: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Locate the words whose ids come from the join rather than the broadcast lookup.

    Returns the positions of all occurrences, the positions of each word's first occurrence per text, and
    an index mapping every occurrence to its entry among those first occurrences.
    """
    is_rare = pc.and_(
        common_idx.is_null(),
        pc.less_equal(pc.utf8_length(words.distinct), MAX_WORD_CHARS),
    )
    positions = np.flatnonzero(is_rare.to_numpy(zero_copy_only=False)[words.codes])
    keys = (
        np.searchsorted(words.offsets, positions, "right") * len(words.distinct)
        + words.codes[positions]
    )
    _, first_idx, inverse_idx = np.unique(keys, return_index=True, return_inverse=True)
    sorted_first_idx = np.sort(first_idx)
    return (
        positions,
        positions[sorted_first_idx],
        np.searchsorted(sorted_first_idx, first_idx)[inverse_idx],
    )


def _select_common_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Select the most frequent short words, using the lowest count threshold that yields at most ``limit``.

    Words that occur once are needed by only one worker, so they are not worth broadcasting.
    A corpus of n words has fewer than sqrt(2n) distinct counts, so the histogram is small enough to collect.
    """
    candidates = word_counts.filter(
        (F.col("n") > 1) & (F.octet_length("word") <= COMMON_WORD_BYTES)
    )
    histogram = candidates.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > limit
    return candidates.filter(
        F.col("n") > int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))
    ).select("word")


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with Zstandard, giving just over half the shuffle size of Spark's built-in compression."""

    def compress(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in split_batches_by_bytes(batches):
            frames = [
                compressor.compress(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            n_bytes = pc.binary_length(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "text": frames}
            )

    return texts.mapInArrow(compress, "doc_id long, n_bytes int, text binary")


def _assemble_token_ids(
    texts: pa.Array, lookup: _CommonWordLookup, rare_ids: pa.Array, model: PieceModel
) -> pa.Array:
    """Return each text's token ids. ``rare_ids`` holds each text's rare-word ids in order of first occurrence."""
    words = model.split(texts)
    common_idx = lookup.rows_of(words.distinct)
    positions, _, rare_idx = _locate_rare_words(words, common_idx)
    common_ids = lookup.ids.take(common_idx)
    row_idx = words.codes.copy()
    row_idx[positions] = len(common_ids) + rare_idx
    ids_per_word = pa.concat_arrays([common_ids, rare_ids.cast(common_ids.type)]).take(
        row_idx
    )
    offsets = lengths_to_offsets(ids_per_word.value_lengths().fill_null(0).to_numpy())[
        words.offsets
    ]
    ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids_per_word.flatten())
    has_long_word = (
        np.diff(
            lengths_to_offsets(ids_per_word.is_null().to_numpy(zero_copy_only=False))[
                words.offsets
            ]
        )
        > 0
    )
    if not has_long_word.any():
        return ids
    fallback_texts = texts.filter(has_long_word).to_pylist()
    fallback_ids = pa.array(
        model.processor.encode(fallback_texts, num_threads=1), ids.type
    )
    positions = np.where(
        has_long_word, len(ids) + np.cumsum(has_long_word) - 1, np.arange(len(ids))
    )
    return pa.concat_arrays([ids, fallback_ids]).take(positions)
