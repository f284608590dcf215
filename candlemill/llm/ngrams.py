"""Executor-side helpers for blocks of tokenised documents and their n-gram keys.

A word's key is its 64-bit hash. A longer n-gram's key combines the keys of its *context* (all but the last
word) and its *suffix* (all but the first). The end token also serves as each document's start token.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    Batches,
    to_binary_row,
    split_batches_by_bytes,
    mix64,
    lengths_to_offsets,
    split_words,
    unpack_binary_column,
)

BLOCKS_SCHEMA = (
    "block long, doc_ids binary, n_words binary, vocabulary binary, codes binary"
)

# Words never contain spaces, so this sentinel acts as the hash of a word that cannot occur.
_END_TOKEN_KEY = np.uint64(0x2020202020202020)


class Ngrams(NamedTuple):
    """N-grams of one order: a selector for the tokens that end an n-gram, plus context and suffix keys."""

    tokens: np.ndarray | slice
    contexts: np.ndarray
    suffixes: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """The keys of the full n-grams."""
        return compute_ngram_keys(self.contexts, self.suffixes)


@dataclass(frozen=True)
class Block:
    """A batch of documents and their token counts. Token keys are dictionary-encoded as ``words[codes]``."""

    doc_ids: np.ndarray
    n_tokens: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Unpack one ``BLOCKS_SCHEMA`` row, appending the end token to each document."""
        n_words = unpack_binary_column(row["n_words"], np.int64)
        vocabulary = unpack_binary_column(row["vocabulary"], np.uint64)
        codes = np.insert(
            unpack_binary_column(row["codes"], np.int32),
            np.cumsum(n_words),
            len(vocabulary),
        )
        return cls(
            unpack_binary_column(row["doc_ids"], np.int64),
            n_words + 1,
            np.append(vocabulary, _END_TOKEN_KEY),
            codes,
        )

    def grams(self, n: int) -> Ngrams:
        """Return the n-grams of order ``n`` (at least 2), without crossing document boundaries."""
        doc_starts = lengths_to_offsets(self.n_tokens)[:-1]
        contexts = None
        suffixes = self.words.take(self.codes)
        for _ in range(n - 1):
            suffixes = (
                suffixes if contexts is None else compute_ngram_keys(contexts, suffixes)
            )
            contexts = np.roll(suffixes, 1)
        if n == 2:
            return Ngrams(slice(None), contexts, suffixes)
        token_mask = (
            np.arange(len(self.codes)) - np.repeat(doc_starts, self.n_tokens) >= n - 2
        )
        return Ngrams(token_mask, contexts[token_mask], suffixes[token_mask])

    def occurrences(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts, suffixes and counts for any order ``n``. N-grams may appear more than once."""
        if n == 1:
            return np.zeros_like(self.words), self.words, np.bincount(self.codes)
        _, contexts, suffixes = self.grams(n)
        return contexts, suffixes, np.ones(len(suffixes), np.int32)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, lengths_to_offsets(self.n_tokens)[:-1])


def to_blocks(batches: Batches) -> Batches:
    """Pack ASCII-lowercased documents into ``BLOCKS_SCHEMA`` rows. A block's id is its first ``doc_id``."""
    for batch in split_batches_by_bytes(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        doc_ids = batch["doc_id"].to_numpy()
        n_words = np.diff(words.offsets)
        hashes = words.hashes()
        packed_columns = to_binary_row(
            doc_ids=doc_ids, n_words=n_words, vocabulary=hashes, codes=words.codes
        )
        yield pa.record_batch({"block": doc_ids[:1], **packed_columns})


def compute_ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys. The empty context is 0, so a unigram's key equals its word's key."""
    return mix64(contexts) + suffixes
