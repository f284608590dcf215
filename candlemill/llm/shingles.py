"""Executor-side helpers for shingle sets, MinHash signatures and exact intersection sizes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    mix64,
    run_starts,
    iter_run_bounds,
    sorted_distinct,
    split_words,
)

N_MINHASHES = 128

# Probability that two different MinHash values collide in a sketch.
SKETCH_COLLISION_PROBABILITY = 1 / 16

_MULTIPLIERS = (
    mix64(np.arange(1, N_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_CHUNK_SIZE = 2048


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words has one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    for start, stop in pairwise(words.offsets.tolist()):
        doc_hashes = hashes[words.codes[start:stop]]
        shingles = doc_hashes
        for offset in range(1, min(shingle_words, len(doc_hashes))):
            shingles = mix64(shingles[:-1]) + doc_hashes[offset:]
        yield sorted_distinct(mix64(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set as ``N_MINHASHES`` 32-bit values."""
    hashes = shingles.astype(np.uint32)
    min_hashes = np.full(N_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (_MULTIPLIERS * hashes[start : start + _CHUNK_SIZE]).min(1),
            out=min_hashes,
        )
    return min_hashes


def signatures_to_sketches(signatures: np.ndarray) -> np.ndarray:
    """Truncate signatures to four bits per position and pack two positions per byte (b-bit MinHash)."""
    return (signatures[:, ::2] << 4 | signatures[:, 1::2] & 15).astype(np.uint8)


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions between corresponding sketches in ``left`` and ``right``."""
    differences = left ^ right
    return (differences < 16).sum(1, np.uint8) + (differences & 15 == 0).sum(
        1, np.uint8
    )


def count_overlaps(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set indexed by ``left`` shares with each other set indexed by ``right``.

    ``shingles`` is the concatenation of all sets. Shingles that occur once cannot overlap; the rest become
    the columns of a binary incidence matrix, which is multiplied by its transpose in chunks.
    """
    order = np.argsort(shingles)
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    columns = np.repeat(
        np.arange((counts > 1).sum(), dtype=np.int32), counts[counts > 1]
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, stop in iter_run_bounds(columns // _CHUNK_SIZE):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] % _CHUNK_SIZE + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] % _CHUNK_SIZE] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``(left[i], right[i])``."""
    labels = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(labels[left] != labels[right])):
        left = left[unmerged_edges]
        right = right[unmerged_edges]
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
