"""Content-defined suffix sampling, so that identical passages are sampled at the same offsets.

An *anchor* is a minimizer (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003): the n-gram with the
smallest hash among those starting in the first half of a window. The windows that select a given anchor
are consecutive. Selection depends only on a window's own bytes, so identical windows have their
anchors at the same offset, and the suffixes starting there match at least to the end of the window.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from candlemill.llm.arrays import run_starts

MIN_WINDOW_BYTES = 10

_GRAM_BYTES = 8
_POSITION_BITS = 20
_CHUNK_WINDOWS = 2**15


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``size`` bytes over a text."""

    size: int

    def __post_init__(self) -> None:
        if not MIN_WINDOW_BYTES <= self.size <= 2**_POSITION_BITS:
            raise ValueError(
                f"A repeat must have {MIN_WINDOW_BYTES} to {2**_POSITION_BITS} bytes"
            )

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions at the start of a window."""
        return (self.size - _GRAM_BYTES + 2) // 2

    @property
    def seed_bytes(self) -> int:
        """Number of bytes from an anchor onwards shared by all its windows. These determine the next anchor."""
        return self.size - self.choices + 1

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position, first window and window count. Requires at least ``size`` bytes of text."""
        n_windows = len(text) - self.size + 1
        ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=1)
        position_mask = np.uint64(2**_POSITION_BITS - 1)
        anchor_positions = np.empty(n_windows, np.int32)
        for start in range(0, n_windows, _CHUNK_WINDOWS):
            stop = min(start + _CHUNK_WINDOWS, n_windows)
            # Pack the position into the low bits so ties go to the leftmost n-gram and its position can be recovered.
            min_hashes = (
                ngrams[start : stop + self.choices - 1] * np.uint64(0x9E3779B97F4A7C15)
                & ~position_mask
            )
            min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
            covered = 1
            while step := min(covered, self.choices - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            anchor_positions[start:stop] = (min_hashes & position_mask) + np.uint64(
                start
            )
        first_windows = run_starts(anchor_positions)
        return (
            anchor_positions[first_windows],
            first_windows,
            np.diff(first_windows, append=n_windows),
        )


def hash_substrings(text: bytes, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a 64-bit hash of the substring of length ``n_bytes`` at each start offset."""
    digest = xxhash.xxh3_64_intdigest
    return np.array(
        [digest(text[start : start + n_bytes]) for start in starts.tolist()], np.uint64
    )
