"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Arrow batches are limited by rows, so they are cut again by size to bound a task's memory.
BATCH_BYTES = 4 * 1024 * 1024


class TokenisedTexts(NamedTuple):
    """The words of some texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def replaced_by(self, parts: pa.Array) -> pa.Array:
        """For each text, the binary ``parts`` of its words in a row. There is one per distinct word."""
        lists = pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), parts.take(self.codes)
        )
        return pc.binary_join(lists, b"")


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split non-null texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", n_bytes: int = BATCH_BYTES
) -> Batches:
    """The same rows in even batches that hold at most ``n_bytes`` of ``column``, plus one row."""
    return split_batches_by_size(
        batches, lambda batch: pc.binary_length(batch[column]), n_bytes
    )


def split_batches_by_size(
    batches: Batches, sizes: Callable[[pa.RecordBatch], pa.Array], limit: int
) -> Batches:
    """The same rows in even batches whose ``sizes`` add up to at most ``limit``, plus one row."""
    for batch in batches:
        before = lengths_to_offsets(sizes(batch).fill_null(0).to_numpy())
        n_parts = before[-1] // limit + 1
        for start, stop in iter_run_bounds(before[:-1] * n_parts // (before[-1] + 1)):
            yield batch.slice(start, stop - start)
    # The worker now waits for another task, and should not hold on to memory meanwhile.
    pa.default_memory_pool().release_unused()


def iter_single_rows(batches: Batches) -> Batches:
    """The same rows one at a time, for rows that are large."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by ``key`` so that no group is split. The groups must be small."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        last_group = run_starts(batch[key].to_numpy())[-1]
        rest = batch.slice(last_group)
        if last_group:
            yield batch.slice(0, last_group)
    if rest is not None:
        yield rest


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    bounds = np.asarray(offsets, np.int64) * row_bytes
    buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer(np.ascontiguousarray(values).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_binary_row(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    """Binary columns of a single row, each holding the bytes of one array."""
    return {name: [values.tobytes()] for name, values in arrays.items()}


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """The values in all rows of a binary column without nulls, end to end."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row for each ``shard`` that they go to, keeping their order.

    Shuffling such rows costs a small part of what a row for each value would.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = run_starts(shards[order])
    offsets = np.append(starts, len(order))
    rows = {
        name: pack_binary_column(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[order[starts]].astype(np.int32), **rows})
