"""Pairwise Pearson correlations for one tile of symbols, using only minutes where both symbols have data.

A tile is a pair of symbol blocks. Six matrix products give each pair's sufficient statistics (count,
sums, sums of squares and sum of products), which are additive across time spans.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A variance below this fraction of the mean square is treated as floating-point noise in a constant series.
_CONSTANT_TOLERANCE = 1e-12


def span_sums(tile: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
    """Compute the six statistics for one tile and time span from ``symbol, block, minutes, returns`` rows."""
    block_a, block_b = tile[:2]
    minutes = np.unique(pc.list_flatten(series["minutes"]).to_numpy())
    symbols_a, mask_a, a = _to_dense_matrices(
        series.filter(pc.field("block") == block_a), minutes
    )
    symbols_b, mask_b, b = _to_dense_matrices(
        series.filter(pc.field("block") == block_b), minutes
    )
    factors = [
        (mask_a, mask_b),
        (a, mask_b),
        (mask_a, b),
        (a * a, mask_b),
        (mask_a, b * b),
        (a, b),
    ]
    sums = np.stack([left @ right.T for left, right in factors])
    return pa.table(
        {
            "block_a": [block_a],
            "block_b": [block_b],
            "symbols_a": pa.array([symbols_a], pa.list_(pa.string())),
            "symbols_b": pa.array([symbols_b], pa.list_(pa.string())),
            "sums": [sums.tobytes()],
        }
    )


def _to_dense_matrices(
    series: pa.Table, minutes: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the symbols with their symbol-by-minute presence mask and returns matrix, 0 where missing."""
    series = series.combine_chunks()
    indices = (
        pc.list_parent_indices(series["minutes"]).to_numpy(),
        np.searchsorted(minutes, pc.list_flatten(series["minutes"]).to_numpy()),
    )
    mask, returns = np.zeros((2, len(series), len(minutes)))
    mask[indices] = 1
    returns[indices] = pc.list_flatten(series["returns"]).to_numpy()
    return series["symbol"].to_pylist(), mask, returns


def find_correlated_pairs(
    span_batches: Iterator[pa.RecordBatch],
    same_block: bool,
    min_minutes: int,
    min_correlation: float,
) -> pa.RecordBatch:
    """Aggregate a tile's statistics across spans and return the distinct pairs that meet both thresholds."""
    symbols_a, symbols_b, (n, sum_a, sum_b, sum_aa, sum_bb, sum_ab) = (
        _sum_span_statistics(span_batches)
    )
    scaled_var_a = n * sum_aa - sum_a**2
    scaled_var_b = n * sum_bb - sum_b**2
    is_valid_pair = (
        (n >= min_minutes)
        & (scaled_var_a > _CONSTANT_TOLERANCE * n * sum_aa)
        & (scaled_var_b > _CONSTANT_TOLERANCE * n * sum_bb)
    )
    if same_block:
        is_valid_pair &= symbols_a[:, None] < symbols_b[None, :]
    correlation = (n * sum_ab - sum_a * sum_b) / np.sqrt(
        np.where(is_valid_pair, scaled_var_a * scaled_var_b, 1)
    )
    idx_a, idx_b = np.nonzero(is_valid_pair & (correlation >= min_correlation))
    return pa.record_batch(
        {
            "symbol_a": pa.array(
                np.minimum(symbols_a[idx_a], symbols_b[idx_b]), pa.string()
            ),
            "symbol_b": pa.array(
                np.maximum(symbols_a[idx_a], symbols_b[idx_b]), pa.string()
            ),
            "n_minutes": n[idx_a, idx_b].astype(np.int64),
            "correlation": np.clip(correlation[idx_a, idx_b], -1, 1),
        }
    )


def _sum_span_statistics(
    span_batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both blocks' symbols and their summed statistics, reading spans incrementally to limit memory use."""
    row_index: dict[str, int] = {}
    col_index: dict[str, int] = {}
    total = np.zeros((6, 0, 0))
    for span in (span for batch in span_batches for span in batch.to_pylist()):
        idx_a = np.array(
            [
                row_index.setdefault(symbol, len(row_index))
                for symbol in span["symbols_a"]
            ],
            int,
        )
        idx_b = np.array(
            [
                col_index.setdefault(symbol, len(col_index))
                for symbol in span["symbols_b"]
            ],
            int,
        )
        padding = [
            (0, 0),
            (0, len(row_index) - total.shape[1]),
            (0, len(col_index) - total.shape[2]),
        ]
        total = np.pad(total, padding)
        total[:, idx_a[:, None], idx_b] += np.frombuffer(span["sums"]).reshape(
            6, len(idx_a), len(idx_b)
        )
    return np.array(list(row_index), object), np.array(list(col_index), object), total
