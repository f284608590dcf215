"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Follows Andoni et al., "Practical and Optimal LSH for Angular Distance", NIPS 2015. A vector is pseudo-randomly
rotated by three rounds of random sign flips and a Hadamard transform, then hashed to the nearest
signed axis. Each table concatenates several such hashes, the last of which may use fewer axes.
"""

from dataclasses import dataclass

import numpy as np


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim, n_vectors = vectors.shape
    for bit in range(dim.bit_length() - 1):
        halves = vectors.reshape(dim >> (bit + 1), 2, n_vectors << bit)
        vectors = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return vectors.reshape(dim, n_vectors) * dim**-0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """``n_tables`` independent hash tables of ``2 ** bits`` buckets, for vectors of length ``dimension``."""

    dimension: int
    bits: int
    n_tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int, n_probes: int = 1) -> np.ndarray:
        """Return each row's probe sequence: its own bucket, then those most likely to hold its neighbours."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for similarities in self._closeness_to_axes(vectors, table):
            axis_costs = (similarities.max(1, keepdims=True) - similarities) ** 2
            axes = _k_smallest_indices(axis_costs, n_probes)
            probe_costs = (
                costs[:, :, None] + np.take_along_axis(axis_costs, axes, 1)[:, None, :]
            )
            probes = buckets[:, :, None] * similarities.shape[1] + axes[:, None, :]
            probe_costs = probe_costs.reshape(len(vectors), -1)
            probes = probes.reshape(len(vectors), -1)
            best = _k_smallest_indices(probe_costs, n_probes)
            buckets = np.take_along_axis(probes, best, 1)
            costs = np.take_along_axis(probe_costs, best, 1)
        return buckets

    def _closeness_to_axes(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the cosine similarity of each rotated row to each signed axis, for every hash in a table."""
        padded_dim = 1 << (self.dimension - 1).bit_length()
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
        unit_vectors = np.zeros((padded_dim, len(vectors)), np.float32)
        unit_vectors[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        rng = np.random.default_rng([self.seed, table])
        similarities = []
        for bits_left in range(self.bits, 0, -padded_dim.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(np.float32([-1, 1]), (3, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (bits_left - 1)].T
            similarities.append(np.hstack([projections, -projections]))
        return similarities


def _k_smallest_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, ordered by value and then by index."""
    return (
        costs.argmin(1)[:, None]
        if k == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :k]
    )
