"""Multiprobe cross-polytope LSH for a batch of unit vectors within a task.

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. The next-nearest axes are probed because they are likely to hold
its neighbours (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_MIN_DIMENSIONS = 64
_ROTATIONS = 3
_BUCKETS_PER_VECTOR = 16
_TRIAL_PAIRS = 4_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` hash tables, each using `functions` hash functions and `probes` probes."""

    functions: int
    tables: int
    probes: int = 8
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, num_vectors: int, dimensions: int, cosine: float, recall: float
    ) -> Self:
        """Choose enough functions to make false positives rare and enough tables to reach `recall`.

        The target recall applies to pairs with similarity exactly `cosine` and is higher for closer
        pairs. It depends only on the angle, so single-table recall is estimated from random pairs.
        """
        num_buckets = _BUCKETS_PER_VECTOR * max(num_vectors, 1)
        single_table = cls(
            math.ceil(math.log(num_buckets, 2 * _padded_dimensions(dimensions))),
            tables=1,
        )
        queries, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, _padded_dimensions(dimensions))
        )
        queries = normalize_rows(queries)
        orthogonal = normalize_rows(
            orthogonal - queries * (orthogonal * queries).sum(1, keepdims=True)
        )
        neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        collisions = (
            single_table.buckets(queries) == single_table.buckets(neighbours)[..., :1]
        ).sum()
        miss_rate = (_TRIAL_PAIRS - collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the vector's own bucket.

        Keys differ across tables and across vector dimensionalities.
        """
        num_vectors, dimensions = vectors.shape
        padded = np.zeros((_padded_dimensions(dimensions), num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        keys_by_table = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, dimensions, table])
            keys = np.full((num_vectors, 1), rng.integers(1 << 63), np.uint64)
            costs = np.zeros((num_vectors, 1), np.float32)
            for _ in range(self.functions):
                keys, costs = self._extend(keys, costs, _rotate(padded, rng).T)
            keys_by_table.append(keys)
        return np.stack(keys_by_table, axis=1).view(np.int64)

    def _extend(
        self, keys: np.ndarray, costs: np.ndarray, rotated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the keys with one hash function's nearest axes and keep the lowest-cost probes."""
        axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
        top_components = np.take_along_axis(rotated, axes, 1)
        codes = (2 * axes + (top_components < 0)).astype(np.uint64)
        probe_costs = (np.abs(top_components[:, :1]) - np.abs(top_components)) ** 2
        keys = ((keys[:, :, None] + codes[:, None, :]) * _HASH_MULTIPLIER).reshape(
            len(keys), -1
        )
        costs = (costs[:, :, None] + probe_costs[:, None, :]).reshape(len(keys), -1)
        best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(keys, best_probes, 1), np.take_along_axis(
            costs, best_probes, 1
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    dimensions, num_vectors = columns.shape
    result = np.multiply(columns, dimensions**-0.5, order="C")
    for level in range(dimensions.bit_length() - 1):
        halves = result.reshape(-1, 2, num_vectors << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def _rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for signs in rng.choice(np.float32([-1, 1]), (_ROTATIONS, len(columns), 1)):
        columns = hadamard_transform(columns * signs)
    return columns


def _padded_dimensions(dimensions: int) -> int:
    return max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())
