"""Cross-polytope hashing with multiprobe, after Andoni et al., "Practical and Optimal LSH for Angular Distance"."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Lower-dimensional vectors are zero-padded, which preserves angles and gives the polytope enough vertices.
_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_PROBED_VERTICES = 3
_SIMULATED_PAIRS = 1000


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in O(n log n). Length must be a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        even = columns[0::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multiprobe LSH that buckets a vector by its nearest signed axis under each of several random rotations.

    In each table, a vector has one primary bucket and also probes the next most likely ones, ``probes`` in total.
    ``tables`` is the minimum number of tables; more are used if needed to reach ``recall`` on the least similar matches.
    """

    tables: int = 6
    probes: int = 6
    recall: float = 0.98
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.tables, self.probes) < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "tables and probes must be positive, and recall between 0 and 1."
            )

    def table_codes(
        self, vectors: np.ndarray, bits: int, table_index: int
    ) -> np.ndarray:
        """Return each vector's probe sequence for one table of ``2 ** bits`` buckets, primary bucket first.

        Probes are the lowest-cost vertex combinations. A vertex's cost is the squared difference between its projection
        and that of the nearest vertex. Each rotation contributes the bits of one vertex ID, and the last rotation uses
        only the axes needed for the remaining bits.
        """
        n = len(vectors)
        padded_dim = max(_MIN_WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
        columns = np.zeros((padded_dim, n), np.float32)
        rng = np.random.default_rng([self.seed, table_index])
        columns[: vectors.shape[1]] = vectors.T
        codes = np.zeros((n, 1), np.int64)
        costs = np.zeros((n, 1), np.float32)
        for remaining_bits in range(bits, 0, -padded_dim.bit_length()):
            rotated = columns
            n_axes = min(padded_dim, 1 << remaining_bits - 1)
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, padded_dim, 1)
            ):
                rotated = hadamard(rotated * signs)
            vertices, projections = _nearest_vertices(rotated[:n_axes])
            codes = (codes[:, :, None] * 2 * n_axes + vertices[:, None]).reshape(n, -1)
            costs = (
                costs[:, :, None] + np.square(projections[:, :1] - projections)[:, None]
            ).reshape(n, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return codes

    def tables_needed(self, dim: int, bits: int, cosine: float, mutual: bool) -> int:
        """Estimate the tables needed to reach the target recall at similarity ``cosine`` by simulating one table.

        If ``mutual`` is false, only one vector of each pair can probe the other's primary bucket.
        """
        rng = np.random.default_rng(self.seed)
        queries, orthogonal = rng.standard_normal(
            (2, _SIMULATED_PAIRS, max(dim, _MIN_WIDTH)), np.float32
        )
        orthogonal -= (
            queries
            * (np.vecdot(orthogonal, queries) / np.vecdot(queries, queries))[:, None]
        )
        orthogonal *= np.sqrt(
            (1 - cosine**2)
            * np.vecdot(queries, queries)
            / np.vecdot(orthogonal, orthogonal)
        )[:, None]
        query_codes, match_codes = (
            self.table_codes(vectors, bits, 0)
            for vectors in (queries, cosine * queries + orthogonal)
        )
        collisions = (
            (
                (query_codes == match_codes[:, :1])
                | (mutual & (match_codes == query_codes[:, :1]))
            )
            .any(axis=1)
            .sum()
        )
        miss_rate = 1 - (collisions + 1) / (_SIMULATED_PAIRS + 2)
        return max(
            self.tables, math.ceil(math.log(1 - self.recall) / math.log(miss_rate))
        )


def _nearest_vertices(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's nearest vertices (signed axes) and its projections onto them."""
    scores = np.abs(columns)
    column_indices = np.arange(columns.shape[1])
    vertices, projections = [], []
    for _ in range(min(_PROBED_VERTICES, 2 * len(columns))):
        axis = scores.argmax(axis=0)
        projection = scores[axis, column_indices]
        is_opposite = np.signbit(projection)
        vertices.append(
            2 * axis + (np.signbit(columns[axis, column_indices]) != is_opposite)
        )
        projections.append(projection)
        scores[axis, column_indices] = np.where(is_opposite, -np.inf, -projection)
    return np.stack(vertices, axis=1), np.stack(projections, axis=1)
