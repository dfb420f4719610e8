"""Vector quantization based on the VA-file (Weber, Schek and Blott, 1998), using a few bits per dimension as a cell ID.

Each cell bounds its dimension's contribution to the distance from each centroid. The bounds are precomputed in lookup
tables, so a vector's distance bounds are sums of table entries. A centroid whose lower bound exceeds another's upper
bound cannot be the nearest and is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Range covered by a dimension's inner cells, in standard deviations on either side of the mean.
_REACH = 3.0
_BOUNDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Grid:
    """Quantization grid for integer vectors. Cell ``c`` of dimension ``d`` is ``marks[d, c] <= x < marks[d, c + 1]``."""

    marks: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls,
        mins: np.ndarray,
        maxs: np.ndarray,
        mean: np.ndarray,
        stddev: np.ndarray,
        bits: int,
    ) -> Grid:
        """Fit equal-width cells around each dimension's mean, extending the two outer cells to its min and max."""
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8.")
        low = np.maximum(mins, mean - _REACH * stddev)
        high = np.minimum(maxs + 1, mean + _REACH * stddev + 1)
        inner_edges = np.rint(
            np.linspace(np.rint(low), np.rint(high), 2**bits + 1, axis=1)[:, 1:-1]
        ).astype(np.int64)
        return cls(
            np.column_stack(
                [mins, inner_edges.clip(mins[:, None], maxs[:, None] + 1), maxs + 1]
            ),
            bits,
        )

    @property
    def n_bytes(self) -> int:
        """Size of one quantized vector in bytes."""
        return -(-len(self.marks) * self.bits // 8)

    @property
    def is_wide(self) -> bool:
        """Whether a squared distance within the grid could overflow int64."""
        return (
            sum((end - start) ** 2 for start, end in self.marks[:, [0, -1]].tolist())
            >= 2**63
        )

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize each vector and bit-pack its cell IDs into a row of :attr:`n_bytes` bytes."""
        cell_ids = [
            np.searchsorted(edges[1:-1], values, "right")
            for edges, values in zip(self.marks, vectors.T)
        ]
        cell_bits = np.unpackbits(
            np.array(cell_ids, np.uint8).T[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(
            cell_bits.reshape(len(vectors), len(self.marks) * self.bits), axis=1
        )

    def cells(self, approximations: np.ndarray) -> np.ndarray:
        """Unpack the output of :meth:`approximate` into cell IDs, indexed by vector and dimension."""
        cell_bits = np.unpackbits(
            approximations, axis=1, count=len(self.marks) * self.bits
        )
        return sum(cell_bits[:, bit :: self.bits] << bit for bit in range(self.bits))


class DistanceTables:
    """Lookup tables of the min and max contribution to the squared distance, per dimension, cell and centroid.

    The squared distance to an ``origin`` near the centroids' mean is subtracted from every distance. This preserves
    their order and tightens the bounds by removing the large component shared by all centroids. The remainder is
    linear within a cell, so its extremes lie at the cell's endpoints.
    """

    def __init__(self, grid: Grid, centroids: np.ndarray, origin: np.ndarray):
        edges = grid.marks.astype(object if grid.is_wide else np.int64)
        endpoints = edges[:, :-1, None], edges[:, 1:, None] - 1
        distances = [
            np.square(x - centroids.T[:, None, :])
            - np.square(x - origin[:, None, None])
            for x in endpoints
        ]
        self.least = np.minimum(*distances, order="C")
        self.most = np.maximum(*distances, order="C")

    def intervals(self, cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds, indexed by vector and centroid, for the output of :meth:`~Grid.cells`."""
        lower, upper = np.zeros(
            (2, len(cell_ids), self.least.shape[2]), self.least.dtype
        )
        for min_table, max_table, dim_cell_ids in zip(
            self.least, self.most, cell_ids.T
        ):
            lower += min_table[dim_cell_ids]
            upper += max_table[dim_cell_ids]
        return lower, upper


@dataclass(frozen=True)
class CandidateFilter:
    """Prunes nearest-centroid candidates by their distance bounds, for any number of centroids.

    Distance tables are about 100x larger than their centroids, so they are built locally instead of being serialized,
    in blocks of as many centroids as fit in ``table_entries``. The block size does not affect results.
    """

    grid: Grid
    centroids: np.ndarray
    table_entries: int = 1 << 21

    def candidates(self, approximations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row and centroid indices where the lower bound is at most the row's smallest upper bound.

        The result always includes the nearest centroid and any ties.
        """
        if not len(approximations):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cell_ids = self.grid.cells(approximations)
        matches = []
        min_upper = (
            np.full(len(cell_ids), math.inf, object)
            if self.grid.is_wide
            else np.full(len(cell_ids), 2**63 - 1)
        )
        for block_start, tables in self._blocks():
            batch_size = max(1, _BOUNDS_PER_BATCH // tables.least.shape[2])
            for batch_start in range(0, len(cell_ids), batch_size):
                row_slice = slice(batch_start, batch_start + batch_size)
                lower, upper = tables.intervals(cell_ids[row_slice])
                min_upper[row_slice] = np.minimum(
                    min_upper[row_slice], upper.min(axis=1)
                )
                row_idx, centroid_idx = np.nonzero(lower <= min_upper[row_slice, None])
                matches.append(
                    (
                        batch_start + row_idx,
                        block_start + centroid_idx,
                        lower[row_idx, centroid_idx],
                    )
                )
        # Filter again, since a later block may have tightened the bound enough to prune earlier candidates.
        row_idx, centroid_idx, lower = map(np.concatenate, zip(*matches))
        selected = np.flatnonzero(lower <= min_upper[row_idx])
        selected = selected[np.argsort(row_idx[selected], kind="stable")]
        return row_idx[selected], centroid_idx[selected]

    def _blocks(self) -> Iterator[tuple[int, DistanceTables]]:
        """Yield each block's first centroid index and tables. Blocks share an origin so their bounds are comparable."""
        origin = (
            self.centroids.mean(axis=0)
            .astype(np.int64)
            .clip(self.grid.marks[:, 0], self.grid.marks[:, -1] - 1)
        )
        block_size = max(1, self.table_entries // self.grid.marks.size)
        for start in range(0, len(self.centroids), block_size):
            yield start, DistanceTables(
                self.grid, self.centroids[start : start + block_size], origin
            )
