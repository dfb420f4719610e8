"""Randomly assign blocks from several sources to shards, with exact quotas and without materializing all blocks.

The root of a binary tree holds each source's block quota. Each node samples blocks without replacement for its left
child (a multivariate hypergeometric sample) and assigns the rest to its right child. Sampling is seeded per node, so
each shard computes its allocation independently by traversing the tree from the root. The allocations are distributed
as if all blocks had been globally shuffled and split into equal-sized shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stargauge.llm.arrays import mix64, concat_ranges

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SplittingTree:
    """A seeded allocation of per-source block quotas across shards."""

    quotas: tuple[int, ...]
    n_shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of blocks each source assigns to earlier shards and to this shard."""
        counts = np.array(self.quotas, np.int64)
        offsets = np.zeros_like(counts)
        total = int(counts.sum())
        low = 0
        high = self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            n_left = total * middle // self.n_shards - total * low // self.n_shards
            left_counts = np.random.default_rng(
                [self.seed % 2**64, low, high]
            ).multivariate_hypergeometric(counts, n_left)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and block indices for a shard's slice of each source's permuted blocks."""
        offsets, counts = self.share(shard)
        sources = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        sizes = np.array(self.quotas, np.int64)[sources]
        return sources, feistel_permute(
            concat_ranges(offsets, counts), sizes, mix64(sources, self.seed)
        )


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    indices, pending = indices.copy(), np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(keys[pending] ^ right.view(np.uint64), round_index).view(np.int64)
                & mask
            )
        indices[pending] = left << bits | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices
