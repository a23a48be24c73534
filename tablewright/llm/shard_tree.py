"""Assign each source's blocks to equal-sized shards, emulating a uniform global shuffle.

Shards are the leaves of a binary tree. Each node samples blocks without replacement for its left
child, so the per-source counts follow a multivariate hypergeometric distribution. The sample
depends only on the seed and the node's position, so each task can traverse just the subtrees it
needs, and the full shard-by-source table is never materialised.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# NumPy's hypergeometric sampler requires a population smaller than 10**9.
MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class ShardTree:
    """A seeded block-to-shard assignment. ``quotas`` holds the block count of each source."""

    quotas: np.ndarray
    shards: int
    seed: int

    def shards_of(self, source_ids: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return the shard ID for each (source ID, block ID) pair."""
        shard_ids = np.zeros(len(block_ids), np.int32)
        ranks = self._permute(source_ids, block_ids)
        stack = [(0, self.shards, self.quotas, np.arange(len(block_ids)), ranks)]
        while stack:
            start, end, counts, rows, ranks = stack.pop()
            if end - start == 1:
                shard_ids[rows] = start
            elif len(rows):
                mid = (start + end) // 2
                rng = np.random.default_rng([self.seed, start, end])
                left_counts = rng.multivariate_hypergeometric(
                    counts, self._capacity(start, mid)
                )
                bounds = left_counts[source_ids[rows]]
                left_mask = ranks < bounds
                stack.append(
                    (start, mid, left_counts, rows[left_mask], ranks[left_mask])
                )
                right_split = rows[~left_mask], (ranks - bounds)[~left_mask]
                stack.append((mid, end, counts - left_counts, *right_split))
        return shard_ids

    def _capacity(self, start: int, end: int) -> int:
        total = int(self.quotas.sum())
        return total * end // self.shards - total * start // self.shards

    def _permute(self, source_ids: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return each block's rank under an affine permutation of its source's blocks."""
        unique_sources, inverse = np.unique(source_ids, return_inverse=True)
        strides, shifts = np.zeros((2, len(unique_sources)), np.int64)
        for i, source_id in enumerate(unique_sources.tolist()):
            rng = np.random.default_rng([self.seed, source_id])
            quota = int(self.quotas[source_id])
            while math.gcd(int(strides[i]), quota) != 1:
                strides[i], shifts[i] = rng.integers(quota, size=2)
        return (block_ids * strides[inverse] + shifts[inverse]) % self.quotas[
            source_ids
        ]
