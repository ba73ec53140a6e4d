"""Inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of the dimensions has its own codebook, and a *cell* is a pair of centroids, one from each. Two small
codebooks therefore define a very fine grid. The squared distance from a vector to a cell is the sum of the squared
distances of its halves, so cells can be probed in order of increasing distance without scanning them all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of ``size`` centroids each. Cell ``i * size + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndex:
        """Run k-means on each half of the dimensions. ``sample`` needs at least ``num_centroids`` rows, shuffled."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def size(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.first)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The frontier holds
        the cost of the next unvisited cell in each row, and each step visits the one with the lowest cost.
        """
        halves = np.hsplit(vectors, [self.first.shape[1]])
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second), strict=True)
        ]
        row_ids, column_ids = (np.argsort(half, axis=1) for half in distances)
        row_costs, column_costs = (np.sort(half, axis=1) for half in distances)
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_costs + column_costs[:, :1]
        next_columns = np.zeros_like(row_ids)
        vector_idx = np.arange(len(vectors))
        for _ in range(self.size**2):
            rows = frontier.argmin(axis=1)
            columns = next_columns[vector_idx, rows]
            yield row_ids[vector_idx, rows] * self.size + column_ids[
                vector_idx, columns
            ]
            next_columns[vector_idx, rows] += 1
            frontier[vector_idx, rows] = (
                row_costs[vector_idx, rows] + column_costs[vector_idx, columns + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the ``num_cells`` nearest cells for each vector. The first is the cell that contains it."""
        return np.column_stack(
            list(itertools.islice(self.traverse(vectors), num_cells))
        )

    def probes_for(self, sample: np.ndarray, min_cosine: float, recall: float) -> int:
        """Estimate the number of probes needed to reach ``recall`` for neighbors at the similarity threshold.

        Synthetic neighbors are generated by rotating each sample vector to a similarity of exactly ``min_cosine``, in a
        random direction drawn with the sample covariance. Real neighbors can be harder to find; use ``probes_to_meet``
        to measure those.
        """
        queries = np.resize(sample, (_CALIBRATION_PAIRS, sample.shape[1]))
        directions = np.random.default_rng(0).normal(
            size=(len(queries), len(queries))
        ) @ (queries - queries.mean(axis=0))
        directions -= (directions * queries).sum(axis=1, keepdims=True) * queries
        directions /= np.linalg.norm(directions, axis=1, keepdims=True) + 1e-300
        neighbor_cells = next(
            self.traverse(
                min_cosine * queries + np.sqrt(1 - min_cosine**2) * directions
            )
        )
        cumulative_hits = itertools.accumulate(
            np.count_nonzero(cells == neighbor_cells)
            for cells in self.traverse(queries)
        )
        return next(
            probes
            for probes, hits in enumerate(cumulative_hits, 1)
            if hits >= recall * len(queries)
        )

    def probes_to_meet(self, vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """For each pair of row indices, count the probes per vector until either one reaches the other's cell."""
        unique_rows, inverse = np.unique(pairs, return_inverse=True)
        left_idx, right_idx = inverse.reshape(pairs.shape).T
        traversal = self.traverse(vectors[unique_rows])
        assigned_cells = next(traversal)
        probes = np.ones(len(pairs), np.int64)
        pending = np.flatnonzero(assigned_cells[left_idx] != assigned_cells[right_idx])
        while len(pending):
            cells = next(traversal)
            left = left_idx[pending]
            right = right_idx[pending]
            probes[pending] += 1
            pending = pending[
                (cells[left] != assigned_cells[right])
                & (cells[right] != assigned_cells[left])
            ]
        return probes


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        batches = np.array_split(points, len(points) // 4096 + 1)
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=num_centroids)
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
