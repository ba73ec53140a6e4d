"""Voronoi partitioning of sets under Jaccard distance, and the similarity join of a region within one task.

Each set is assigned to the region of its nearest pivot. If ``x`` in region ``i`` is within ``r`` of ``y`` in region
``j``, the triangle inequality gives ``d(x, pivot j) <= d(x, pivot i) + 2r``. Replicating the sets in that *window* to
the higher-indexed of the two regions therefore colocates every similar pair in at least one region.

Jaccard distance is at most 1, so a set far from all pivots would fall in every window. Regions therefore have a maximum
radius. Sets beyond it form a final *outlier* region, which also receives the sets within ``r`` of that boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from weirflow.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    union_components,
)

NUM_PIVOTS = 8

# Split a region only if that reduces the candidate pairs to at most this fraction of the original count.
USEFUL_SPLIT_RATIO = 0.7

# Sets farther than this from a pivot are never assigned or replicated to its region.
_MAX_DISTANCE = 0.95

# Tolerance so that floating-point rounding does not exclude a set on a window boundary.
_EPSILON = 1e-9


class JaccardSpace:
    """A collection of sets in which two sets match if their Jaccard similarity is at least ``percent`` percent.

    Each set is represented by its size and the 64-bit hashes of the elements it may share with other sets.

    Alternatively, all sets can be delta-encoded as ``differences`` from one centroid, which preserves their pairwise
    symmetric differences. ``omitted_counts`` then gives the net number of hashes this removed from each set.
    """

    def __init__(
        self,
        shared: Sequence[bytes],
        sizes: np.ndarray,
        percent: int,
        omitted_counts: np.ndarray | int = 0,
    ) -> None:
        self._hashes, self._elements = np.unique(
            np.frombuffer(b"".join(shared), np.uint64), return_inverse=True
        )
        self._counts = np.array([len(hashes) // 8 for hashes in shared])
        self._offsets = lengths_to_offsets(self._counts)
        self._marks = np.zeros(len(self._hashes), bool)
        self._omitted = np.broadcast_to(omitted_counts, len(sizes))
        self._sizes = sizes
        self._percent = percent

    def compare(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and match flag of each member-pivot pair. Matching uses exact integer arithmetic."""
        counts = self._counts[members]
        elements = self._elements[concat_ranges(self._offsets[members], counts)]
        offsets = lengths_to_offsets(counts)
        intersection = np.empty((len(members), len(pivots)), np.int64)
        for column, pivot in enumerate(pivots):
            pivot_elements = self._elements[
                self._offsets[pivot] : self._offsets[pivot + 1]
            ]
            self._marks[pivot_elements] = True
            intersection[:, column] = run_sums(self._marks[elements], offsets)
            self._marks[pivot_elements] = False
        intersection += (self._omitted[members, None] + self._omitted[pivots]) // 2
        union = self._sizes[members, None] + self._sizes[pivots] - intersection
        return 1 - intersection / union, 100 * intersection >= self._percent * union

    def differences(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> list[bytes | None]:
        """Return each member's symmetric difference from the pivots' majority set, or None if that set is empty."""
        pivot_elements = self._elements[
            concat_ranges(self._offsets[pivots], self._counts[pivots])
        ]
        centroid = np.flatnonzero(2 * np.bincount(pivot_elements) > len(pivots))
        if not len(centroid):
            return [None] * len(members)
        sets = (
            self._elements[self._offsets[member] : self._offsets[member + 1]]
            for member in members
        )
        return [
            self._hashes[np.setxor1d(elements, centroid, assume_unique=True)].tobytes()
            for elements in sets
        ]

    def regions(self, distances: np.ndarray) -> np.ndarray:
        """Return a member-by-region mask that includes window replicas. The last column is the outlier region."""
        radius = 1 - self._percent / 100 + _EPSILON
        region_radius = _MAX_DISTANCE - radius
        min_distance = distances.min(axis=1, keepdims=True)
        in_window = distances <= np.minimum(
            min_distance + 2 * radius, region_radius + radius
        )
        is_nearest_or_later = np.arange(distances.shape[1]) >= distances.argmin(
            axis=1, keepdims=True
        )
        return np.hstack(
            [
                in_window & is_nearest_or_later & (min_distance <= region_radius),
                min_distance > region_radius - radius,
            ]
        )

    def pairs(self) -> np.ndarray:
        """Return all matching pairs as a two-row array, which may include duplicates and self-pairs."""
        return np.hstack(
            [np.zeros((2, 0), np.int64), *self._links(lambda members: members)]
        )

    def join(self, labels: np.ndarray) -> None:
        """Merge the components of matching sets in ``labels``, skipping pairs within a region's largest component."""
        for pairs in self._links(
            lambda members: members[
                labels[members] != np.bincount(labels[members]).argmax()
            ]
        ):
            union_components(labels, *pairs)

    def _links(
        self, select_candidates: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the matching pairs for the members that ``select_candidates`` picks from each region.

        Pivots are compared with their whole region and then removed. The remaining members are partitioned around them
        or, if the windows would cause too much replication, requeued as one region to get new pivots.
        """
        rng = np.random.default_rng(0)
        pending = [np.arange(len(self._sizes))]
        while pending:
            members = pending.pop()
            if len(members) < 2 or not len(
                pivots := rng.permutation(select_candidates(members))[:NUM_PIVOTS]
            ):
                continue
            distances, is_match = self.compare(members, pivots)
            member_indices, pivot_indices = np.nonzero(is_match)
            yield np.stack([members[member_indices], pivots[pivot_indices]])

            is_non_pivot = (members[:, None] != pivots).all(axis=1)
            members, membership = members[is_non_pivot], self.regions(
                distances[is_non_pivot]
            )
            if (
                np.square(membership.sum(axis=0)).sum()
                <= USEFUL_SPLIT_RATIO * len(members) ** 2
            ):
                pending.extend(members[region] for region in membership.T)
            else:
                pending.append(members)
