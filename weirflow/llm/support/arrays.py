"""NumPy helpers for ragged arrays: many short runs stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer, and its increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return sums


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An item over the limit gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the time-major order of a batch of sequences: all first elements, then all second elements, and so on.

    Longer sequences come first within a step, so each step's sequences are a prefix of the previous step's.
    Returns the element indices in that order and the offsets of the steps.
    """
    sorted_starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return sorted_starts[concat_ranges(0, batch_sizes)] + lengths_to_run_ids(
        batch_sizes
    ), lengths_to_offsets(batch_sizes)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left``/``right`` node pair in place (union-find).

    ``labels`` maps each node to the smallest node in its component, both before and after the call.
    """
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class Groups:
    """The indices of an array, grouped by value. Groups are numbered in ascending order of value.

    Attributes:
        sizes: The number of elements in each group.
        examples: One representative index per group.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._order = np.argsort(values)
        self._starts, self.sizes = find_runs(values[self._order])
        self.examples = self._order[self._starts]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` per group using ``operation``."""
        return operation.reduceat(values[self._order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to all of its elements."""
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, self.sizes)
        return values

    def members(self, groups: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices of the given groups and, for each member, its group's position in ``groups``."""
        sizes = self.sizes[groups]
        return self._order[
            concat_ranges(self._starts[groups], sizes)
        ], lengths_to_run_ids(sizes)
