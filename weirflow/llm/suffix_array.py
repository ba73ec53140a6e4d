"""Find maximal repeats among short text excerpts using an enhanced suffix array.

The suffixes of the excerpts are sorted, and the longest common prefix (LCP) of each with its predecessor is computed.
Suffixes that share a prefix form an LCP interval, and these intervals nest like the nodes of a suffix tree. A single
stack-based scan visits them all. An interval's prefix cannot be extended to the right. It is a maximal repeat if it is
also left-diverse, meaning that its suffixes are not all preceded by the same byte.

An excerpt is a fixed-width byte string: the text, zero padding, and the text length in the last byte. This encoding
preserves the sort order of the texts, even if they contain zero bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weirflow.llm.support.arrays import lengths_to_run_ids, concat_ranges

# Sentinel for a suffix with no preceding byte, or an interval whose suffixes have different preceding bytes.
DIVERSE = -1


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats and their occurrences, stored contiguously per repeat.

    Attributes:
        lengths: Length of each repeat in bytes.
        sizes: Number of entries per repeat in ``excerpts`` and ``offsets``.
        excerpts: Excerpt index of each occurrence.
        offsets: Start offset of each occurrence within its excerpt.
    """

    lengths: np.ndarray
    sizes: np.ndarray
    excerpts: np.ndarray
    offsets: np.ndarray


def cut_excerpts(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Encode slices of ``data`` as fixed-width excerpts of ``width`` bytes."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width, width, -1, np.uint8)[lengths]
    rows[:, -1] = lengths
    return rows.view(f"S{width}").ravel()


def find_repeats(
    excerpts: np.ndarray,
    copy_counts: np.ndarray,
    is_isolated: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` bytes among distinct excerpts.

    ``copy_counts`` is the number of occurrences of each excerpt. ``is_isolated`` marks excerpts known to share no
    substring of that length with any other. Their proper suffixes cannot start a maximal repeat, so they are omitted
    from the suffix array.
    """
    width = excerpts.itemsize
    data = excerpts.view(np.uint8)
    excerpt_lengths = data[width - 1 :: width].astype(np.int64)
    suffix_counts = np.where(is_isolated, 1, excerpt_lengths - min_length + 1)
    excerpt_ids = lengths_to_run_ids(suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    suffixes = cut_excerpts(
        data,
        excerpt_ids * width + offsets,
        excerpt_lengths[excerpt_ids] - offsets,
        width,
    )

    order = np.argsort(suffixes, kind="stable")
    excerpt_ids = excerpt_ids[order]
    offsets = offsets[order]
    lengths = excerpt_lengths[excerpt_ids] - offsets
    lcp = _compute_lcp_array(suffixes[order], lengths)
    lcp[lcp < min_length] = 0
    left_bytes = np.where(
        offsets == 0, DIVERSE, data[excerpt_ids * width + offsets - 1].astype(np.int64)
    )

    longest_match = np.maximum(lcp[:-1], lcp[1:])
    matched = np.flatnonzero(longest_match)
    intervals = find_left_diverse_intervals(
        lcp[matched + 1].tolist(), left_bytes[matched].tolist()
    )
    depths, starts, sizes = np.array(list(intervals), np.int64).reshape(-1, 3).T
    # A duplicated excerpt represents an interval of identical suffixes.
    duplicated = np.flatnonzero(
        (offsets == 0) & (copy_counts[excerpt_ids] > 1) & (longest_match < lengths)
    )

    sizes = np.concatenate([sizes, np.ones_like(duplicated)])
    suffix_indices = concat_ranges(np.concatenate([matched[starts], duplicated]), sizes)
    return Repeats(
        np.concatenate([depths, lengths[duplicated]]),
        sizes,
        excerpt_ids[suffix_indices],
        offsets[suffix_indices],
    )


def find_left_diverse_intervals(
    lcp_with_next: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and size of each left-diverse LCP interval."""
    stack = [(0, 0, DIVERSE)]
    for index, (lcp, left_byte) in enumerate(
        zip(lcp_with_next, left_bytes, strict=True)
    ):
        start = index
        while lcp < stack[-1][0]:
            depth, start, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = DIVERSE
            if left_byte == DIVERSE:
                yield depth, start, index - start + 1
        depth, interval_start, interval_left_byte = stack[-1]
        if lcp > depth:
            stack.append((lcp, start, left_byte))
        elif left_byte != interval_left_byte:
            stack[-1] = (depth, interval_start, DIVERSE)


def _compute_lcp_array(sorted_suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor, with a 0 at both ends of the array."""
    rows = sorted_suffixes.view(np.uint8).reshape(-1, sorted_suffixes.itemsize)
    differs = rows[1:] != rows[:-1]
    differs[:, -1] = True
    lcp = np.zeros(len(rows) + 1, np.int64)
    lcp[1:-1] = np.minimum(
        differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcp
