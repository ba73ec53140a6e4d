"""Find and remove duplicate substrings across documents using a distributed suffix array.

Every window of ``min_length`` bytes has an *anchor* (a minimizer): the substring of about half that length with the
smallest hash. Identical windows have the same anchor, so the suffix array can be partitioned by anchor without missing
a repeat. Consecutive windows usually share an anchor and are shuffled together as a single *excerpt*.

1. Count anchors across the corpus and drop excerpts whose anchor occurs only once.
2. Deduplicate the remaining excerpts within each block of documents and send them to their anchor's shard.
3. Build a suffix array on each shard and find all occurrences of the maximal repeats.
4. Return the repeats to the blocks and map them to document offsets.

Hashes are used only for partitioning. String equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirflow.llm.suffix_array import cut_excerpts, find_repeats
from weirflow.llm.support.arrays import (
    GOLDEN_GAMMA,
    Groups,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_weight,
    concat_ranges,
)
from weirflow.llm.support.blocks import (
    BLOCK_BYTES,
    BlockLayout,
    Entries,
    PacketSchema,
    plan_blocks,
    lookup_frequencies,
    select_ids_and_texts,
)
from weirflow.llm.support.texts import TextBuffer

MIN_LENGTH = 50

# To limit skew, anchors with at least this many occurrences have each window sharded by its own content hash.
HOT_ANCHOR_THRESHOLD = 4096

_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
_EXCERPT_BATCH_SIZE = 2**14
_MATCH_PACKET = PacketSchema(
    slot="u4", offset="u1", length="u1", first_doc_id="i8", occurrences="i8"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the merged byte ranges, as ``start`` and
    exclusive ``end``) and ``kept`` (the remaining bytes; a removal may split a UTF-8 character).

    Matching runs on the original input, and the first document containing a passage keeps all its own occurrences.
    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Texts are never truncated, other columns are ignored, and empty input produces an
    empty result.
    """
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    return _run_search(
        docs,
        _RepeatSearch(min_length, hot_anchor),
        block_bytes,
        _remove_occurrences,
        schema,
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes, within and across documents.

    Returns one row per occurrence: ``repeat`` (the repeated bytes, used as the group key), the group's
    ``n_occurrences`` and ``first_doc_id``, and the occurrence's ``doc_id`` and ``start`` byte offset. Repeats are
    maximal only within their excerpts, so a long passage is reported as a chain of overlapping groups. Nulls and
    duplicate ids are handled as in ``remove_repeats``.
    """
    schema = "repeat binary, n_occurrences bigint, first_doc_id bigint, doc_id bigint, start bigint"
    return _run_search(
        docs,
        _RepeatSearch(min_length, hot_anchor),
        block_bytes,
        _list_occurrences,
        schema,
    )


class _Block:
    """The document ids and texts of one block."""

    def __init__(self, rows: pa.Table) -> None:
        self.id_column = rows["doc_id"]
        self.ids = self.id_column.fill_null(0).to_numpy()
        self.texts = TextBuffer.of(rows["text"])


@dataclass(frozen=True)
class _Occurrences:
    """Byte ranges of the repeats in a block, with the first document id and size of each repeat's group."""

    starts: np.ndarray
    lengths: np.ndarray
    first_doc_ids: np.ndarray
    group_sizes: np.ndarray


@dataclass(frozen=True)
class _Candidates:
    """A block's excerpts whose anchors occur more than once, deduplicated and split into *pieces* for the shuffle.

    A piece is a whole excerpt, or a single window if the excerpt's anchor is a hot key.

    Attributes:
        starts: Byte offset of each excerpt in the block.
        copies: The excerpts, grouped by content.
        origins: Index of each piece's group in ``copies``.
        shifts: Offset of each piece within its excerpt.
        routes: Hash that determines each piece's shard.
        pieces: Bytes of each piece.
    """

    starts: np.ndarray
    copies: Groups
    origins: np.ndarray
    shifts: np.ndarray
    routes: np.ndarray
    pieces: np.ndarray


class _RepeatSearch:
    """The block-side and shard-side stages of the repeat search."""

    def __init__(self, min_length: int, hot_anchor: int) -> None:
        if not 16 <= min_length <= 160:
            raise ValueError("min_length must be from 16 to 160 bytes")
        self._min_length = min_length
        self._hot_anchor = hot_anchor
        self._anchor_length = min_length // 16 * 8
        self._width = 2 * min_length - self._anchor_length + 1
        self.packets = PacketSchema(
            excerpt=f"S{self._width}",
            anchor="u4",
            slot="u4",
            first_doc_id="i8",
            copies="u4",
        )

    def anchors(self, rows: pa.Table) -> np.ndarray:
        """Return the anchor hash of each excerpt in a block."""
        return self._excerpts(_Block(rows))[2]

    def send(self, layout: BlockLayout, rows: pa.Table, received: pa.Table) -> Entries:
        """Build one shuffle entry per distinct piece in a block. ``slot`` is the piece's rank within the block."""
        block = _Block(rows)
        candidates = self._candidates(block, received)
        first_doc_ids = candidates.copies.reduce(
            np.minimum, block.ids[block.texts.owners(candidates.starts)]
        )
        by_piece = Groups(candidates.pieces)
        return {
            "to": layout.shards(candidates.routes[by_piece.examples]),
            "excerpt": candidates.pieces[by_piece.examples],
            "anchor": candidates.routes[by_piece.examples],
            "slot": np.arange(len(by_piece.sizes)),
            "first_doc_id": by_piece.reduce(
                np.minimum, first_doc_ids[candidates.origins]
            ),
            "copies": by_piece.reduce(
                np.add, candidates.copies.sizes[candidates.origins]
            ),
        }

    def answer(self, received: pa.Table) -> Entries:
        """Find the repeats among a shard's excerpts and address the matches to the source blocks."""
        requests = self.packets.unpack(received)
        by_anchor = Groups(requests.anchor)
        parts = [
            self._among(requests, by_anchor.members(batch)[0])
            for batch in slice_by_weight(by_anchor.sizes, _EXCERPT_BATCH_SIZE)
        ]
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    def locate(self, block: _Block, received: pa.Table) -> _Occurrences:
        """Map each match returned by the shards to every copy of its excerpt in the block."""
        candidates = self._candidates(block, received)
        matches = _MATCH_PACKET.unpack(received)
        piece_indices, match_per_piece = Groups(candidates.pieces).members(matches.slot)
        copy_indices, piece_per_copy = candidates.copies.members(
            candidates.origins[piece_indices]
        )
        match_per_copy = match_per_piece[piece_per_copy]
        return _Occurrences(
            candidates.starts[copy_indices]
            + (candidates.shifts[piece_indices] + matches.offset[match_per_piece])[
                piece_per_copy
            ],
            matches.length[match_per_copy],
            matches.first_doc_id[match_per_copy],
            matches.occurrences[match_per_copy],
        )

    def _among(self, requests: SimpleNamespace, indices: np.ndarray) -> Entries:
        """Find the matches for a batch of anchors. ``indices`` must cover all entries of those anchors."""
        by_excerpt = Groups(requests.excerpt[indices])
        distinct = indices[by_excerpt.examples]
        copy_counts = by_excerpt.reduce(
            np.add, requests.copies[indices].astype(np.int64)
        )
        first_doc_ids = by_excerpt.reduce(np.minimum, requests.first_doc_id[indices])
        by_anchor = Groups(requests.anchor[distinct])
        repeats = find_repeats(
            requests.excerpt[distinct],
            copy_counts,
            by_anchor.spread(by_anchor.sizes == 1),
            self._min_length,
        )

        matched_entries, occurrence_indices = by_excerpt.members(repeats.excerpts)
        group_ids = lengths_to_run_ids(repeats.sizes)[occurrence_indices]
        group_starts = lengths_to_offsets(repeats.sizes)[:-1]
        return {
            "to": requests.sender[indices[matched_entries]],
            "slot": requests.slot[indices[matched_entries]],
            "offset": repeats.offsets.astype(np.uint8)[occurrence_indices],
            "length": repeats.lengths.astype(np.uint8)[group_ids],
            "first_doc_id": np.minimum.reduceat(
                first_doc_ids[repeats.excerpts], group_starts
            )[group_ids],
            "occurrences": np.add.reduceat(copy_counts[repeats.excerpts], group_starts)[
                group_ids
            ],
        }

    def _candidates(self, block: _Block, received: pa.Table) -> _Candidates:
        starts, window_counts, anchors = self._excerpts(block)
        frequencies = lookup_frequencies(anchors, received)
        repeated = np.flatnonzero(frequencies > 1)
        lengths = window_counts + self._min_length - 1
        by_excerpt = Groups(
            cut_excerpts(
                block.texts.data, starts[repeated], lengths[repeated], self._width
            )
        )

        distinct = repeated[by_excerpt.examples]
        piece_counts = np.where(
            frequencies[distinct] >= self._hot_anchor, window_counts[distinct], 1
        )
        group_ids = lengths_to_run_ids(piece_counts)
        piece_offsets = concat_ranges(0, piece_counts)
        excerpt_ids = distinct[group_ids]
        is_hot = frequencies[excerpt_ids] >= self._hot_anchor
        shard_keys = anchors[excerpt_ids]
        piece_starts = starts[excerpt_ids] + piece_offsets
        lengths = np.where(is_hot, self._min_length, lengths[excerpt_ids])
        shard_keys[is_hot] = block.texts.hashes(piece_starts[is_hot], lengths[is_hot])
        pieces = cut_excerpts(block.texts.data, piece_starts, lengths, self._width)
        return _Candidates(
            starts[repeated], by_excerpt, group_ids, piece_offsets, shard_keys, pieces
        )

    def _excerpts(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor hash of each run of same-anchor windows within a document."""
        texts = block.texts
        total_windows = int(texts.offsets[-1]) - self._min_length
        if total_windows <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        changes = [
            self._anchor_changes(texts, batch_start, total_windows)
            for batch_start in range(0, total_windows, _WINDOW_BATCH_SIZE)
        ]
        starts, anchors = (np.concatenate(part) for part in zip(*changes, strict=True))
        stops = np.append(starts[1:], total_windows)
        doc_indices = texts.owners(stops - 1)
        starts = np.maximum(starts, texts.offsets[doc_indices])
        window_counts = (
            np.minimum(stops, texts.offsets[doc_indices + 1] - self._min_length)
            - starts
        )
        is_valid = (window_counts > 0) & block.id_column.is_valid().to_numpy()[
            doc_indices
        ]
        return starts[is_valid], window_counts[is_valid], mix64(anchors[is_valid])

    def _anchor_changes(
        self, texts: TextBuffer, batch_start: int, total_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in a batch of windows where the anchor changes, and the new anchor hashes."""
        scan_start = max(batch_start - 1, 0)
        stop = min(batch_start + _WINDOW_BATCH_SIZE, total_windows)
        octets = texts.octets[scan_start : stop + self._min_length - 8] * GOLDEN_GAMMA
        octets ^= octets >> 32
        n_hashes = len(octets) - self._anchor_length + 8
        hashes = np.zeros(n_hashes, np.uint64)
        for shift in range(0, self._anchor_length, 8):
            hashes += octets[shift : shift + n_hashes]
            hashes *= GOLDEN_GAMMA

        # Pack the position into the low bits so the sliding-window minimum picks the leftmost hash on ties.
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(n_hashes, dtype=np.uint64)
        covered = 1
        hashes_per_window = self._min_length - self._anchor_length + 1
        while step := min(covered, hashes_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        changed = np.flatnonzero(
            np.concatenate([[batch_start == 0], minimizers[1:] != minimizers[:-1]])
        )
        return scan_start + changed, hashes[minimizers[changed] & _POSITION_MASK]


def _run_search(
    docs: DataFrame,
    search: _RepeatSearch,
    block_bytes: int,
    build_output: Callable[[_Block, _Occurrences], pa.Table],
    schema: str,
) -> DataFrame:
    """Build a single query plan in which all three block-side stages reuse the same shuffle of the texts."""
    docs = select_ids_and_texts(docs)
    layout = plan_blocks(docs, block_bytes)
    partitioned_docs = layout.deal(docs)

    def finalize_block(rows: pa.Table, received: pa.Table) -> pa.Table:
        block = _Block(rows)
        return build_output(block, search.locate(block, received))

    frequencies = layout.frequencies(partitioned_docs, search.anchors)
    requests = layout.send(
        partial(search.send, layout), search.packets, partitioned_docs, frequencies
    )
    matches = layout.send(search.answer, _MATCH_PACKET, requests)
    return layout.each(
        finalize_block,
        schema,
        partitioned_docs,
        matches.unionByName(frequencies, allowMissingColumns=True),
    )


def _remove_occurrences(block: _Block, found: _Occurrences) -> pa.Table:
    texts = block.texts
    duplicates = np.flatnonzero(
        found.first_doc_ids < block.ids[texts.owners(found.starts)]
    )
    starts, ends = _merge_intervals(
        found.starts[duplicates], found.starts[duplicates] + found.lengths[duplicates]
    )
    doc_indices = texts.owners(starts)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[doc_indices], ends - texts.offsets[doc_indices]],
        ["start", "end"],
    )

    is_boundary = np.zeros(len(texts.raw), bool)
    is_boundary[starts] = is_boundary[ends] = True
    drop_mask = np.logical_xor.accumulate(is_boundary)
    drop_mask[texts.offsets[1:] - 1] = True
    kept_offsets = lengths_to_offsets(
        texts.lengths
        - np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    )
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(texts.data[~drop_mask])]
    return pa.table(
        {
            "doc_id": block.id_column,
            "n_bytes": texts.lengths,
            "removed": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(texts))
            ),
            "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            ),
        }
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _list_occurrences(block: _Block, found: _Occurrences) -> pa.Table:
    doc_indices = block.texts.owners(found.starts)
    spans = zip(
        found.starts.tolist(), (found.starts + found.lengths).tolist(), strict=True
    )
    return pa.table(
        {
            "repeat": pa.array(
                [block.texts.raw[start:end] for start, end in spans], pa.binary()
            ),
            "n_occurrences": found.group_sizes,
            "first_doc_id": found.first_doc_ids,
            "doc_id": block.ids[doc_indices],
            "start": found.starts - block.texts.offsets[doc_indices],
        }
    )
