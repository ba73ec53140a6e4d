"""Contiguous UTF-8 text buffers for vectorized word splitting and hashing with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirflow.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Process texts in chunks of this size so intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_table_excluding(excluded: bytes) -> bytes:
    """Build a lookup table for ``TextBuffer.classes`` that maps excluded bytes to 0 and all others to 1."""
    return bytes(value not in excluded for value in range(256))


_NOT_SPACE = byte_table_excluding(WHITE_SPACE)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a ``TextBuffer``, with the word count per text."""

    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


class TextBuffer:
    """A buffer of concatenated, newline-terminated texts. Null texts are treated as empty.

    Attributes:
        raw: The concatenated bytes, padded with trailing newlines.
        offsets: The start offset of each text, plus a final end offset.
        lengths: The length of each text in bytes.
    """

    def __init__(self, values: Sequence[bytes], lower: bool = False) -> None:
        """Concatenate ``values``, lowercasing ASCII letters if ``lower`` is set."""
        joined = b"\n".join([*values, b"\n" * 8])
        self.raw = joined.lower() if lower else joined
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self.offsets = lengths_to_offsets(self.lengths + 1)

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> TextBuffer:
        """Build a buffer from an Arrow text column."""
        return cls(
            [value or b"" for value in column.cast(pa.large_binary()).to_pylist()],
            lower,
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def data(self) -> np.ndarray:
        """A uint8 array view of ``raw``."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def octets(self) -> np.ndarray:
        """A zero-copy view of the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, word_byte_table: bytes = _NOT_SPACE) -> WordSpans:
        """Find the maximal runs of bytes that the table maps to 1. The table must map newline to 0."""
        return self.runs_of(self.classes(word_byte_table).view(bool))

    def runs_of(self, mask: np.ndarray) -> WordSpans:
        """Find the maximal runs of True in ``mask``, which must be False at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        return WordSpans(
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        octets = self.octets
        hashes = mix64(
            (octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    octets[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.raw[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def chunks(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES, per_row: int = 16
) -> Iterator[slice]:
    """Slice a column into chunks of up to ``max_bytes``, including ``per_row`` overhead. Texts are never split."""
    return slice_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + per_row, max_bytes
    )
