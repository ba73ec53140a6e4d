"""Tokenization and word-shape features for sequence labelling.

A token is a run of alphanumeric characters, including any of ``.-/_@+'`` between two of them. Each line is one
sequence. A token's shape encodes its character classes, the class of its first character and its length. A model's
small vocabulary of cue words provides context features for neighbouring tokens.
"""

from __future__ import annotations

import string

import numpy as np

from weirflow.llm.support.arrays import lengths_to_offsets, concat_ranges
from weirflow.llm.support.learning import HashIndex
from weirflow.llm.support.texts import TextBuffer

MAX_CUES = 511

_NUM_TEMPLATES = 14
_FEATURES_PER_TEMPLATE = 2**14
NUM_FEATURES = _NUM_TEMPLATES * _FEATURES_PER_TEMPLATE

# Each character class is one bit of the shape. Non-ASCII letters belong to the first class.
_CHAR_CLASSES = (
    string.ascii_lowercase[6:],
    "abcdef",
    string.ascii_uppercase,
    string.digits,
    "-",
    ".",
    "/",
    "_@+'",
)
_ASCII_BITS = bytes(
    sum(2**bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
    for byte in range(128)
)
_CHAR_CLASS_BITS = _ASCII_BITS + bytes([1] * 128)
_ALPHANUMERIC = 0b1111
_LOWER = 0b11
_DIGIT = 0b1000
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, 15, 19, 31], np.arange(33)
).astype(np.uint32)
_CONTEXT_RADIUS = 2


def _build_initial_classes() -> np.ndarray:
    """Build a lookup table keyed by a token's first two bytes: 2 for an uppercase initial, 3 for a digit, else 1."""
    table = np.ones((256, 256), np.uint8)
    for char in filter(str.isupper, map(chr, range(0x800))):
        first, *second = char.encode()
        table[second or slice(None), first] = 2
    table[:, ord("0") : ord("9") + 1] = 3
    return table.ravel()


_INITIAL_CLASSES = _build_initial_classes()


class Tokens:
    """The tokens in a ``TextBuffer``.

    Attributes:
        starts: The start byte offset of each token.
        ends: The exclusive end byte offset of each token.
        words: The hash of each token after ASCII lowercasing.
        per_line: The token count of each line that has at least one token.
    """

    def __init__(self, texts: TextBuffer) -> None:
        class_bits = texts.classes(_CHAR_CLASS_BITS)
        in_token = (class_bits & _ALPHANUMERIC) > 0
        in_token[1:-1] |= (class_bits[1:-1] > 0) & in_token[:-2] & in_token[2:]
        spans = texts.runs_of(in_token)
        self.starts = spans.starts
        self.ends = spans.starts + spans.lengths
        self.words = TextBuffer([texts.raw], lower=True).hashes(
            spans.starts, spans.lengths
        )
        token_counts = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(texts.data == ord("\n"))),
            prepend=0,
        )
        self.per_line = token_counts[token_counts > 0]
        self._texts = texts
        self._kinds = np.bitwise_or.reduceat(class_bits * in_token, self.starts).astype(
            np.uint32
        )

    def features(self, cues: HashIndex) -> np.ndarray:
        """Return a matrix of feature ids with one row per template and one column per token."""
        data = self._texts.data
        initial = _INITIAL_CLASSES[
            self._texts.octets[self.starts].astype(np.uint16)
        ].astype(np.uint32)
        coarse_shape = (
            initial
            | (self._kinds & _DIGIT)
            | ((self._kinds & _LOWER) > 0) * np.uint32(4)
        )
        shape = (
            (self._kinds << 6)
            | (_LENGTH_CLASSES.take(self.ends - self.starts, mode="clip") << 2)
            | initial
        )
        prev_byte = data[self.starts - 1].astype(np.uint32)
        next_byte = data[self.ends].astype(np.uint32)
        cue = np.zeros_like(shape)
        positions, cue_ids = cues.find(self.words)
        # A full stop after a cue word indicates an abbreviation or the end of a sentence.
        cue[positions] = 2 * (cue_ids + 1) + (next_byte[positions] == ord("."))

        # Pad between lines so that context beyond a line boundary reads as 0.
        padded_indices = concat_ranges(
            lengths_to_offsets(self.per_line + _CONTEXT_RADIUS)[:-1], self.per_line
        )

        def shift(values: np.ndarray, *offsets: int) -> list[np.ndarray]:
            padded = np.zeros(
                len(padded_indices) + _CONTEXT_RADIUS * (len(self.per_line) + 2),
                np.uint32,
            )
            padded[_CONTEXT_RADIUS:][padded_indices] = values
            return [
                padded[_CONTEXT_RADIUS + offset :][padded_indices] for offset in offsets
            ]

        context = [
            prev_byte,
            *shift(next_byte, -1, 0),
            *shift(coarse_shape, -1, 1),
            *shift(cue, -2, -1, 1, 2),
        ]
        feature_ids = np.stack(
            [
                shape,
                cue,
                coarse_shape,
                *shift(shape, -1, 1),
                *((feature << 4) | coarse_shape for feature in context),
            ]
        )
        feature_ids += np.arange(0, NUM_FEATURES, _FEATURES_PER_TEMPLATE, np.uint32)[
            :, None
        ]
        return feature_ids
