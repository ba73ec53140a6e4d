"""Split words at pre-tokenizer boundaries so that ``Word,`` and ``(word)`` reuse the cached ids of ``word``."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from weirflow.llm.support.texts import TextBuffer

# The normalizers and pre-tokenizers for which splitting is known to preserve token ids.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Character classes. _BOUND marks context-dependent characters, whose handling can depend on their neighbours.
_UNSEEN, _END, _LETTER, _DIGIT, _SIGN, _BOUND = range(6)

# Apart from combining marks, these are the only BMP characters that compose with the preceding character.
_HANGUL_JAMO = range(0x1100, 0x1200)
_BMP_SIZE = 2**16

# The model's byte-level alphabet. Printable bytes map to themselves, the rest to consecutive code points from 256.
_PRINTABLE = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
_ALPHABET = np.where(_PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)).astype(
    "<u4"
)


class WordSplitter:
    """Splits words into runs of lowercase letters, runs of punctuation or symbols, and single digits.

    Each character's class and lowercase form come from probing the tokenizer. Words containing a combining mark, an
    apostrophe, the first character of an added token or any other context-dependent character are left unchanged.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._openers = {
            text[0]
            for text in ("'", *added_tokens, *map(self._normalize, added_tokens))
        }
        self._kinds = np.full(_BMP_SIZE + 1, _UNSEEN, np.uint8)
        self._kinds[ord("\n")], self._kinds[_BMP_SIZE] = _END, _BOUND
        self._lower = np.arange(_BMP_SIZE + 1, dtype="<u4")

    @staticmethod
    def suit(definition: str) -> bool:
        """Check whether splitting words is known to preserve token ids for this JSON tokenizer definition."""
        config = json.loads(definition)
        return (config.get("normalizer"), config.get("pre_tokenizer")) == (
            {"type": "Sequence", "normalizers": _NORMALIZERS},
            {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS},
        )

    def cut(self, lines: str) -> TextBuffer:
        """Split each word, given one per line, into a text of space-separated parts with the same token ids."""
        codes, classes, line_max_class = self._characters(lines)
        is_splittable = line_max_class < _BOUND
        prev_class = classes[:-1]
        next_class = classes[1:]
        codes = np.where(is_splittable, self._lower.take(codes, mode="clip"), codes)
        is_boundary = (
            is_splittable[1:]
            & (prev_class != _END)
            & (next_class != _END)
            & ((prev_class != next_class) | (next_class == _DIGIT))
        )
        return TextBuffer(
            _decode_code_points(
                np.insert(codes, np.flatnonzero(is_boundary) + 1, ord(" "))
            )
            .encode()
            .splitlines()
        )

    def sort_out(self, lines: str) -> tuple[np.ndarray, list[str], str]:
        """Given one part per line, return a letter-run mask, those runs in the byte-level alphabet, and the rest."""
        codes, classes, line_max_class = self._characters(lines)
        in_letter_run = line_max_class == _LETTER
        encoded = _decode_code_points(
            _ALPHABET.take(
                np.frombuffer(
                    _decode_code_points(codes[in_letter_run]).encode(), np.uint8
                )
            )
        )
        return (
            in_letter_run[classes == _END],
            encoded.split(chr(_ALPHABET[ord("\n")]))[:-1],
            _decode_code_points(codes[~in_letter_run]),
        )

    def _characters(self, lines: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each character's code point, its class, and the maximum class in its line."""
        codes = np.frombuffer(lines.encode("utf-32-le"), "<u4")
        for code in np.unique(
            codes[self._kinds.take(codes, mode="clip") == _UNSEEN]
        ).tolist():
            self._kinds[code], self._lower[code] = self._examine(chr(code))
        classes = self._kinds.take(codes, mode="clip")
        starts = np.flatnonzero(np.roll(classes == _END, 1))
        return (
            codes,
            classes,
            np.repeat(
                np.maximum.reduceat(classes, starts), np.diff(starts, append=len(codes))
            ),
        )

    def _examine(self, character: str) -> tuple[int, int]:
        """Return a character's class and the code point of its lowercase form."""
        lower = self._normalize(character)
        if (
            unicodedata.category(character)[0] not in "LNPS"
            or ord(character) in _HANGUL_JAMO
            or len(lower) != 1
            or self._normalize(lower) != lower
            or self._openers & {character, lower}
            or ord(lower) >= _BMP_SIZE
        ):
            return _BOUND, ord(character)
        if len(self._split(f"a{lower}")) == 1:
            return _LETTER, ord(lower)
        return _SIGN if len(self._split(f"!{lower}")) == 1 else _DIGIT, ord(lower)


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")
