"""Encode whole documents as token ids using a public tokenizer file."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from weirflow.llm.support.arrays import (
    Groups,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from weirflow.llm.support.texts import TextBuffer, chunks
from weirflow.llm.word_parts import WordSplitter

WORD_TOKENIZER = "word_bpe_49k.json"

_CACHE_SLOTS = 2**22
_CACHED_IDS = 2**24


@dataclass(frozen=True)
class Tokenization:
    """Settings for encoding texts as token ids.

    Attributes:
        definition: The JSON content of a ``tokenizers`` file. Serialized with tasks, so executors do not need the file.
        end_id: The token id appended to each document.
        by_word: Whether to cache ids per word. Requires a tokenizer that drops whitespace and encodes words separately.
    """

    definition: str
    end_id: int = 1
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int = 1, by_word: bool = False
    ) -> Tokenization:
        """Load a tokenizer definition from a local file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    @classmethod
    def of_words(cls, folder: str | None = None) -> Tokenization:
        """Load ``WORD_TOKENIZER`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.from_file(
            Path(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), by_word=True
        )

    def id_type(self) -> str:
        """Return the narrowest numpy dtype, uint16 or uint32, that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"


class Encoder:
    """A per-task tokenizer with a fixed-size word cache. Evicted words are tokenized again.

    If the tokenizer supports it, an uncached word is assembled from its parts, which share the word cache. Uncached
    letter runs go directly to the tokenizer's model, since normalization and pre-tokenization dominate a call's cost.
    """

    def __init__(self, config: Tokenization, id_dtype: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenization = config
        self._parts = (
            WordSplitter(self._tokenizer)
            if WordSplitter.suit(config.definition)
            else None
        )
        # Each slot stores a word's hash next to the packed span of its ids, so one memory access fetches both.
        self._slots = np.zeros((_CACHE_SLOTS, 2), np.int64)
        self._ids = np.zeros(_CACHED_IDS, id_dtype)
        self._used = 0

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, followed by the end id. Null texts are treated as empty."""
        for chunk in chunks(column):
            if self._tokenization.by_word:
                ids, counts = self._word_by_word(TextBuffer.of(column[chunk]))
            else:
                texts = column[chunk].cast(pa.binary()).to_pylist()
                ids, counts = self._tokenize(
                    [(text or b"").decode(errors="replace") for text in texts]
                )
            terminated_ids = np.insert(
                ids, np.cumsum(counts), self._tokenization.end_id
            )
            yield from np.split(terminated_ids, np.cumsum(counts + 1)[:-1])

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            itertools.chain.from_iterable(ids), self._ids.dtype
        ), np.fromiter(map(len, ids), np.int64)

    def _word_by_word(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        # Clear the cache early to avoid growing the id buffer. Texts rarely have more ids than bytes, and each id is
        # stored at most twice: once for its part and once for its word.
        if self._used + 2 * len(texts.raw) > _CACHED_IDS:
            self._slots[:], self._used = 0, 0
        return self._gather(
            *self._look_up(
                texts, self._add_from_parts if self._parts else self._add_words
            )
        )

    def _look_up(
        self, texts: TextBuffer, on_miss: Callable[[str], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id span and each text's word count. ``on_miss`` maps lines of uncached words to spans."""
        words = texts.words()
        hashes = texts.hashes(words.starts, words.lengths).view(np.int64)
        slots = hashes & (_CACHE_SLOTS - 1)
        cached_hashes, spans = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero(cached_hashes != hashes)
        miss_groups = Groups(hashes[misses])
        unique_misses = misses[miss_groups.examples]
        new_spans = on_miss(
            _join_as_lines(
                texts, words.starts[unique_misses], words.lengths[unique_misses]
            )
        )
        spans[misses] = miss_groups.spread(new_spans)
        to_cache = Groups(slots[unique_misses]).examples
        self._slots[slots[unique_misses[to_cache]]] = np.column_stack(
            [hashes[unique_misses[to_cache]], new_spans[to_cache]]
        )
        return spans, words.per_text

    def _gather(
        self, spans: np.ndarray, spans_per_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the packed spans and the token count of each text."""
        starts, counts = spans >> 32, spans & (2**32 - 1)
        return self._ids.take(concat_ranges(starts, counts)), run_sums(
            counts, lengths_to_offsets(spans_per_text)
        )

    def _add_words(self, lines: str) -> np.ndarray:
        return self._store(*self._tokenize(lines.split("\n")[:-1]))

    def _add_from_parts(self, lines: str) -> np.ndarray:
        part_spans, part_counts = self._look_up(self._parts.cut(lines), self._add_parts)
        spans = part_spans[lengths_to_offsets(part_counts)[:-1]]
        is_multipart = part_counts > 1
        spans[is_multipart] = self._store(
            *self._gather(
                part_spans[np.repeat(is_multipart, part_counts)],
                part_counts[is_multipart],
            )
        )
        return spans

    def _add_parts(self, lines: str) -> np.ndarray:
        is_letter_run, letter_runs, other_lines = self._parts.sort_out(lines)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for letter_run in letter_runs:
            ids += [token.id for token in tokenize(letter_run)]
            offsets.append(len(ids))
        spans = np.empty(len(is_letter_run), np.int64)
        spans[is_letter_run] = self._store(
            np.fromiter(ids, self._ids.dtype, len(ids)), np.diff(offsets)
        )
        spans[~is_letter_run] = self._add_words(other_lines)
        return spans

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append ids to the buffer and return each word's packed span: start in the high 32 bits, count in the low."""
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[offsets[0] : offsets[-1]], self._used = ids, offsets[-1]
        return offsets[:-1] << 32 | counts


def _join_as_lines(texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray) -> str:
    """Join the selected words into one string, with a newline after each."""
    data = texts.data[concat_ranges(starts, lengths + 1)]
    data[np.cumsum(lengths + 1) - 1] = ord("\n")
    return data.tobytes().decode(errors="replace")
