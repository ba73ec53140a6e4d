"""Detect and mask personally identifiable information (PII).

Fixed-format PII is matched by the regexes in ``pii_patterns``. Names, addresses, secrets and any other kinds annotated
in a small training set are detected by a linear-chain conditional random field (CRF) over word-shape features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.crf import Crf
from weirflow.llm.pii_examples import SPANS_TYPE
from weirflow.llm.pii_patterns import Span, pattern_spans
from weirflow.llm.support.arrays import Groups, lengths_to_run_ids, find_runs
from weirflow.llm.support.frames import bounded_sample, with_text_results
from weirflow.llm.support.learning import HashIndex
from weirflow.llm.support.texts import TextBuffer, byte_table_excluding
from weirflow.llm.word_shapes import NUM_FEATURES, MAX_CUES, Tokens

MAX_EXAMPLES = 5000

# Minimum number of occurrences in or near a labelled span for a word to become a cue word.
_MIN_CUE_OCCURRENCES = 8

_NO_PATTERN_BYTES = byte_table_excluding(b"@0123456789")


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII text, and label ``n`` is ``kinds[n - 1]``."""

    kinds: list[str]
    cues: HashIndex
    field: Crf


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on up to ``max_examples`` short rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points, and the end is exclusive. Null text is treated as empty, and null or incomplete spans
    are ignored. A tagger trained without any spans detects nothing.
    """
    rows = bounded_sample(
        examples.select("text", "spans"), max_examples, examples.count(), ["text"]
    ).collect()
    valid_spans = [
        [span for span in spans or () if span and None not in span] for _, spans in rows
    ]
    kinds = sorted({span.kind for spans in valid_spans for span in spans})
    texts = TextBuffer([(text or "").encode() for text, _ in rows])
    byte_labels = np.zeros(len(texts.raw), np.int64)
    for (text, _), spans, offset in zip(rows, valid_spans, texts.offsets, strict=False):
        for span in spans:
            start, end = (
                offset + len((text or "")[:position].encode())
                for position in (span.start, span.end)
            )
            byte_labels[start:end] = kinds.index(span.kind) + 1

    tokens = Tokens(texts)
    labels = byte_labels[tokens.starts]
    cues = _build_cue_dictionary(tokens.words, labels)
    return Tagger(
        kinds,
        cues,
        Crf.fit(
            tokens.features(cues),
            labels,
            tokens.per_line,
            (NUM_FEATURES, len(kinds) + 1),
        ),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` and ``tagged_spans`` columns, replacing any existing columns with those names.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Both arrays are sorted by kind, then
    start. Pattern spans of different kinds may overlap; tagged spans that overlap a pattern span are dropped.

    Each text is scanned independently and without truncation, so duplicate rows get the same spans. Null or empty text
    has no spans. Empty input returns an empty DataFrame.
    """
    schema = f"pattern_spans {SPANS_TYPE}, tagged_spans {SPANS_TYPE}"
    return with_text_results(
        docs, lambda column: _find_spans(TextBuffer.of(column), tagger), schema
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span ``find_personal_data`` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null, and other columns are unchanged.
    """

    def mask_batch(column: pa.Array) -> list[list[str | None]]:
        rows = zip(
            column.to_pylist(), *_find_spans(TextBuffer.of(column), tagger), strict=True
        )
        return [
            [
                _mask_spans(text, matched + tagged) if matched or tagged else text
                for text, matched, tagged in rows
            ]
        ]

    masked_df = with_text_results(
        docs.select("text", F.struct("*").alias("row")), mask_batch, "masked string"
    )
    return masked_df.select(
        F.col("row").withField("text", F.col("masked")).alias("row")
    ).select("row.*")


def _build_cue_dictionary(words: np.ndarray, labels: np.ndarray) -> HashIndex:
    context_indices = np.unique(np.flatnonzero(labels)[:, None] + np.arange(-2, 2))
    words = words[
        context_indices[(context_indices >= 0) & (context_indices < len(words))]
    ]
    word_groups = Groups(words)
    top_groups = np.argsort(-word_groups.sizes, kind="stable")[:MAX_CUES]
    return HashIndex(
        words[
            word_groups.examples[
                top_groups[word_groups.sizes[top_groups] >= _MIN_CUE_OCCURRENCES]
            ]
        ]
    )


def _find_spans(
    texts: TextBuffer, tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    regex_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    tagged_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    continuation_offsets = np.flatnonzero((texts.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> list[int]:
        return (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()

    row_offsets = to_char_offsets(texts.offsets)
    regex_mask = np.zeros(len(texts.raw), bool)
    for row in np.unique(
        texts.owners(np.flatnonzero(texts.classes(_NO_PATTERN_BYTES) == 0))
    ):
        regex_spans[row] = pattern_spans(
            texts.raw[texts.offsets[row] : texts.offsets[row + 1]].decode(
                errors="replace"
            )
        )
        for _, start, end in regex_spans[row]:
            regex_mask[row_offsets[row] + start : row_offsets[row] + end] = True

    labels, starts, ends = _tag(texts, tagger)
    rows = texts.owners(starts)
    for label, row, start, end in zip(
        labels, rows, to_char_offsets(starts), to_char_offsets(ends), strict=True
    ):
        if not regex_mask[start:end].any():
            tagged_spans[row].append(
                (
                    tagger.kinds[label - 1],
                    start - row_offsets[row],
                    end - row_offsets[row],
                )
            )
    return regex_spans, [sorted(spans) for spans in tagged_spans]


def _tag(
    texts: TextBuffer, tagger: Tagger
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the label and byte range of each run of tokens with the same PII label within a line."""
    tokens = Tokens(texts)
    labels = tagger.field.decode(tokens.features(tagger.cues), tokens.per_line)
    first_tokens, run_lengths = find_runs(
        lengths_to_run_ids(tokens.per_line) * (len(tagger.kinds) + 1) + labels
    )
    is_pii = labels[first_tokens] > 0
    first_tokens, last_tokens = (
        first_tokens[is_pii],
        (first_tokens + run_lengths - 1)[is_pii],
    )
    return labels[first_tokens], tokens.starts[first_tokens], tokens.ends[last_tokens]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    def iter_segments() -> Iterator[str]:
        cursor = 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                yield f"{text[cursor:start]}[{kind.upper()}]"
            cursor = max(cursor, end)
        yield text[cursor:]

    return "".join(iter_segments())
