"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

import hashlib
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import rows
from weirflow.llm.plans import read_corpus_table, repeated_passages
from weirflow.llm.repeats import remove_repeats, find_repeat_groups
from weirflow.llm.suffix_array import cut_excerpts, find_repeats
from weirflow.llm.support.arrays import lengths_to_offsets


def brute_force_remove_repeats(docs, length=50):
    """Yield ``(doc_id, byte count, removed spans, retained bytes)`` for each ``(doc_id, text)`` pair."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), tuple(map(tuple, spans)), np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


def collect_results(df):
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\x00", min_size=3, max_size=9),
        st.integers(1, 2),
        min_size=1,
        max_size=6,
    )
)
def test_find_repeats_returns_exactly_the_maximal_repeats_with_all_occurrences(
    text_counts,
):
    texts = list(text_counts)
    lengths = np.array([len(text) for text in text_counts])
    excerpts = cut_excerpts(
        np.frombuffer("".join(texts).encode(), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
        10,
    )
    repeats = find_repeats(
        excerpts, np.array(list(text_counts.values())), np.zeros(len(texts), bool), 3
    )
    actual = Counter(
        zip(
            repeats.excerpts,
            repeats.offsets,
            np.repeat(repeats.lengths, repeats.sizes),
            strict=True,
        )
    )

    occurrences = defaultdict(list)
    for text_index, text in enumerate(texts):
        for _, (start, end) in itertools.product(
            range(text_counts[text]), itertools.combinations(range(len(text) + 1), 2)
        ):
            before = text[start - 1 : start] or object()
            after = text[end : end + 1] or object()
            occurrences[text[start:end]].append(
                ((text_index, start, end - start), before, after)
            )
    groups = [
        [set(field) for field in zip(*matches, strict=True)]
        for substring, matches in occurrences.items()
        if len(substring) >= 3
    ]
    assert actual == Counter(
        span
        for spans, *contexts in groups
        if min(map(len, contexts)) > 1
        for span in spans
    )


@pytest.mark.parametrize(("length", "hot_anchor"), [(50, 4096), (50, 4), (17, 30)])
def test_remove_repeats_matches_brute_force_on_edge_cases(
    spark, draw, length, hot_anchor
):
    passage = random_text(draw, 60)
    long_text = random_text(draw, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage * 3,
        long_text,
        long_text[:-9] + "é",
        "a" * 300,
        "a" * 49,
        "ab" * 99,
        "\x00" * 70,
    ] * 2
    texts += [
        passage[:25],
        passage[25:50],
        passage[:49],
        passage[:50],
        "é" * 30 + "ê",
        "é" * 30 + "ë",
    ]
    substrings = [
        passage[draw.randrange(99) : draw.randrange(99, 300)] for _ in range(80)
    ]
    texts += [
        random_text(draw, 9) + substring + random_text(draw, 3)
        for substring in substrings
    ]
    texts += [
        "".join(draw.choices(["ab", "abb", "é"], [30, 1, 1], k=90)) for _ in range(40)
    ]
    duplicate_id_text = random_text(draw, 30)
    docs = [
        *zip(draw.sample(range(-500, 500), len(texts)), texts, strict=True),
        (None, passage),
        *[(2**62, duplicate_id_text)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, docs), "place", "kept", "n_bytes"
    )
    result_df = remove_repeats(docs_df, length, hot_anchor, block_bytes=100_000)
    assert collect_results(result_df) == Counter(
        brute_force_remove_repeats(docs, length)
    )


def test_repeat_group_includes_non_adjacent_occurrences(spark, draw):
    passage = random_text(draw, 20)[:50]
    texts = [f"{before}{passage}{after}" for before, after in ("AV", "BW", "CX")] + [
        f"D{passage}YE{passage}Z"
    ]
    positions = [(0, 1), (1, 1), (2, 1), (3, 1), (3, 53)]
    assert rows(find_repeat_groups(make_documents(spark, texts))) == [
        (passage.encode(), 5, 0, *position) for position in positions
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_removes_nothing_from_empty_input(spark, texts):
    assert collect_results(remove_repeats(make_documents(spark, texts))) == Counter(
        brute_force_remove_repeats(enumerate(texts))
    )


def test_repeated_passages_matches_brute_force_on_sample_corpus(spark, sample_tables):
    docs = rows(read_corpus_table(spark, sample_tables), "doc_id", "text")
    assert rows(repeated_passages(spark, sample_tables)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(docs)
    ]
