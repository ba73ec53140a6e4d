"""Tests for PII detection: pattern matching against reference regexes, and the CRF against brute-force enumeration.

All names, addresses, numbers and secrets in this file are synthetic test data.
"""

import hashlib
import itertools
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import rows
from weirflow.llm.crf import Crf
from weirflow.llm.pii import find_personal_data, mask_personal_data, train_tagger
from weirflow.llm.pii_examples import SPANS_TYPE, generate_examples
from weirflow.llm.pii_patterns import pattern_spans
from weirflow.llm.plans import personal_data_spans, read_corpus_table
from weirflow.session import create_literal_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_é\n0",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "4111 1111",
    "11111111",
    "+1 ",
    "0000000",
    "٣",
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in re.sub("[^0-9]", "", match)][::-1]
        luhn = sum(
            digit if position % 2 == 0 else sum(map(int, str(2 * digit)))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_examples(spark))


@pytest.fixture
def small_field():
    """Return a three-label CRF with random weights, the features of three sequences, and their lengths."""
    rng = np.random.default_rng(3)
    crf = Crf(rng.normal(size=(5, 3)), 2 * rng.normal(size=(3, 3)))
    return crf, rng.integers(5, size=(2, 9)), np.array([3, 5, 1])


def path_scores(crf, features):
    emissions = crf.emissions[features].sum(axis=0)
    transitions = crf.transitions
    paths = itertools.product(range(3), repeat=features.shape[1])
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_alphanumeric_runs_do_not_take_quadratic_time():
    start_time = time.process_time()
    assert (
        pattern_spans(
            "\n".join(
                [
                    "a" * 200_000 + "@",
                    "7" * 200_000 + ".1.1.1",
                    "1 " * 100_000,
                    "@" * 99_999,
                ]
            )
        )
        == []
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("stretch", [1, 2, 3, 5])
def test_viterbi_finds_highest_scoring_path(small_field, stretch):
    crf, features, lengths = small_field
    sequence_scores = [
        path_scores(crf, sequence)
        for sequence in np.hsplit(features, np.cumsum(lengths)[:-1])
    ]
    expected = [
        label for scores in sequence_scores for label in max(scores, key=scores.get)
    ]
    assert crf.decode(features, lengths, stretch).tolist() == expected


@pytest.mark.parametrize("stickiness", [0, 5, 500])
def test_chunked_decoding_matches_unchunked_decoding(stickiness):
    rng = np.random.default_rng(4)
    lengths = np.array([700, 1, 0, 64, 65, 16])
    crf = Crf(
        rng.normal(size=(50, 4)), rng.normal(size=(4, 4)) + stickiness * np.eye(4)
    )
    features = rng.integers(50, size=(2, lengths.sum()))
    assert (
        crf.decode(features, lengths, stretch=16)
        == crf.decode(features, lengths, stretch=700)
    ).all()


def test_forward_backward_matches_numerical_gradient(small_field):
    crf, features, lengths = small_field
    labels = np.arange(9) % 3
    boundaries = np.cumsum(lengths)[:-1]

    def compute_loss(delta):
        perturbed_crf = Crf(crf.emissions + delta[:5], crf.transitions + delta[5:])
        sequence_scores = [
            path_scores(perturbed_crf, sequence)
            for sequence in np.hsplit(features, boundaries)
        ]
        gold_paths = map(tuple, np.split(labels, boundaries))
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[gold]
            for scores, gold in zip(sequence_scores, gold_paths, strict=True)
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(24).reshape(24, 8, 3)
    ]
    assert np.vstack(crf.gradient(features, labels, lengths)).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_tagger_has_high_exact_match_rate_on_unseen_examples(spark, tagger):
    results = find_personal_data(
        generate_examples(spark, rows=500, seed=1), tagger
    ).collect()
    assert np.mean([row.tagged_spans == row.spans for row in results]) > 0.94


def test_spans_use_code_point_offsets_and_cover_end_of_long_text(spark, tagger, draw):
    texts = [*EDGE_CASE_TEXTS, "😀é Dr. Émile Tosquane, é@x a@b.example"]
    texts += [random_text(draw, 20_000) + " password=0a1b2c3d4e5f6a7b8c"]
    results = collect_by_id(
        find_personal_data(
            with_conflicting_columns(make_documents(spark, texts), "tagged_spans"),
            tagger,
        )
    )
    spans = [
        results[doc_id].pattern_spans + results[doc_id].tagged_spans
        for doc_id in range(len(texts))
    ]
    assert [
        [(kind, text[start:end]) for kind, start, end in doc_spans]
        for text, doc_spans in zip(texts, spans, strict=True)
    ] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("email", "a@b.example"), ("name", "Émile Tosquane")],
        [("secret", "0a1b2c3d4e5f6a7b8c")],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark, tagger):
    cases = {
        "to a@10.0.0.1 é or Mrs. Dovarune": "to [EMAIL] é or Mrs. [NAME]",
        None: None,
        "plain": "plain",
    }
    input_df, expected_df = (
        with_conflicting_columns(
            make_documents(spark, [(None, text) for text in texts] * 2), "masked"
        )
        for texts in (cases, cases.values())
    )
    assert rows(mask_personal_data(input_df, tagger)) == rows(expected_df)
    assert rows(mask_personal_data(make_documents(spark, []), tagger)) == []


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("text", [None, (None, 0, 4)])]]
)
def test_tagger_trained_without_valid_spans_predicts_no_spans(spark, examples):
    empty_tagger = train_tagger(
        create_literal_df(spark, examples, f"text string, spans {SPANS_TYPE}")
    )
    (row,) = find_personal_data(
        make_documents(spark, ["Dr. Tosquane, 10.0.0.1"]), empty_tagger
    ).collect()
    assert (row.pattern_spans, row.tagged_spans) == ([("ip", 14, 22)], [])


def test_sample_corpus_report_has_all_regex_matches_and_no_false_positive_names(
    spark, sample_tables
):
    results = collect_by_id(personal_data_spans(spark, sample_tables))
    for doc_id, text in rows(read_corpus_table(spark, sample_tables), "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert results[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert re.fullmatch(
            rf"{serialized_spans}(,?secret:\d+:\d+)*", results[doc_id].spans
        )
