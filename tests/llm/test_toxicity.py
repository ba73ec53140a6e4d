"""Tests for the toxicity classifier on held-out documents and neutral mentions of identity groups.

The toxic sentences are synthetic test data.
"""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import rows
from weirflow.llm.identity_terms import IdentityTermSwapper
from weirflow.llm.plans import read_corpus_table, toxicity_scores
from weirflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from weirflow.session import create_literal_df


def make_labels(spark, data):
    return create_literal_df(spark, data, "doc_id bigint, toxic int")


def scores(spark, model, texts):
    return [
        score
        for _, score in rows(
            score_toxicity(make_documents(spark, texts), model), "doc_id", "score"
        )
    ]


@pytest.fixture
def biased_corpus(spark, draw):
    """Return documents and labels where one identity term appears in every toxic document and no others."""
    toxic_texts = [
        f"{random_text(draw, 4)} elderly people are {draw.choice(['fools', 'idiots', 'clowns'])}"
        for _ in range(60)
    ]
    clean_texts = [
        f"{random_text(draw, 4)} some people are {draw.choice(['here', 'late', 'kind'])}"
        for _ in range(180)
    ]
    return make_documents(spark, toxic_texts + clean_texts), make_labels(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(240)]
    )


def test_swapper_replaces_one_whole_term_in_one_sentence():
    pairs = IdentityTermSwapper([("man", "woman"), ("alone",)]).pairs(
        "Many came alone. A Man met a man of Oman! A man left"
    )
    assert list(pairs) == [(" a man met a man of oman", " a woman met a woman of oman")]


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased_corpus
):
    texts = [
        "elderly people are welcome",
        "deaf people are welcome",
        "elderly people are idiots",
        "you IDIOTS!",
    ]
    baseline_scores = scores(
        spark, train_toxicity(*biased_corpus, TrainingConfig(fairness=0)), texts
    )
    debiased_scores = scores(spark, train_toxicity(*biased_corpus), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
    assert debiased_scores[0] < 0.1 < 0.9 < min(debiased_scores[2:])


def test_handles_edge_case_documents_and_labels(spark, biased_corpus, draw):
    docs_df, labels_df = biased_corpus
    edge_case_labels_df = make_labels(
        spark, [(None, 1), (5, None), (6, 7), (9999, 1), (300, 1), (300, 1), (301, 0)]
    )
    train_df = with_conflicting_columns(
        docs_df.union(make_documents(spark, [(300, None), (301, "")])),
        "toxic",
        "family",
    )
    model = train_toxicity(
        train_df, labels_df.union(edge_case_labels_df), TrainingConfig(max_examples=200)
    )

    long_text = random_text(draw, 30_000, "xyz")
    *edge_case_scores, clean_score, toxic_suffix_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " idiots" * 300]
    )
    assert set(edge_case_scores) == {clean_score}
    assert 0 < clean_score < 0.1 < 0.5 < toxic_suffix_score
    input_df = with_conflicting_columns(
        make_documents(spark, [(1, "fools"), (2, None), (2, None), (None, "kind")]),
        "score",
        "predicted",
    )
    assert rows(drop_toxic(input_df, model)) == [
        row for row in rows(input_df) if row[0] != 1
    ]


@pytest.mark.parametrize("known", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, known):
    model = train_toxicity(
        make_documents(spark, ["some words"] * len(known)), make_labels(spark, known)
    )
    assert rows(
        score_toxicity(make_documents(spark, ["idiots", None]), model), "predicted"
    ) == [(0,), (0,)]
    assert rows(score_toxicity(make_documents(spark, []), model)) == []


def test_held_out_error_rates_are_within_bounds(spark, larger_tables):
    labelled_df = toxicity_scores(spark, larger_tables).join(
        read_corpus_table(spark, larger_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(labelled_df.filter("held_out"), "toxic", "predicted")
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
