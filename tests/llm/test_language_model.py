"""Tests for the GRU language model: numerical gradient checks, reference counts and held-out evaluation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    ascii_lower,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import rows
from weirflow.llm import gru, language_model
from weirflow.llm.gru import Gru, GruShape
from weirflow.llm.language_model import score_documents, train_language_model
from weirflow.llm.plans import document_likelihoods
from weirflow.llm.support import blocks

SHAPE = GruShape(hidden=3, classes=3, end=0)


@pytest.fixture
def network():
    return Gru(
        SHAPE, np.random.default_rng(0).normal(size=sum(map(math.prod, SHAPE.parts())))
    )


def test_backpropagation_matches_numerical_gradient(network):
    rng = np.random.default_rng(1)
    window = *rng.integers(9, size=(2, 6, 4)), rng.normal(size=(3, 4))

    def compute_loss(delta):
        return Gru(SHAPE, network.weights + delta).backpropagate(*window)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.backpropagate(*window)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_factored_output_probabilities_sum_to_one(network):
    texts = np.array([[4, 7, symbol, 0] for symbol in range(9)])
    assert np.exp(
        network.log_probabilities(texts.ravel(), np.full(9, 4))[2::4]
    ).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    text = np.append(np.random.default_rng(2).integers(1, 9, 60), 0)
    single_window_loss = network.backpropagate(
        np.roll(text, 1)[:, None], text[:, None], np.zeros((3, 1))
    )[0]
    monkeypatch.setattr(gru, "_PREDICTIONS_AT_ONCE", 7)
    batch_log_probs = network.log_probabilities(
        np.concatenate([[5, 0], text, [0]]), np.array([2, 61, 1])
    )
    assert -batch_log_probs[2:-1].mean() == pytest.approx(single_window_loss)


@pytest.mark.parametrize("max_direct", [1000, 2])
def test_edge_case_counts_and_base_scores_match_reference(
    spark, draw, monkeypatch, max_direct
):
    monkeypatch.setattr(blocks, "MAX_DIRECT", max_direct)
    texts = [
        *EDGE_CASE_TEXTS,
        "The the THE end",
        random_text(draw, 9000, "abc"),
        "never seen",
        "the unseen END",
    ]
    train_docs = [*enumerate(texts[:-2]), (3, "x"), (None, "x")]
    model = train_language_model(
        with_conflicting_columns(make_documents(spark, train_docs), "place", "token")
    )
    scored = collect_by_id(
        score_documents(
            with_conflicting_columns(
                make_documents(spark, [*texts, (None, "x")]), "score"
            ),
            model,
            10_000,
        )
    )

    counts = Counter(
        token
        for _, text in train_docs
        for token in [*split_words(ascii_lower(text)), None]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, text in [*enumerate(texts), (None, "x")]:
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert scored[doc_id][1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score),
        )
        assert -math.inf < scored[doc_id].score < 0


def test_token_counts_use_native_spark_aggregation_and_join(spark, monkeypatch, capsys):
    def explain_and_return(df, _):
        df.explain()
        return df

    monkeypatch.setattr(language_model, "keep_result", explain_and_return)
    docs = make_documents(spark, ["a b a", "b c"])
    model = train_language_model(docs)
    assert re.search(r"Aggregate\(keys?=\[token#.*sum\(times#", capsys.readouterr().out)
    score_documents(docs, model).explain()
    assert re.search(r"Join \[token#", capsys.readouterr().out)


def test_symbol_frequencies_match_smoothed_word_counts(spark, draw):
    text = random_text(draw, 3000, "abcde")
    alphabet = train_language_model(make_documents(spark, [text]), classes=17).alphabet
    counts = Counter(text.split())
    symbols = alphabet.symbols(
        *language_model._hash_tokens(pa.array([" ".join(counts)]))[:2]
    )
    smoothed_counts = np.bincount(symbols, np.array([*counts.values(), 1]) + 1, 17**2)
    assert Counter(alphabet.frequencies - smoothed_counts) == {0: 17**2 - 256, 1: 256}


def test_model_learns_word_order_unlike_unigram_baseline(spark, draw):
    def random_phrases(count):
        return " ".join(
            draw.choice(["red fox runs", "old owl sleeps", "wet dog barks"])
            for _ in range(count)
        )

    model = train_language_model(
        make_documents(spark, [random_phrases(20) for _ in range(200)])
    )
    unseen = random_phrases(20)
    scored = collect_by_id(
        score_documents(
            make_documents(spark, [unseen, " ".join(draw.sample(unseen.split(), 60))]),
            model,
        )
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[0].base_score / 2 > scored[1].score


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents(spark, []))
    assert rows(score_documents(make_documents(spark, []), model)) == []
    (row,) = score_documents(make_documents(spark, ["a b"]), model).collect()
    assert row[1:4] == (3, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(1 / 257), abs=0.1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, larger_tables):
    held_out_df = document_likelihoods(spark, larger_tables).filter("held_out")
    score, base_score, n_tokens = np.sum(
        rows(held_out_df, "score", "base_score", "n_tokens"), axis=0
    )
    assert (score - base_score) / n_tokens > 0.15
