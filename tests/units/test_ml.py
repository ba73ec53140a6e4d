"""Tests for training utilities: row validation, train/test splits, category indexing, moments and metrics."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.support.exact import pairwise_roc_auc
from tests.support.results import rows, read_parquet_rows
from weirflow.ml.categories import fit_indexer
from weirflow.ml.datasets import quarantine_invalid_rows, with_random_split
from weirflow.ml.metrics import roc_summary, threshold_counts
from weirflow.ml.moments import compute_moments
from weirflow.ml.tuning import PARAM_GRID, GridSearchResult, Hyperparameters
from weirflow.session import create_literal_df
from weirflow.stores.models import load_model, save_model


def test_quarantine_writes_and_counts_invalid_rows(spark, output):
    result = quarantine_invalid_rows(spark.range(10), F.col("id") > 2, output)
    assert result.usable.count() == 7
    assert result.set_aside_count == 3
    assert read_parquet_rows(spark, result.set_aside_folder) == [(0,), (1,), (2,)]


def test_split_assignment_is_independent_of_other_rows(spark):
    df = spark.range(2000).toDF("row_id")
    assignments = set(rows(with_random_split(df)))
    assert (
        set(rows(with_random_split(df.filter("row_id > 700").repartition(5))))
        < assignments
    )
    assert set(rows(with_random_split(df, seed=1))) != assignments


def test_saved_indexer_orders_labels_by_frequency_then_code_point(spark, output):
    schema = "city string, country string"
    train_df = create_literal_df(
        spark,
        [(city, None) for city in ["b", "b", "😀", "～", "", None, None, None]],
        schema,
    )
    save_model(spark, PipelineModel([fit_indexer(train_df, train_df.columns)]), output)

    test_df = create_literal_df(
        spark, [(city, "x") for city in [None, "", "B", "b", "～", "😀"]], schema
    )
    indexed_df = load_model(spark, output).transform(test_df)
    expected = [
        (None, 4, 0),
        ("", 1, 0),
        ("B", 4, 0),
        ("b", 0, 0),
        ("～", 2, 0),
        ("😀", 3, 0),
    ]
    assert rows(indexed_df, "city", "city_index", "country_index") == expected


@pytest.mark.parametrize(
    "setting",
    [
        Hyperparameters(),
        Hyperparameters(5.0, False, 0.0),
        Hyperparameters(5.0, True, 0.5),
    ],
)
def test_fit_from_moments_matches_fit_on_full_dataset(spark, setting):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)) * [1, 1000, 10] + [
        0,
        0,
        2000,
    ]
    data = np.column_stack([features, features @ [3, 0.02, -1] + rng.normal(size=400)])
    df = create_literal_df(
        spark, data.tolist(), "a double, b double, c double, label double"
    )
    first, second = compute_moments(df, df.columns, F.col("a") > 0).values()
    assert (first + second).count == 400

    assembler = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    regression = LinearRegression(solver="normal", tol=1e-12, **setting.as_params())
    full_model, moments_model = (
        regression.fit(assembler.transform(train_df))
        for train_df in (df, (first + second).stand_ins(spark))
    )
    assert [*moments_model.coefficients, moments_model.intercept] == pytest.approx(
        [*full_model.coefficients, full_model.intercept], rel=1e-5
    )


def test_roc_auc_gives_ties_half_credit_and_is_null_for_single_class(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    labels = [rng.randrange(2) for _ in range(300)]
    scores = [
        rng.choice([7.0, float(rng.randrange(20) + 3 * label)]) for label in labels
    ]
    data = [*zip(["mixed"] * 300, scores, labels, strict=True), ("pure", 1.0, 1)]
    summary_df = roc_summary(
        create_literal_df(spark, data, "kind string, score double, label int"),
        "score",
        by=["kind"],
    )
    assert rows(summary_df, "kind", "auc") == [
        ("mixed", pytest.approx(pairwise_roc_auc(scores, labels))),
        ("pure", None),
    ]


def test_probability_equal_to_threshold_is_not_predicted_positive(spark):
    probs = [0.0, 0.07, 0.29, np.nextafter(0.29, 1).item(), 0.5, 0.555, 1.0]
    counts_df = threshold_counts(
        create_literal_df(
            spark, [(prob, 1) for prob in probs], "probability double, label int"
        )
    )
    expected = [
        (percent, sum(prob > percent / 100 for prob in probs)) for percent in range(101)
    ]
    assert rows(counts_df, "threshold_percent", "true_positives") == expected


def test_grid_search_without_scores_falls_back_to_default_hyperparameters():
    assert (
        GridSearchResult("auc", dict.fromkeys(PARAM_GRID), larger_is_better=True).best
        == Hyperparameters()
    )
    assert (
        GridSearchResult(
            "rmse",
            {PARAM_GRID[0]: None, PARAM_GRID[1]: 2.0, PARAM_GRID[2]: 1.0},
            larger_is_better=False,
        ).best
        == PARAM_GRID[2]
    )
