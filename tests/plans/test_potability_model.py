"""Tests for the potability model against an exact logistic regression solution."""

import logging

import numpy as np
import pandas as pd
import pytest

from tests.support import exact
from tests.support.results import rows, sql_rows
from weirflow.ml.tuning import PARAM_GRID
from weirflow.ml.water import FILL_VALUES, MEASUREMENTS
from weirflow.plans import sql_parts, water
from weirflow.schemas import WATER_SCHEMA
from weirflow.sources.tables import table_path

# Maximum absolute difference between fitted and reference probabilities.
TOLERANCE = 0.005


@pytest.fixture(params=["larger_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def samples(data_dir):
    return exact.load_valid_samples(data_dir)


@pytest.fixture
def model(samples):
    return exact.ReferenceLogisticRegression(samples[samples.is_training])


def assert_confusion_counts_match(counts, threshold, model, samples):
    """Check test-set ``counts`` (positives, negatives, true positives, false positives) against the reference model."""
    test = samples[~samples.is_training]
    for label, total, predicted_positives in [
        (1, counts[0], counts[2]),
        (0, counts[1], counts[3]),
    ]:
        probabilities = model.probability(test[test.potability == label])
        assert total == len(probabilities)
        assert (
            (probabilities > threshold + TOLERANCE).sum()
            <= predicted_positives
            <= (probabilities > threshold - TOLERANCE).sum()
        )


def test_training_scores_every_valid_sample(spark, data_dir, samples, model):
    actual = rows(water.potability_train(spark, data_dir))
    splits = np.where(samples.is_training, "train", "test")
    assert [row[:3] for row in actual] == list(
        zip(samples.row_id, splits, samples.potability, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(
        model.probability(samples), abs=TOLERANCE
    )
    assert all(
        prediction == (probability > 0.5) for *_, probability, prediction in actual
    )


def test_imputes_missing_values_with_training_medians(spark, data_dir, samples):
    raw_samples = pd.read_parquet(table_path(data_dir, "water_samples")).loc[
        samples.index
    ]
    imputed = raw_samples.fillna(
        raw_samples[samples.is_training][list(FILL_VALUES)].median()
    )
    expected = exact.ReferenceLogisticRegression(
        imputed[samples.is_training]
    ).probability(imputed)
    actual = rows(
        water.potability_train_median_fill(spark, data_dir), "row_id", "probability"
    )
    assert [probability for _, probability in actual] == pytest.approx(
        expected, abs=TOLERANCE
    )


def test_calibration_assigns_every_test_row_to_its_probability_bin(spark, data_dir):
    scored = (
        water.potability_train(spark, data_dir).where("data_split = 'test'").toPandas()
    )
    bins = scored.groupby((scored.probability * 10).astype(int).clip(upper=9))
    expected = [
        (bin_index, len(group), group.probability.mean(), group.label.mean())
        for bin_index, group in bins
    ]
    assert np.array(
        rows(water.potability_calibration(spark, data_dir))
    ) == pytest.approx(np.array(expected))


def test_coefficients_have_converged(spark, caplog, data_dir, samples, model):
    caplog.set_level(logging.INFO, "weirflow")
    coefficients = dict(rows(water.potability_coefficients(spark, data_dir)))
    assert coefficients.pop("intercept") == pytest.approx(model.intercept, abs=0.005)
    assert coefficients == pytest.approx(
        dict(zip(MEASUREMENTS, model.weights, strict=True)), abs=0.0002
    )
    assert all(
        coefficients[name] == 0 for name in MEASUREMENTS if samples[name].nunique() == 1
    )
    assert "iteration 1: objective" in caplog.text
    assert "the fit converged" in caplog.text


def test_evaluation_reports_separate_auc_for_probabilities_and_predictions(
    spark, data_dir, samples, model
):
    ((*counts, prediction_auc, probability_auc),) = rows(
        water.potability_evaluation(spark, data_dir)
    )
    assert_confusion_counts_match(counts, 0.5, model, samples)
    assert prediction_auc == pytest.approx(
        (counts[2] / counts[0] + 1 - counts[3] / counts[1]) / 2
    )
    test = samples[~samples.is_training]
    assert probability_auc == pytest.approx(
        exact.pairwise_roc_auc(model.probability(test), test.potability), abs=0.002
    )


def test_roc_curve_has_every_threshold(spark, data_dir, samples, model):
    actual = rows(water.potability_roc_curve(spark, data_dir))
    assert [percent for percent, *_ in actual] == list(range(101))
    for percent, *counts in actual:
        assert_confusion_counts_match(counts, percent / 100, model, samples)


def test_grid_search_reports_test_auc_only_for_best_validation_params(
    spark, data_dir, samples
):
    actual = rows(water.potability_grid_search(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(PARAM_GRID)
    validation = samples[samples.is_validation]
    auc_by_params = {}
    for params in PARAM_GRID:
        probabilities = exact.ReferenceLogisticRegression(
            samples[samples.is_fitting], *params
        ).probability(validation)
        auc_by_params[params] = exact.pairwise_roc_auc(
            probabilities, validation.potability
        )
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        auc_by_params, abs=0.002
    )

    (best,) = (row for row in actual if row[4])
    assert best[3] == max(row[3] for row in actual)
    assert auc_by_params[best[:3]] == pytest.approx(
        max(auc_by_params.values()), abs=0.0005
    )
    assert [row for row in actual if row[5] is not None] == [best]
    assert best[5] > 0.6


def test_stream_scoring_scales_complete_lines_by_training_stddev(
    spark, data_dir, model
):
    parsed_rows = sql_rows(
        data_dir, f"SELECT line_id, {sql_parts.scoring_fields('water', WATER_SCHEMA)}"
    )
    imputed = pd.DataFrame(
        parsed_rows, columns=["line_id", *MEASUREMENTS, "potability"]
    ).fillna(FILL_VALUES)
    lines = exact.filter_finite_rows(imputed, MEASUREMENTS)

    actual = rows(water.potability_stream_scoring(spark, data_dir))
    line_ids, margins, scaled_features, probabilities, predictions = map(
        np.array, zip(*actual, strict=True)
    )
    assert list(line_ids) == list(lines.line_id)
    assert scaled_features == pytest.approx(model.scaled(lines))
    assert probabilities[:, 1] == pytest.approx(model.probability(lines), abs=TOLERANCE)
    assert probabilities == pytest.approx((1 + np.tanh(margins / 2)) / 2)
    assert list(predictions) == list(probabilities[:, 1] > 0.5)
