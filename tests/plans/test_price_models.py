"""Tests for the house price models against exact least-squares solutions."""

import numpy as np
import pandas as pd
import pytest

from tests.support import exact
from tests.support.results import rows, sql_rows
from weirflow.ml.houses import (
    ALL_MODELS,
    LOCATION_MODEL,
    NUMERIC_FEATURES,
    NUMERIC_MODEL,
)
from weirflow.ml.tuning import PARAM_GRID
from weirflow.plans import houses, sql_parts
from weirflow.schemas import HOUSE_SCHEMA, as_struct


@pytest.fixture(params=["larger_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sales(data_dir):
    return exact.load_valid_sales(data_dir)


def assert_close_to_least_squares(predictions, sales, features, eval_data=None):
    training = sales[sales.is_training]
    expected = exact.least_squares_prices(
        training, features, sales if eval_data is None else eval_data
    )
    assert (
        exact.root_mean_square(np.asarray(predictions) - expected)
        < 0.001 * training.price.std()
    )


def least_squares_rmse(training, features, eval_data):
    return exact.root_mean_square(
        exact.least_squares_prices(training, features, eval_data) - eval_data.price
    )


@pytest.mark.parametrize(
    ("plan", "spec"),
    [
        (houses.house_price_train_numeric, NUMERIC_MODEL),
        (houses.house_price_train_with_location, LOCATION_MODEL),
    ],
)
def test_training_scores_every_valid_sale(spark, data_dir, sales, plan, spec):
    actual = rows(plan(spark, data_dir))
    splits = np.where(sales.is_training, "train", "test")
    assert [row[:3] for row in actual] == list(
        zip(sales.row_id, splits, sales.price, strict=True)
    )
    assert_close_to_least_squares([row[3] for row in actual], sales, spec.features)


def test_coefficients_reproduce_least_squares_predictions(spark, data_dir, sales):
    coefficients = dict(rows(houses.house_price_coefficients(spark, data_dir)))
    assert set(coefficients) == {*NUMERIC_FEATURES, "intercept"}
    predictions = (
        sum(coefficients[name] * sales[name] for name in NUMERIC_FEATURES)
        + coefficients["intercept"]
    )
    assert_close_to_least_squares(predictions, sales, NUMERIC_FEATURES)
    assert all(
        coefficients[name] == 0
        for name in NUMERIC_FEATURES
        if sales[name].nunique() == 1
    )


def test_error_by_city_covers_every_city_with_test_rows(spark, data_dir, sales):
    actual = rows(houses.house_price_error_by_city(spark, data_dir))
    training = sales[sales.is_training]
    test = sales[~sales.is_training]
    assert {city for city, *_ in actual} == set(test.city)
    for city, test_count, mean_price, rmse in actual:
        city_sales = test[test.city.isin([city])]
        assert (test_count, mean_price) == (
            len(city_sales),
            pytest.approx(city_sales.price.mean()),
        )
        assert rmse == pytest.approx(
            least_squares_rmse(training, LOCATION_MODEL.features, city_sales),
            rel=1e-3,
            abs=10,
        )


def test_grid_search_reports_test_rmse_only_for_best_validation_params(
    spark, data_dir, sales
):
    actual = rows(houses.house_price_grid_search(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(PARAM_GRID)
    features = LOCATION_MODEL.features
    validation_rmse = least_squares_rmse(
        sales[sales.is_fitting], features, sales[sales.is_validation]
    )
    assert [row[3] for row in actual if row[1:3] == (True, 0)] == pytest.approx(
        [validation_rmse] * 2, rel=1e-3
    )

    (best,) = (row for row in actual if row[4])
    assert best[3] == min(row[3] for row in actual)
    assert [row for row in actual if row[5] is not None] == [best]
    assert best[5] <= 1.05 * least_squares_rmse(
        sales[sales.is_training], features, sales[~sales.is_training]
    )


def test_comparison_evaluates_five_models_on_same_split(spark, data_dir, sales):
    actual = rows(houses.house_price_compare_models(spark, data_dir))
    training = sales[sales.is_training]
    test = sales[~sales.is_training]
    feature_counts = {
        "model_1": 12,
        "model_2": 14,
        "model_3": 11,
        "model_4": 13,
        "model_5": 14,
    }
    assert [row[:4] for row in actual] == [
        (*model, len(training), len(test)) for model in feature_counts.items()
    ]
    expected = [
        least_squares_rmse(training, spec.features, test) for spec in ALL_MODELS[:4]
    ]
    assert [row[4] for row in actual[:4]] == pytest.approx(expected, rel=1e-3)
    assert [row[4] for row in actual if row[5]] == [min(row[4] for row in actual)]


def test_stream_scoring_scores_complete_lines_with_training_category_indices(
    spark, data_dir, sales
):
    parsed_rows = sql_rows(
        data_dir, f"SELECT line_id, {sql_parts.scoring_fields('houses', HOUSE_SCHEMA)}"
    )
    lines = exact.filter_finite_rows(
        pd.DataFrame(parsed_rows, columns=["line_id", *as_struct(HOUSE_SCHEMA).names]),
        NUMERIC_FEATURES,
    )
    lines = exact.with_location_indices(lines, sales[sales.is_training])

    line_ids, features, predictions = zip(
        *rows(houses.house_price_stream_scoring(spark, data_dir)), strict=True
    )
    assert list(line_ids) == list(lines.line_id)
    assert list(features) == lines[LOCATION_MODEL.features].to_numpy(float).tolist()
    assert_close_to_least_squares(predictions, sales, LOCATION_MODEL.features, lines)
