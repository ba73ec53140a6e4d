"""Tests for model training, persistence and file scoring."""

import logging
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support.inputs import delete_last_commit
from tests.support.results import rows, read_parquet_rows
from weirflow.jobs import scoring, training
from weirflow.ml import houses
from weirflow.ml.datasets import training_rows
from weirflow.schemas import HOUSE_SCHEMA, WATER_SCHEMA
from weirflow.sources.csv_folder import CsvFolder
from weirflow.sources.tables import read_table
from weirflow.stores.keyed import ParquetKeyedTable
from weirflow.stores.models import load_model
from weirflow.streaming.control import monitor_queries

HOUSE_CSV_LINE = ",,3,1.5,1800,5000,2,0,0,3,1400,400,1990,0,1 Main St,Birch,,Norland"
WATER_SAMPLE_CSV_LINE = ",40,400,4000,,40,400,,4,"


@pytest.fixture
def sales(spark, odd_tables):
    return read_table(spark, odd_tables, "house_prices")


@pytest.fixture
def samples(spark, odd_tables):
    return read_table(spark, odd_tables, "water_samples")


@pytest.fixture
def folders(tmp_path):
    """Output directories for a training job's model and its rejected rows."""
    return str(tmp_path / "models"), str(tmp_path / "unusable")


def override_test_rows(df, **overrides):
    is_test = F.pmod("row_id", F.lit(5)) == 0
    return df.withColumns(
        {
            name: F.when(is_test, value).otherwise(df[name])
            for name, value in overrides.items()
        }
    )


def test_saved_model_replaces_previous_version_and_matches_fitted_predictions(
    sales, folders
):
    training.train_price_model(
        sales.withColumn("price", F.lit(1.0)), houses.LOCATION_MODEL, *folders
    )
    trained = training.train_price_model(sales, houses.LOCATION_MODEL, *folders)
    (fitted,) = houses.fit_models(training_rows(trained.sales), [houses.LOCATION_MODEL])
    expected = dict(rows(fitted.model.transform(trained.sales), "row_id", "prediction"))
    assert dict(rows(trained.scored(), "row_id", "prediction")) == pytest.approx(
        expected
    )


def test_holdout_rows_do_not_leak_into_price_model(sales, folders):
    baseline_coefs, modified_coefs = (
        dict(
            rows(
                training.train_price_model(
                    df, houses.LOCATION_MODEL, *folders
                ).coefficients()
            )
        )
        for df in (sales, override_test_rows(sales, price=1e9, city="Birch"))
    )
    assert baseline_coefs == pytest.approx(modified_coefs)


def test_holdout_rows_do_not_leak_into_potability_model(samples, folders):
    baseline_coefs, modified_coefs = (
        training.train_potability_model(df, *folders)
        .model.stages[-1]
        .coefficients.toArray()
        for df in (samples, override_test_rows(samples, ph=1e6, potability=1))
    )
    assert baseline_coefs == pytest.approx(modified_coefs)


def test_training_without_valid_rows_saves_no_model(spark, sales, samples, folders):
    with pytest.raises(ValueError, match="no usable"):
        training.train_price_model(
            sales.filter("price IS NULL"), houses.NUMERIC_MODEL, *folders
        )
    with pytest.raises(ValueError, match="no usable"):
        training.train_potability_model(samples.filter("potability = -1"), *folders)
    with pytest.raises(FileNotFoundError):
        load_model(spark, folders[0])


def test_price_prediction_is_independent_of_other_rows_in_micro_batch(
    spark, sales, folders, landing, output, run, caplog
):
    caplog.set_level(logging.INFO, "weirflow")
    model_path = training.train_price_model(
        sales, houses.LOCATION_MODEL, *folders
    ).model_path
    source = CsvFolder(
        landing.path, f"line_id bigint, {HOUSE_SCHEMA}", files_per_trigger=1
    )
    start_query = partial(
        scoring.price_houses,
        spark,
        source,
        model_path,
        f"{output}/prices",
        f"{output}/unpriced",
        run,
    )
    unseen_city_line = HOUSE_CSV_LINE.replace("Birch", "Newtown")
    landing.add("a.csv", "header", f"1,{HOUSE_CSV_LINE}")
    landing.add(
        "b.csv",
        "header",
        f"2,{HOUSE_CSV_LINE}",
        f"3,{unseen_city_line}",
        f"4,{unseen_city_line}",
        "5,,,n/a",
    )
    monitor_queries(start_query())
    delete_last_commit(run)
    monitor_queries(start_query())

    line_ids, prices = zip(
        *read_parquet_rows(spark, f"{output}/prices", "line_id", "prediction"),
        strict=True,
    )
    assert line_ids == (1, 2, 3, 4)
    assert prices[0] == prices[1] != prices[2]
    assert read_parquet_rows(spark, f"{output}/unpriced", "line_id", "file_name") == [
        (5, "b.csv")
    ]
    assert "{'scored': 3, 'set_aside': 1}" in caplog.text


def test_water_scoring_imputes_missing_values_and_resumes_from_checkpoint(
    spark, samples, folders, landing, output, run
):
    model_path = training.train_potability_model(samples, *folders).model_path
    table = ParquetKeyedTable(
        spark, f"{output}/predictions", scoring.POTABILITY_PREDICTIONS_SPEC
    )
    for file_name in ("a.csv", "b.csv"):
        landing.add(file_name, "header", WATER_SAMPLE_CSV_LINE, "7,,,,,,,,,1")
        monitor_queries(
            scoring.score_water(
                spark,
                CsvFolder(landing.path, WATER_SCHEMA),
                model_path,
                table,
                f"{output}/unscored",
                run,
            )
        )
    first, second = rows(table.read().drop("line_id"))
    assert first == second
    assert read_parquet_rows(spark, f"{output}/unscored", "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_duplicate_rows_are_each_scored_exactly_once_even_on_replay(
    spark, samples, folders, landing, run
):
    model_path = training.train_potability_model(samples, *folders).model_path
    table = ParquetKeyedTable(
        spark, f"{model_path}-predictions", scoring.POTABILITY_PREDICTIONS_SPEC
    )
    start_query = partial(
        scoring.score_water,
        spark,
        CsvFolder(landing.path, WATER_SCHEMA),
        model_path,
        table,
        folders[1],
        run,
    )
    landing.add(
        "a.csv",
        "header",
        WATER_SAMPLE_CSV_LINE,
        WATER_SAMPLE_CSV_LINE,
        f"6{WATER_SAMPLE_CSV_LINE}",
        WATER_SAMPLE_CSV_LINE,
    )
    monitor_queries(start_query())
    rows_before = rows(table.read())
    delete_last_commit(run)
    monitor_queries(start_query())
    assert len(rows_before) == 4
    assert rows(table.read()) == rows_before


def test_constant_features_have_zero_weight_in_all_models(spark, larger_tables):
    constant_features = {"bathrooms": F.lit(2.3), "floors": F.lit(0.1)}
    sales_df = (
        read_table(spark, larger_tables, "house_prices")
        .withColumns(constant_features)
        .filter(houses.is_valid_sale())
    )
    for fitted in houses.fit_models(
        training_rows(houses.with_label_and_split(sales_df)), houses.ALL_MODELS
    ):
        weights = dict(
            zip(fitted.spec.features, fitted.model.stages[-1].coefficients, strict=True)
        )
        assert weights["bathrooms"] == weights["floors"] == 0 != weights["sqft_lot"]


def test_constant_training_feature_does_not_affect_streaming_predictions(
    spark, sales, folders, landing, output, run
):
    trained = training.train_price_model(
        sales.withColumn("bathrooms", F.lit(2.3)), houses.NUMERIC_MODEL, *folders
    )
    landing.add(
        "a.csv", "header", HOUSE_CSV_LINE, HOUSE_CSV_LINE.replace(",1.5,", ",2.3,")
    )
    monitor_queries(
        scoring.price_houses(
            spark,
            CsvFolder(landing.path, HOUSE_SCHEMA),
            trained.model_path,
            output,
            folders[1],
            run,
        )
    )
    first, second = read_parquet_rows(spark, output, "prediction")
    assert first == second


def test_skewed_high_cardinality_city_column_is_indexed_across_tasks(
    spark, setting, folders, landing, output, run
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Birch gets index 0, followed by the 21,000 single-sale towns in alphabetical order.
    city_index_expr = "if(id < 21000, id + 1, 0)"
    sales_df = spark.range(150_000).selectExpr(
        "5 * id + 1 AS row_id",
        f"1000D + 10 * {city_index_expr} AS price",
        f"if(id < 21000, format_string('town %05d', {city_index_expr}), 'Birch') AS city",
        "'Norland' AS country",
        *(f"1 AS {name}" for name in houses.NUMERIC_FEATURES),
    )
    trained = training.train_price_model(sales_df, houses.LOCATION_MODEL, *folders)
    partition_counts_df = (
        trained.scored()
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("prediction") > 0))
    )
    assert max(count for _, count in rows(partition_counts_df)) < 60_000
    (pipeline_path,) = Path(trained.model_path).glob("*/pipeline")
    assert len(PipelineModel.load(str(pipeline_path)).stages) == 2

    landing.add(
        "a.csv",
        "header",
        *(
            HOUSE_CSV_LINE.replace("Birch", city)
            for city in ("Birch", "town 20500", "new")
        ),
    )
    monitor_queries(
        scoring.price_houses(
            spark,
            CsvFolder(landing.path, HOUSE_SCHEMA),
            trained.model_path,
            output,
            folders[1],
            run,
        )
    )
    assert [
        price for (price,) in read_parquet_rows(spark, output, "prediction")
    ] == pytest.approx([1000, 206_000, 211_010], abs=1)
