"""Plans for house sales feature engineering, price model training and scoring."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.jobs.scoring import PRICE_PREDICTION_SCHEMA, price_houses
from weirflow.jobs.training import (
    PriceTrainingResult,
    compare_price_models,
    train_price_model,
)
from weirflow.ml import houses
from weirflow.ml.categories import build_category_index, find_unseen_categories
from weirflow.ml.datasets import training_rows, with_random_split
from weirflow.ml.metrics import evaluate_mean_baselines
from weirflow.operators.csv_lines import parse_lines
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import Workspace
from weirflow.schemas import HOUSE_SCHEMA
from weirflow.sources.tables import read_table
from weirflow.streaming.control import monitor_queries

_NUMERIC_COLUMNS = ", ".join(f"{name}::double" for name in houses.NUMERIC_FEATURES)
_SALES_CTES = f"""
    WITH usable AS (
        SELECT *, if(row_id % 5 = 0, 'test', 'train') AS data_split FROM house_prices
        WHERE {" AND ".join(f"isfinite({name}::double)" for name in ("price", *houses.NUMERIC_FEATURES))}),
    training AS (SELECT * FROM usable WHERE data_split = 'train')"""


def house_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve numeric features and the price label for each valid sale."""
    return _build_features(spark, data_dir, houses.NUMERIC_MODEL).drop("data_split")


NUMERIC_FEATURES_SQL = f"{_SALES_CTES} SELECT row_id, [{_NUMERIC_COLUMNS}] AS features, price AS label FROM usable"


def house_mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's numeric features, followed by city and country indices fitted on the training set."""
    return _build_features(spark, data_dir, houses.LOCATION_MODEL)


MIXED_FEATURES_SQL = f"""{_SALES_CTES},
    cities AS (
        SELECT city, row_number() OVER (ORDER BY count(*) DESC, city) - 1 AS city_index
        FROM training WHERE city IS NOT NULL GROUP BY city),
    countries AS (
        SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS country_index
        FROM training WHERE country IS NOT NULL GROUP BY country)
    SELECT row_id, data_split,
           [{_NUMERIC_COLUMNS}, coalesce(city_index, (SELECT count(*) FROM cities)),
            coalesce(country_index, (SELECT count(*) FROM countries))] AS features,
           price AS label
    FROM usable LEFT JOIN cities USING (city) LEFT JOIN countries USING (country)"""


def _build_features(
    spark: SparkSession, data_dir: str, spec: houses.ModelSpec
) -> DataFrame:
    work = Workspace(spark, data_dir)
    sales = houses.validate_sales(work.table("house_prices"), work.path("set_aside"))
    features_df = houses.fit_preprocessing(training_rows(sales), spec).transform(sales)
    return features_df.select(
        "row_id",
        "data_split",
        vector_to_array(F.col("features")).alias("features"),
        "label",
    )


def house_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the cities and countries of all sales by frequency, with an extra index for null and unseen values."""
    return build_category_index(
        read_table(spark, data_dir, "house_prices"), houses.LOCATION_COLUMNS
    )


CATEGORY_INDEX_SQL = """
    WITH places AS (
        SELECT unnest(['city', 'country']) AS column_name, unnest([city, country]) AS category FROM house_prices)
    SELECT column_name,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::int AS category_index,
           category, count(*) AS row_count
    FROM places WHERE category IS NOT NULL GROUP BY column_name, category
    UNION ALL SELECT 'city', count(DISTINCT city)::int, NULL, count(*) - count(city) FROM house_prices
    UNION ALL SELECT 'country', count(DISTINCT country)::int, NULL, count(*) - count(country) FROM house_prices"""


def house_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sales to a reproducible random 80/20 train/test split."""
    return with_random_split(read_table(spark, data_dir, "house_prices")).select(
        "row_id", "data_split"
    )


def house_price_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of baselines that predict the overall or per-city mean price."""
    return evaluate_mean_baselines(_read_valid_sales(spark, data_dir), "city")


BASELINE_ERRORS_SQL = f"""{_SALES_CTES},
    guesses AS (
        SELECT price, (SELECT avg(price) FROM training) AS overall, mean
        FROM usable LEFT JOIN (SELECT city, avg(price) AS mean FROM training GROUP BY city) USING (city)
        WHERE data_split = 'test')
    SELECT 'overall_mean' AS baseline, count(*) AS test_rows, sqrt(avg((price - overall) ^ 2)) AS rmse FROM guesses
    UNION ALL SELECT 'city_mean', count(*), sqrt(avg((price - coalesce(mean, overall)) ^ 2)) FROM guesses"""


def house_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities and countries in the incoming house files that are absent from the training set."""
    incoming = parse_lines(
        read_table(spark, data_dir, "scoring_lines").filter(F.col("feed") == "houses"),
        HOUSE_SCHEMA,
    )
    unseen = find_unseen_categories(
        incoming,
        training_rows(_read_valid_sales(spark, data_dir)),
        houses.LOCATION_COLUMNS,
    )
    return unseen.withColumnRenamed("row_count", "line_count")


UNSEEN_CATEGORIES_SQL = f"""{_SALES_CTES},
    known AS (SELECT unnest(['city', 'country']) AS column_name, unnest([city, country]) AS category FROM training),
    incoming AS (
        SELECT unnest(['city', 'country']) AS column_name, unnest([field[16], field[18]]) AS category
        FROM {sql.csv_fields("scoring_lines")} WHERE feed = 'houses')
    SELECT column_name, category, count(*) AS line_count
    FROM incoming ANTI JOIN known USING (column_name, category) WHERE category IS NOT NULL GROUP BY ALL"""


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return houses.with_label_and_split(
        read_table(spark, data_dir, "house_prices").filter(houses.is_valid_sale())
    )


def house_price_train_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the numeric model, then score every valid sale."""
    return _predictions(_train(Workspace(spark, data_dir), houses.NUMERIC_MODEL))


def house_price_train_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the model that adds city and country features, then score every valid sale."""
    return _predictions(_train(Workspace(spark, data_dir), houses.LOCATION_MODEL))


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the numeric model, and return its intercept and coefficients."""
    return _train(Workspace(spark, data_dir), houses.NUMERIC_MODEL).coefficients()


def house_price_error_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the location model, and return its test error per city."""
    return _train(Workspace(spark, data_dir), houses.LOCATION_MODEL).error_by("city")


def house_price_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search twelve hyperparameter combinations for the location model, then refit, save and evaluate the best."""
    training_result = _train(Workspace(spark, data_dir), houses.TUNED_MODEL)
    return training_result.search.report(spark, training_result.report_rmse())


def house_price_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all five price models, and flag the one with the lowest test error."""
    work = Workspace(spark, data_dir)
    return compare_price_models(
        work.table("house_prices"), work.path("models"), work.path("set_aside")
    )


def house_price_stream_scoring(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Train and save the location model, then stream the house files and score rows that have all numeric features."""
    work = Workspace(spark, data_dir)
    model_path = _train(work, houses.LOCATION_MODEL).model_path
    landing_folder = work.scoring_feed(
        "houses", HOUSE_SCHEMA, ["line_id"], files_per_trigger
    )
    monitor_queries(
        price_houses(
            spark,
            landing_folder,
            model_path,
            work.path("prices"),
            work.path("unpriced"),
            work.run(),
        )
    )
    return work.read("prices", PRICE_PREDICTION_SCHEMA)


def _train(work: Workspace, spec: houses.ModelSpec) -> PriceTrainingResult:
    return train_price_model(
        work.table("house_prices"), spec, work.path("models"), work.path("set_aside")
    )


def _predictions(training_result: PriceTrainingResult) -> DataFrame:
    training_result.report_rmse()
    return training_result.scored().select(
        "row_id", "data_split", "label", "prediction"
    )
