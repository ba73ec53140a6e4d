"""Plans that preprocess water samples, train the potability model and score new samples."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.jobs.scoring import POTABILITY_PREDICTIONS_SPEC, score_water
from weirflow.jobs.training import (
    PotabilityTrainingResult,
    fit_fill_values,
    load_fill_values,
    train_potability_model,
)
from weirflow.ml import water
from weirflow.ml.datasets import training_rows, with_holdout
from weirflow.ml.tuning import coefficients
from weirflow.operators.csv_lines import parse_lines
from weirflow.operators.medians import approximate_medians, fill_missing
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import Workspace
from weirflow.schemas import WATER_SCHEMA
from weirflow.sources.tables import read_table
from weirflow.streaming.control import monitor_queries

# Coefficients converge more slowly than probabilities, so use a tighter tolerance when reporting them.
_WEIGHT_TOLERANCE = 1e-10

_UNPIVOTED_MEASUREMENTS = f"""(
    SELECT potability, unnest({list(water.MEASUREMENTS)}) AS measurement,
           unnest([{", ".join(water.MEASUREMENTS)}]) AS value
    FROM water_samples)"""


def _build_fill_sql(fill_values: dict[str, object]) -> str:
    fill_exprs = (
        f"if({name} IS NULL OR isnan({name}), {value}, {name}) AS {name}"
        for name, value in fill_values.items()
    )
    return f"SELECT * REPLACE ({', '.join(fill_exprs)}) FROM water_samples"


def water_fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the three frequently missing measurements with constants."""
    return fill_missing(read_table(spark, data_dir, "water_samples"), water.FILL_VALUES)


FILLED_WITH_CONSTANTS_SQL = _build_fill_sql(water.FILL_VALUES)


def water_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exact medians of the three frequently missing measurements and use them to impute missing values."""
    work = Workspace(spark, data_dir)
    samples = work.table("water_samples")
    fit_fill_values(samples, list(water.FILL_VALUES), work.path("medians.json"))
    return fill_missing(samples, load_fill_values(spark, work.path("medians.json")))


FILLED_WITH_MEDIANS_SQL = _build_fill_sql(
    {
        name: f"(SELECT median({name}) FROM water_samples WHERE isfinite({name}))"
        for name in water.FILL_VALUES
    }
)


def water_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of every measurement in one pass."""
    return approximate_medians(
        read_table(spark, data_dir, "water_samples"), water.MEASUREMENTS
    )


def water_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed measurements of each valid sample, scaled to unit standard deviation."""
    work = Workspace(spark, data_dir)
    samples = water.validate_samples(
        work.table("water_samples"), work.path("set_aside")
    )
    if samples.isEmpty():
        return samples.select(
            "row_id", F.array(*water.MEASUREMENTS).alias("features_sc"), "label"
        )
    features_df = water.fit_preprocessing(samples).transform(samples)
    return features_df.select(
        "row_id", vector_to_array(F.col("features_sc")).alias("features_sc"), "label"
    )


_SCALED_COLUMNS = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)"
    for name in water.MEASUREMENTS
)
_VALID_SAMPLES = f"""(
    SELECT * FROM ({FILLED_WITH_CONSTANTS_SQL})
    WHERE potability IN (0, 1) AND {" AND ".join(f"isfinite({name})" for name in water.MEASUREMENTS)})"""
SCALED_FEATURES_SQL = f"SELECT row_id, [{_SCALED_COLUMNS}] AS features_sc, potability AS label FROM {_VALID_SAMPLES}"


def water_measurement_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each measurement."""
    return water.compute_measurement_auc(read_table(spark, data_dir, "water_samples"))


MEASUREMENT_AUC_SQL = f"""
    WITH ranked AS (
        SELECT *, value > quantile_disc(value, 0.5) OVER (PARTITION BY measurement) AS is_high,
               rank() OVER (PARTITION BY measurement ORDER BY value)
               + (count(*) OVER (PARTITION BY measurement, value) - 1) / 2 AS mean_rank
        FROM {_UNPIVOTED_MEASUREMENTS} WHERE isfinite(value) AND potability IN (0, 1))
    SELECT measurement, count(*) FILTER (potability = 1) AS positives, count(*) FILTER (potability = 0) AS negatives,
           (avg(mean_rank) FILTER (potability = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc,
           (avg(is_high::int) FILTER (potability = 1) + avg(1 - is_high::int) FILTER (potability = 0)) / 2 AS hard_auc
    FROM (SELECT unnest({list(water.MEASUREMENTS)}) AS measurement) LEFT JOIN ranked USING (measurement)
    GROUP BY measurement"""


def water_measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's drift (Kolmogorov-Smirnov distance) between the training set and incoming samples."""
    valid_samples = read_table(spark, data_dir, "water_samples").filter(
        water.is_valid_sample()
    )
    incoming = parse_lines(
        read_table(spark, data_dir, "scoring_lines").filter(F.col("feed") == "water"),
        WATER_SCHEMA,
    )
    return water.compute_measurement_drift(
        training_rows(with_holdout(valid_samples)), incoming
    )


_MEASUREMENT_COLUMNS = ", ".join(water.MEASUREMENTS)
MEASUREMENT_DRIFT_SQL = f"""
    WITH samples AS (
        SELECT false AS is_new, {_MEASUREMENT_COLUMNS} FROM water_samples SEMI JOIN {_VALID_SAMPLES} USING (row_id) WHERE row_id % 5 <> 0
        UNION ALL SELECT true, {_MEASUREMENT_COLUMNS} FROM (SELECT {sql.scoring_fields("water", WATER_SCHEMA)})),
    shares AS (
        SELECT measurement, is_new,
               sum(is_new::int) OVER so_far / nullif(sum(is_new::int) OVER whole, 0)
               - sum(1 - is_new::int) OVER so_far / nullif(sum(1 - is_new::int) OVER whole, 0) AS gap
        FROM (UNPIVOT samples ON {_MEASUREMENT_COLUMNS} INTO NAME measurement VALUE value) WHERE isfinite(value)
        WINDOW whole AS (PARTITION BY measurement), so_far AS (PARTITION BY measurement ORDER BY value))
    SELECT measurement, count(*) FILTER (NOT is_new) AS training_count, count(*) FILTER (is_new) AS incoming_count,
           max(abs(gap)) AS distance
    FROM shares GROUP BY measurement"""


def potability_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the potability model, then score every valid sample."""
    return _predictions(_train_model(Workspace(spark, data_dir)))


def potability_train_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score as in ``potability_train``, imputing with training set medians instead of constants."""
    return _predictions(_train_model(Workspace(spark, data_dir), median_fill=True))


def potability_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model to convergence and return the intercept and each scaled measurement's coefficient."""
    work = Workspace(spark, data_dir)
    samples = water.validate_samples(
        work.table("water_samples"), work.path("set_aside")
    )
    model = water.fit_model(training_rows(samples), tolerance=_WEIGHT_TOLERANCE)
    return coefficients(spark, model.stages[-1], water.MEASUREMENTS)


def potability_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's test set confusion matrix and its ROC AUC from both predicted labels and probabilities."""
    return _train_model(Workspace(spark, data_dir)).evaluation()


def potability_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's true and false positives on the test set at each threshold, to choose an operating point."""
    return _train_model(Workspace(spark, data_dir)).roc_curve()


def potability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's calibration: the fraction of potable test samples in each of ten probability bins."""
    return _train_model(Workspace(spark, data_dir)).calibration()


def potability_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search twelve hyperparameter combinations, then refit, save and evaluate the best potability model."""
    training_result = _train_model(Workspace(spark, data_dir), tuned=True)
    return training_result.search.report(spark, training_result.report_auc())


def potability_stream_scoring(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Train and save the potability model, then stream the water files into a predictions table keyed by line."""
    work = Workspace(spark, data_dir)
    model_path = _train_model(work).model_path
    landing_folder = work.scoring_feed(
        "water", WATER_SCHEMA, ["line_id"], files_per_trigger
    )
    table = work.keyed_table("predictions", POTABILITY_PREDICTIONS_SPEC)
    monitor_queries(
        score_water(
            spark, landing_folder, model_path, table, work.path("unscored"), work.run()
        )
    )
    return table.read()


def _train_model(work: Workspace, **choices: bool) -> PotabilityTrainingResult:
    return train_potability_model(
        work.table("water_samples"),
        work.path("model"),
        work.path("set_aside"),
        **choices,
    )


def _predictions(training_result: PotabilityTrainingResult) -> DataFrame:
    training_result.report_auc()
    return training_result.scored().select(
        "row_id", "data_split", "label", "probability", "prediction"
    )
