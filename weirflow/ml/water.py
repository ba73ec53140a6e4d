"""Logistic regression model for water potability."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.numbers import all_finite
from weirflow.ml.datasets import is_validation, quarantine_invalid_rows, with_holdout
from weirflow.ml.metrics import ks_distance, roc_summary
from weirflow.ml.tuning import (
    PARAM_GRID,
    GridSearchResult,
    Hyperparameters,
    score_linear_models,
)
from weirflow.operators.medians import exact_medians, fill_column, unpivot_finite_values
from weirflow.session import create_literal_df, run_concurrently
from weirflow.storage import cached

log = logging.getLogger(__name__)

# The measurement columns of a sample, in schema order.
MEASUREMENTS = (
    "ph",
    "hardness",
    "solids",
    "chloramines",
    "sulfate",
    "conductivity",
    "organic_carbon",
    "trihalomethanes",
    "turbidity",
)

# Typical values used to impute the three measurements that are often missing.
FILL_VALUES = {"ph": 7.04, "sulfate": 333.0, "trihalomethanes": 66.6}

# Training stops at convergence, which takes about ten iterations with an intercept and about a hundred without. The
# limit only guards against a fit that never converges, which is logged as a warning.
MAX_ITERATIONS = 10_000
TOLERANCE = 1e-6


def can_be_scored() -> Column:
    """True for a sample whose measurements are all finite after imputation with ``FILL_VALUES``."""
    return all_finite(
        fill_column(name, FILL_VALUES[name]) if name in FILL_VALUES else name
        for name in MEASUREMENTS
    )


def has_label() -> Column:
    """True for a sample whose ``potability`` label is 0 or 1."""
    return F.col("potability").isNotNull() & F.col("potability").isin(0, 1)


def is_valid_sample() -> Column:
    """True for a sample that can be used for training. Outliers and duplicates are valid."""
    return can_be_scored() & has_label()


def validate_samples(samples_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the valid samples with ``label`` and ``data_split``. Invalid samples are counted and quarantined."""
    valid_df = quarantine_invalid_rows(
        samples_df, is_valid_sample(), quarantine_path
    ).usable
    return with_holdout(valid_df).withColumn("label", F.col("potability"))


def median_fill_values(train_df: DataFrame) -> dict[str, float]:
    """Return the training medians for imputation, falling back to ``FILL_VALUES`` for a measurement with no values."""
    medians = exact_medians(train_df, list(FILL_VALUES))
    return FILL_VALUES | {
        name: median for name, median in medians.items() if median is not None
    }


def fit_preprocessing(
    samples_df: DataFrame, fill_values: Mapping[str, float] = FILL_VALUES
) -> PipelineModel:
    """Fit the preprocessing pipeline that builds ``features_sc``: impute, assemble, scale to unit standard deviation."""
    impute_exprs = (
        f"ifnull(nanvl({name}, {value!r}D), {value!r}D) AS {name}_filled"
        for name, value in fill_values.items()
    )
    input_cols = [
        f"{name}_filled" if name in FILL_VALUES else name for name in MEASUREMENTS
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        StandardScaler(inputCol="features", outputCol="features_sc"),
    ]
    return Pipeline(stages=stages).fit(samples_df)


def fit_model(
    train_df: DataFrame,
    params: Hyperparameters | None = None,
    fill_values: Mapping[str, float] = FILL_VALUES,
    tolerance: float = TOLERANCE,
) -> PipelineModel:
    """Fit the preprocessing stages and the logistic regression, and log the objective history and convergence status."""
    preprocessor = fit_preprocessing(train_df, fill_values)
    lr_model = _fit_regression(
        preprocessor.transform(train_df), params or Hyperparameters(), tolerance
    )
    for iteration, objective in enumerate(lr_model.summary.objectiveHistory):
        log.info("iteration %d: objective %.10f", iteration, objective)
    return PipelineModel([*preprocessor.stages, lr_model])


def run_grid_search(
    train_df: DataFrame, fill_values: Mapping[str, float] = FILL_VALUES
) -> GridSearchResult:
    """Fit each hyperparameter combination to convergence, and evaluate its ROC AUC on the held-out validation rows."""
    fit_df = train_df.filter(~is_validation())
    preprocessor = fit_preprocessing(fit_df, fill_values)
    with cached(
        preprocessor.transform(fit_df).select("features_sc", "label")
    ) as features_df:
        candidates = run_concurrently(
            train_df.sparkSession,
            lambda params: _fit_regression(features_df, params),
            PARAM_GRID,
        )
    scored_df = score_linear_models(
        preprocessor.transform(train_df.filter(is_validation())), candidates
    )
    auc_scores = dict(
        roc_summary(scored_df, "score", by=["candidate"])
        .select("candidate", "auc")
        .collect()
    )
    return GridSearchResult(
        "auc",
        {params: auc_scores.get(i) for i, params in enumerate(PARAM_GRID)},
        larger_is_better=True,
    )


def with_probability(model: PipelineModel, samples_df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` that each sample is potable, and a ``prediction`` of 1.0 or 0.0."""
    positive_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(samples_df).select(
        *samples_df.columns, positive_prob.alias("probability"), "prediction"
    )


def compute_measurement_auc(samples_df: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each measurement against potability, without imputation."""
    labeled_df = samples_df.filter(has_label()).withColumnRenamed("potability", "label")
    auc_df = roc_summary(
        unpivot_finite_values(labeled_df, MEASUREMENTS, keep=["label"]),
        "value",
        by=["measurement"],
    )
    measurements_df = create_literal_df(
        samples_df.sparkSession,
        [(name,) for name in MEASUREMENTS],
        "measurement string",
    )
    result_df = measurements_df.join(auc_df, "measurement", "left").fillna(
        0, ["positives", "negatives"]
    )
    return result_df.select("measurement", "positives", "negatives", "auc", "hard_auc")


def compute_measurement_drift(train_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute each measurement's Kolmogorov-Smirnov distance between training and incoming data, without imputation."""
    reference_df = unpivot_finite_values(train_df, MEASUREMENTS).withColumn(
        "label", F.lit(0)
    )
    current_df = unpivot_finite_values(incoming_df, MEASUREMENTS).withColumn(
        "label", F.lit(1)
    )
    distances_df = ks_distance(
        reference_df.unionByName(current_df), "value", by=["measurement"]
    )
    return distances_df.selectExpr(
        "measurement",
        "negatives AS training_count",
        "positives AS incoming_count",
        "distance",
    )


def _fit_regression(
    features_df: DataFrame, params: Hyperparameters, tolerance: float = TOLERANCE
) -> LogisticRegressionModel:
    stopping_criteria = {"maxIter": MAX_ITERATIONS, "tol": tolerance}
    lr_model = LogisticRegression(
        featuresCol="features_sc", **stopping_criteria, **params.as_params()
    ).fit(features_df)
    iterations = lr_model.summary.totalIterations
    if iterations < MAX_ITERATIONS:
        log.info("the fit converged after %d iterations with %s", iterations, params)
    else:
        log.warning(
            "the fit did not converge in %d iterations with %s", iterations, params
        )
    return lr_model
