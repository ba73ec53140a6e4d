"""Jobs that train, evaluate and save models.

Every fitted stage, including location indexing and scaling, is fitted on the training set only and saved with its
model. Returned models are always reloaded from storage, so they match the ones used for scoring.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.ml import houses, water
from weirflow.ml.categories import split_indexer
from weirflow.ml.datasets import held_out_rows, training_rows
from weirflow.ml.metrics import calibration, rmse, roc_summary, threshold_counts
from weirflow.ml.tuning import GridSearchResult, coefficients
from weirflow.operators.medians import exact_medians
from weirflow.session import create_literal_df, run_concurrently
from weirflow.storage import HadoopFileSystem
from weirflow.stores.models import load_model, save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceTrainingResult:
    """A saved price model and the valid sales that make up its training and test sets."""

    spec: houses.ModelSpec
    model_path: str
    sales: DataFrame
    search: GridSearchResult | None

    @cached_property
    def model(self) -> PipelineModel:
        """The model as loaded from storage."""
        return load_model(self.sales.sparkSession, self.model_path)

    def scored(self) -> DataFrame:
        """Return the sales with a ``prediction`` column."""
        return self.model.transform(self.sales)

    def report_rmse(self) -> float | None:
        """Log and return the RMSE on the test set."""
        test_rmse = self._scored_test_rows().agg(rmse()).first()[0]
        log.info("%s: test RMSE %s", self.spec.name, test_rmse)
        return test_rmse

    def error_by(self, column: str) -> DataFrame:
        """Return the test set's row count, mean price and RMSE grouped by ``column``, including the null group."""
        metrics = (
            F.count("*").alias("test_rows"),
            F.avg("label").alias("mean_price"),
            rmse().alias("rmse"),
        )
        return self._scored_test_rows().groupBy(column).agg(*metrics)

    def coefficients(self) -> DataFrame:
        """Return the intercept and each feature's coefficient (price per unit)."""
        return coefficients(
            self.sales.sparkSession, self.model.stages[-1], self.spec.features
        )

    def _scored_test_rows(self) -> DataFrame:
        # Spark does not push filters down through a VectorAssembler, so filter before transforming.
        return self.model.transform(held_out_rows(self.sales))


@dataclass(frozen=True)
class PotabilityTrainingResult:
    """A saved potability model and the valid samples that make up its training and test sets."""

    model_path: str
    samples: DataFrame
    search: GridSearchResult | None

    @cached_property
    def model(self) -> PipelineModel:
        """The model as loaded from storage."""
        return load_model(self.samples.sparkSession, self.model_path)

    def scored(self) -> DataFrame:
        """Return the samples with ``probability`` and ``prediction`` columns."""
        return water.with_probability(self.model, self.samples)

    def evaluation(self) -> DataFrame:
        """Return one row of test metrics: confusion matrix counts and ROC AUC for predictions and probabilities."""
        return roc_summary(self._scored_test_rows(), "probability", threshold=0.5)

    def roc_curve(self) -> DataFrame:
        """Return true and false positives on the test set at probability thresholds in steps of 1%."""
        return threshold_counts(self._scored_test_rows())

    def calibration(self) -> DataFrame:
        """Return the observed potability rate on the test set for each 10% bin of predicted probability."""
        return calibration(self._scored_test_rows())

    def report_auc(self) -> float | None:
        """Log and return the ROC AUC of the predicted probabilities on the test set."""
        auc = self.evaluation().first()["auc"]
        log.info("potability: test area under ROC %s", auc)
        return auc

    def _scored_test_rows(self) -> DataFrame:
        return water.with_probability(self.model, held_out_rows(self.samples))


def train_price_model(
    sales_df: DataFrame, spec: houses.ModelSpec, model_dir: str, quarantine_path: str
) -> PriceTrainingResult:
    """Train a price model and save it as ``<model_dir>/<spec.name>``, overwriting any existing model."""
    spark = sales_df.sparkSession
    model_path = f"{model_dir}/{spec.name}"
    valid_df = houses.validate_sales(sales_df, quarantine_path, spec)
    (fitted,) = houses.fit_models(training_rows(valid_df), [spec])
    save_model(spark, fitted.model, model_path)
    return PriceTrainingResult(spec, model_path, valid_df, fitted.search)


def compare_price_models(
    sales_df: DataFrame,
    model_dir: str,
    quarantine_path: str,
    specs: Sequence[houses.ModelSpec] = houses.ALL_MODELS,
) -> DataFrame:
    """Train and save several price models on the same split, evaluate them in one pass, and flag the lowest RMSE."""
    spark = sales_df.sparkSession
    valid_df = houses.validate_sales(sales_df, quarantine_path)
    fitted_models = houses.fit_models(training_rows(valid_df), specs)
    run_concurrently(
        spark,
        lambda fitted: save_model(
            spark, fitted.model, f"{model_dir}/{fitted.spec.name}"
        ),
        fitted_models,
    )

    indexers, regressors = zip(
        *(split_indexer(fitted.model) for fitted in fitted_models), strict=True
    )
    scored_df = PipelineModel(list(set(filter(None, indexers)))).transform(
        held_out_rows(valid_df)
    )
    for spec, regressor in zip(specs, regressors, strict=True):
        scored_df = regressor.transform(scored_df).select(
            *scored_df.columns, F.col("prediction").alias(spec.name)
        )
    test_count, *rmse_values = scored_df.agg(
        F.count("*"), *(rmse(spec.name) for spec in specs)
    ).first()
    best_spec = specs[rmse_values.index(min(rmse_values)) if test_count else 0]
    log.info("best price model: %s", best_spec.name)
    return create_literal_df(
        spark,
        [
            (
                fitted.spec.name,
                len(fitted.spec.features),
                fitted.train_rows,
                test_count,
                test_rmse,
                fitted.spec == best_spec,
            )
            for fitted, test_rmse in zip(fitted_models, rmse_values, strict=True)
        ],
        "model_name string, feature_count int, train_rows bigint, test_rows bigint, test_rmse double, is_best boolean",
    )


def train_potability_model(
    samples_df: DataFrame,
    model_path: str,
    quarantine_path: str,
    tuned: bool = False,
    median_fill: bool = False,
) -> PotabilityTrainingResult:
    """Train and save the potability model, overwriting any existing model.

    ``tuned`` runs a hyperparameter grid search first. ``median_fill`` imputes missing values with training set medians
    instead of constants. Either way, the fill values are saved in the model.
    """
    spark = samples_df.sparkSession
    valid_df = water.validate_samples(samples_df, quarantine_path)
    train_df = training_rows(valid_df)
    if train_df.isEmpty():
        raise ValueError("there are no usable samples to train on")
    fill_values = (
        water.median_fill_values(train_df) if median_fill else water.FILL_VALUES
    )
    search = water.run_grid_search(train_df, fill_values) if tuned else None
    save_model(
        spark,
        water.fit_model(train_df, search.best if search else None, fill_values),
        model_path,
    )
    return PotabilityTrainingResult(model_path, valid_df, search)


def fit_fill_values(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Save the exact median of each column as JSON, for imputing missing values in this and future data."""
    medians = exact_medians(df, columns)
    HadoopFileSystem(df.sparkSession).write_text(path, json.dumps(medians))
    log.info("stored the medians %s in %s", medians, path)


def load_fill_values(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load the values saved by ``fit_fill_values`` for use with ``fill_missing``."""
    return json.loads(HadoopFileSystem(spark).read_text(path))
