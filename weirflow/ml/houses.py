"""Linear regression models for house prices."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.functions.numbers import all_finite
from weirflow.ml.categories import fit_indexer, index_name
from weirflow.ml.datasets import is_validation, quarantine_invalid_rows, with_holdout
from weirflow.ml.metrics import rmse
from weirflow.ml.moments import Moments, compute_moments
from weirflow.ml.tuning import (
    PARAM_GRID,
    GridSearchResult,
    Hyperparameters,
    score_linear_models,
)
from weirflow.session import run_concurrently

# The numeric features of a sale, in schema order, and its two categorical features.
NUMERIC_FEATURES = (
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view_rating",
    "condition_rating",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
)
LOCATION_COLUMNS = ("city", "country")


@dataclass(frozen=True)
class ModelSpec:
    """A model's features and target, and whether its hyperparameters are tuned.

    The model is trained on sales whose ``target`` and ``required`` columns are finite. The standard models all
    require the same columns, so that they are compared on the same rows.
    """

    name: str
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    with_location: bool = False
    tuned: bool = False
    target: str = "price"
    required: tuple[str, ...] = NUMERIC_FEATURES

    @property
    def features(self) -> list[str]:
        """The columns that make up the feature vector."""
        return [
            *self.numeric,
            *(map(index_name, LOCATION_COLUMNS) if self.with_location else ()),
        ]

    def assembler(self) -> VectorAssembler:
        """Create the stage that assembles the ``features`` vector."""
        return VectorAssembler(inputCols=self.features, outputCol="features")


_WITHOUT_RENOVATION = tuple(name for name in NUMERIC_FEATURES if name != "yr_renovated")
NUMERIC_MODEL = ModelSpec("model_1")
LOCATION_MODEL = ModelSpec("model_2", with_location=True)
TUNED_MODEL = ModelSpec("model_5", with_location=True, tuned=True)
ALL_MODELS = (
    NUMERIC_MODEL,
    LOCATION_MODEL,
    ModelSpec("model_3", _WITHOUT_RENOVATION),
    ModelSpec("model_4", _WITHOUT_RENOVATION, with_location=True),
    TUNED_MODEL,
)


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline that maps a sale's columns to a ``prediction``, with its grid search result if it was tuned."""

    spec: ModelSpec
    model: PipelineModel
    train_rows: int
    search: GridSearchResult | None


def has_valid_features(model: PipelineModel) -> Column:
    """True for a house with finite values for all the numeric features of a fitted model."""
    location_index_cols = set(map(index_name, LOCATION_COLUMNS))
    return all_finite(
        name
        for name in model.stages[-2].getInputCols()
        if name not in location_index_cols
    )


def is_valid_sale(spec: ModelSpec = NUMERIC_MODEL) -> Column:
    """True for a sale whose target and required columns are finite. Zero prices, outliers and duplicates are valid."""
    return all_finite([spec.target, *spec.required])


def with_label_and_split(
    valid_sales_df: DataFrame, spec: ModelSpec = NUMERIC_MODEL
) -> DataFrame:
    """Add ``data_split`` and a ``label`` column containing the target."""
    return with_holdout(valid_sales_df).withColumn(
        "label", F.col(spec.target).cast("double")
    )


def validate_sales(
    sales_df: DataFrame, quarantine_path: str, spec: ModelSpec = NUMERIC_MODEL
) -> DataFrame:
    """Return the valid sales with ``label`` and ``data_split``. Invalid sales are counted and quarantined."""
    return with_label_and_split(
        quarantine_invalid_rows(sales_df, is_valid_sale(spec), quarantine_path).usable,
        spec,
    )


def fit_preprocessing(train_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the preprocessing pipeline that builds ``features`` from a sale's columns."""
    indexers = [fit_indexer(train_df, LOCATION_COLUMNS)] if spec.with_location else []
    return PipelineModel([*indexers, spec.assembler()])


def fit_models(train_df: DataFrame, specs: Sequence[ModelSpec]) -> list[FittedModel]:
    """Fit all models, including grid searches, using one shared location indexer and one pass over the training data."""
    spark = train_df.sparkSession
    indexers = (
        [fit_indexer(train_df, LOCATION_COLUMNS)]
        if any(spec.with_location for spec in specs)
        else []
    )
    columns = [
        *dict.fromkeys(name for spec in specs for name in spec.features),
        "label",
    ]
    split_moments = compute_moments(
        PipelineModel(indexers).transform(train_df), columns, group=is_validation()
    )
    if not split_moments:
        raise ValueError("there are no usable sales to train on")
    total_moments = reduce(operator.add, split_moments.values())

    def fit_spec(spec: ModelSpec) -> FittedModel:
        assembler = spec.assembler()
        search = (
            _run_grid_search(
                spark, assembler, split_moments.get(False), split_moments.get(True)
            )
            if spec.tuned
            else None
        )
        synthetic_df = assembler.transform(
            total_moments.stand_ins(spark, spec.features)
        )
        lr_model = _build_regression(search.best if search else Hyperparameters()).fit(
            synthetic_df
        )
        stages = [*(indexers if spec.with_location else []), assembler, lr_model]
        return FittedModel(spec, PipelineModel(stages), total_moments.count, search)

    return run_concurrently(spark, fit_spec, specs)


def _build_regression(params: Hyperparameters) -> LinearRegression:
    return LinearRegression(solver="normal", maxIter=10, **params.as_params())


def _run_grid_search(
    spark: SparkSession,
    assembler: VectorAssembler,
    train_moments: Moments | None,
    validation_moments: Moments | None,
) -> GridSearchResult:
    rmse_scores = {}
    if train_moments and validation_moments:
        synthetic_df = assembler.transform(
            train_moments.stand_ins(spark, assembler.getInputCols())
        )
        candidates = run_concurrently(
            spark,
            lambda params: _build_regression(params).fit(synthetic_df),
            PARAM_GRID,
        )
        scored_df = score_linear_models(
            assembler.transform(validation_moments.stand_ins(spark)), candidates
        )
        rmse_scores = dict(scored_df.groupBy("candidate").agg(rmse("score")).collect())
    return GridSearchResult(
        "rmse",
        {params: rmse_scores.get(i) for i, params in enumerate(PARAM_GRID)},
        larger_is_better=False,
    )
