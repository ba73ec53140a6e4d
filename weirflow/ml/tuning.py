"""Hyperparameter tuning for linear models using a validation split."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.session import create_literal_df


class Hyperparameters(NamedTuple):
    """Regularization strength, whether to fit an intercept, and the elastic net L1 ratio."""

    reg_param: float = 0.01
    fit_intercept: bool = True
    elastic_net: float = 0.0

    def as_params(self) -> dict[str, object]:
        """Return the hyperparameters as keyword arguments for MLlib's linear estimators."""
        return {
            "regParam": self.reg_param,
            "fitIntercept": self.fit_intercept,
            "elasticNetParam": self.elastic_net,
        }


# The twelve grid search combinations: two regularization strengths, without and with intercept, three L1 ratios.
PARAM_GRID = tuple(
    Hyperparameters(*values)
    for values in itertools.product((0.1, 0.01), (False, True), (0.0, 0.5, 1.0))
)


@dataclass(frozen=True)
class GridSearchResult:
    """The validation ``metric`` per hyperparameter combination, or ``None`` where it is undefined on the validation set."""

    metric: str
    scores: Mapping[Hyperparameters, float | None]
    larger_is_better: bool

    @property
    def best(self) -> Hyperparameters:
        """The first combination with the best score, or the default hyperparameters if none has a score."""
        scored_params = [
            params for params, score in self.scores.items() if score is not None
        ]
        return (max if self.larger_is_better else min)(
            scored_params, key=self.scores.get, default=Hyperparameters()
        )

    def report(self, spark: SparkSession, test_score: float | None) -> DataFrame:
        """Return one row per combination. Only the best was refitted and tested, so only it has a test score."""
        best_params = self.best
        rows = [
            (
                *params,
                score,
                params == best_params,
                test_score if params == best_params else None,
            )
            for params, score in self.scores.items()
        ]
        schema = (
            "reg_param double, fit_intercept boolean, elastic_net double, "
            f"validation_{self.metric} double, is_best boolean, test_{self.metric} double"
        )
        return create_literal_df(spark, rows, schema)


def score_linear_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score every row with every linear model in one pass, returning ``label``, ``candidate`` (model index) and ``score``.

    The score is the prediction for linear regression and the log odds for logistic regression.
    """

    def build_score_expr(model: Model) -> str:
        terms = (
            f"{weight!r}D * x[{i}]"
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        return " + ".join([*terms, f"double('{model.intercept!r}')"])

    features_df = df.select(
        "label", vector_to_array(F.col(models[0].getFeaturesCol())).alias("x")
    )
    scores = F.array(*(F.expr(build_score_expr(model)) for model in models))
    return features_df.select("label", F.posexplode(scores).alias("candidate", "score"))


def coefficients(
    spark: SparkSession, model: Model, feature_names: Sequence[str]
) -> DataFrame:
    """Return a linear model's coefficient for each feature, plus an 'intercept' row."""
    weights = zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
    return create_literal_df(
        spark,
        [*weights, ("intercept", model.intercept)],
        "term string, coefficient double",
    )
