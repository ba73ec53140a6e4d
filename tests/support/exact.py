"""NumPy reference implementations of the models and their evaluation metrics."""

from collections import Counter

import numpy as np
import pandas as pd

from weirflow.ml.houses import NUMERIC_FEATURES, LOCATION_COLUMNS
from weirflow.ml.water import FILL_VALUES, MEASUREMENTS
from weirflow.sources.tables import table_path


def load_valid_sales(data_dir: str) -> pd.DataFrame:
    """Load valid sales in row ID order, with split flags and location indices fitted on the training set."""
    sales = _split(
        pd.read_parquet(table_path(data_dir, "house_prices")),
        ["price", *NUMERIC_FEATURES],
    )
    return with_location_indices(sales, sales[sales.is_training])


def with_location_indices(houses: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    for column in LOCATION_COLUMNS:
        counts = Counter(train_df[column].dropna())
        ranked = sorted(counts, key=lambda name: (-counts[name], name))
        indices = [
            ranked.index(name) if name in counts else len(ranked)
            for name in houses[column]
        ]
        houses = houses.assign(**{f"{column}_index": indices})
    return houses


def load_valid_samples(data_dir: str) -> pd.DataFrame:
    """Load valid water samples in row ID order, with missing values imputed and split flags added."""
    samples = pd.read_parquet(table_path(data_dir, "water_samples")).fillna(FILL_VALUES)
    return _split(samples[samples.potability.isin([0, 1])], MEASUREMENTS)


def filter_finite_rows(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)]


def least_squares_prices(
    train_df: pd.DataFrame, features, houses: pd.DataFrame
) -> np.ndarray:
    """Predict prices by ridge regression. As in MLlib, the 0.01 L2 penalty is divided by the label's standard deviation."""
    values = train_df[list(features)].to_numpy(float)
    mean = values.mean(axis=0)
    scale = np.where(values.std(axis=0) > 0, values.std(axis=0), np.inf)
    x_train, x_predict = (
        (df[list(features)].to_numpy(float) - mean) / scale for df in (train_df, houses)
    )
    penalty = 0.01 / train_df.price.std(ddof=0) * len(x_train) * np.eye(len(mean))
    weights = np.linalg.solve(
        x_train.T @ x_train + penalty,
        x_train.T @ (train_df.price - train_df.price.mean()),
    )
    return x_predict @ weights + train_df.price.mean()


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


class ReferenceLogisticRegression:
    """Minimises mean log loss plus an elastic-net penalty using Newton's method with coordinate descent."""

    def __init__(
        self,
        train_df: pd.DataFrame,
        reg_param: float = 0.01,
        intercept: bool = True,
        l1_ratio: float = 0,
    ) -> None:
        self._deviations = train_df[list(MEASUREMENTS)].std().to_numpy()
        x_train = np.column_stack(
            [self.scaled(train_df), np.full(len(train_df), float(intercept))]
        )
        penalties = np.array([reg_param] * len(MEASUREMENTS) + [0])
        coefs = np.zeros(x_train.shape[1])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-x_train @ coefs))
            gradient = (
                x_train.T @ (probs - train_df.potability.to_numpy()) / len(x_train)
                + (1 - l1_ratio) * penalties * coefs
            )
            hessian = (x_train.T * probs * (1 - probs)) @ x_train / len(
                x_train
            ) + np.diag((1 - l1_ratio) * penalties)
            if not l1_ratio:
                coefs -= np.linalg.lstsq(hessian, gradient)[0]
                continue
            for j in np.tile(np.flatnonzero(hessian.diagonal()), 100):
                rho = hessian[j, j] * coefs[j] - gradient[j]
                new_coef = (
                    np.sign(rho)
                    * max(abs(rho) - l1_ratio * penalties[j], 0)
                    / hessian[j, j]
                )
                gradient += hessian[j] * (new_coef - coefs[j])
                coefs[j] = new_coef
        self.weights = coefs[:-1]
        self.intercept = coefs[-1]

    def scaled(self, samples: pd.DataFrame) -> np.ndarray:
        return samples[list(MEASUREMENTS)].to_numpy(float) / np.where(
            self._deviations > 0, self._deviations, np.inf
        )

    def probability(self, samples: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scaled(samples) @ self.weights + self.intercept)))


def pairwise_roc_auc(scores, labels) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _split(df: pd.DataFrame, required_columns) -> pd.DataFrame:
    valid_df = filter_finite_rows(df, required_columns).sort_values("row_id")
    is_training = valid_df.row_id % 5 != 0
    is_validation = (valid_df.row_id % 25).between(1, 4)
    return valid_df.assign(
        is_training=is_training,
        is_validation=is_validation,
        is_fitting=is_training & ~is_validation,
    )
