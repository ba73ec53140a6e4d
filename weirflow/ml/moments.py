"""Sufficient statistics for fitting any number of linear regressions in a single pass over the data.

For any regularization and feature set, a least-squares fit and its squared error depend only on the data's means and
covariances. MLlib recomputes these for every fit and scans the data again for the training summary, so a grid search
over twelve combinations would need 24 scans. Here Spark aggregates the moments once. MLlib then fits on a few synthetic
rows with exactly those moments, which produces the same model as fitting on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.session import create_literal_df, temporary_settings

# A variance below this fraction of a column's mean square is rounding error, and the column is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of pairwise products) of a constant 1 and the columns, after subtracting ``origin``."""

    columns: tuple[str, ...]
    origin: np.ndarray
    products: np.ndarray

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.products[0, 0])

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two groups from the same ``compute_moments`` call."""
        return Moments(self.columns, self.origin, self.products + other.products)

    def stand_ins(
        self, spark: SparkSession, zero_if_constant: Sequence[str] = ()
    ) -> DataFrame:
        """Build synthetic rows with these means and covariances: one pair per principal axis, symmetric about the mean.

        When fitting, pass the feature names as ``zero_if_constant``. MLlib computes a tiny variance for most nonzero
        constant columns, and then assigns them a huge coefficient.
        """
        mean_offset = self.products[0, 1:] / self.count
        covariance = self.products[1:, 1:] / self.count - np.outer(
            mean_offset, mean_offset
        )
        stddev = np.sqrt(covariance.diagonal().clip(min=0))
        # Column scales differ by many orders of magnitude, so take the principal axes from the correlation matrix.
        scale = np.where(stddev > 0, stddev, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
        deltas = (
            eigenvectors * np.sqrt(len(self.columns) * eigenvalues.clip(min=0))
        ).T * stddev
        rows = self.origin + mean_offset + np.vstack([deltas, -deltas])
        is_constant = (
            covariance.diagonal()
            <= _ROUNDING_TOLERANCE * self.products.diagonal()[1:] / self.count
        )
        rows[:, is_constant & np.isin(self.columns, zero_if_constant)] = 0
        return create_literal_df(
            spark, rows.tolist(), ", ".join(f"{name} double" for name in self.columns)
        ).coalesce(1)


def compute_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, Moments]:
    """Compute the moments of finite numeric columns for each distinct value of the low-cardinality ``group``."""
    first_row = df.select(*columns).first()
    if first_row is None:
        return {}
    # Shifting by an actual row avoids catastrophic cancellation with large means and gives constant columns zero variance.
    origin = np.array(first_row, dtype=float)
    shifted_exprs = [
        f"{name} - {value!r}D"
        for name, value in zip(columns, origin.tolist(), strict=True)
    ]
    terms = [F.expr(f"{term} AS x{i}") for i, term in enumerate(["1D", *shifted_exprs])]
    upper_indices = np.triu_indices(len(terms))
    product_sums = F.expr(
        f"array({', '.join(f'sum(x{i} * x{j})' for i, j in zip(*upper_indices, strict=True))})"
    )
    with temporary_settings(
        df.sparkSession, {"spark.sql.codegen.maxFields": str(len(terms) ** 2 + 100)}
    ):
        group_rows = (
            df.select(group.alias("group"), *terms)
            .groupBy("group")
            .agg(product_sums)
            .collect()
        )

    def to_symmetric_matrix(values: list[float]) -> np.ndarray:
        matrix = np.empty((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        return matrix

    return {
        key: Moments(tuple(columns), origin, to_symmetric_matrix(products))
        for key, products in group_rows
    }
