"""Medians of numeric columns, and imputation of missing values with medians or constants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.numbers import is_finite
from weirflow.operators.running import running_sums
from weirflow.session import coalesce_for_aggregation

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def fill_column(name: str, value: float | None) -> Column:
    """Return the column with null and NaN replaced by ``value``."""
    return F.coalesce(F.when(~F.isnan(name), F.col(name)), F.lit(value).cast("double"))


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in the named columns. Infinities and all other columns are unchanged."""
    return df.withColumns(
        {name: fill_column(name, value) for name, value in fill_values.items()}
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``keep``, the column name as ``measurement``, and ``value``."""
    return df.unpivot(list(keep), list(columns), "measurement", "value").filter(
        is_finite("value")
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or ``None`` if it has none.

    Spark's ``median`` collects all distinct values of a column in one task. This instead builds a histogram and finds
    the middle one or two values with a distributed running sum of the counts.
    """
    histogram = (
        unpivot_finite_values(df, columns).groupBy("measurement", "value").count()
    )
    cumulative = running_sums(histogram, ["count"], ["value"], within=["measurement"])
    count_before = F.col("count_before")
    total = F.col("count_total")
    middle_values = cumulative.filter(
        (2 * count_before <= total) & (2 * (count_before + F.col("count")) >= total)
    )
    medians = dict(middle_values.groupBy("measurement").agg(F.avg("value")).collect())
    return {name: medians.get(name) for name in columns}


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's approximate median and its finite and non-finite counts, in one pass without sorting."""
    summaries = [
        F.struct(
            F.lit(name).alias("measurement"),
            F.count_if(is_finite(name)).alias("value_count"),
            F.count_if(~is_finite(name)).alias("missing_count"),
            F.percentile_approx(
                F.when(is_finite(name), F.col(name)), 0.5, SKETCH_ACCURACY
            ).alias("approx_median"),
        )
        for name in columns
    ]
    return (
        coalesce_for_aggregation(df)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )
