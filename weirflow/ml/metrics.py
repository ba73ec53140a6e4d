"""Evaluation metrics implemented as aggregations, so that many models or groups are evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.running import running_sums
from weirflow.session import create_literal_df
from weirflow.storage import materialize


def rmse(prediction_col: str = "prediction", label_col: str = "label") -> Column:
    """Return the root mean squared error of a group, or null if it has no rows."""
    return F.sqrt(F.avg((F.col(prediction_col) - F.col(label_col)) ** 2))


def evaluate_mean_baselines(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the test RMSE of two baselines that predict the mean training ``label``: overall and per group.

    A group that is null or has no training rows falls back to the overall mean. The squared error of a constant
    prediction follows from the count, mean and variance of a group's test rows, so this needs one scan and no join.
    """
    train_label, test_label = (
        F.when(F.col("data_split") == split, F.col("label"))
        for split in ("train", "test")
    )
    summary_df = df.groupBy(group_col).agg(
        F.count(train_label).alias("training_rows"),
        F.sum(train_label).alias("training_sum"),
        F.count(test_label).alias("test_rows"),
        F.avg(test_label).alias("test_mean"),
        F.var_pop(test_label).alias("test_variance"),
    )
    stats_df = materialize(summary_df, "baselines")
    overall_mean = F.lit(
        stats_df.agg(
            F.try_divide(F.sum("training_sum"), F.sum("training_rows"))
        ).first()[0]
    ).cast("double")
    group_mean = F.when(
        F.col(group_col).isNotNull(), F.try_divide("training_sum", "training_rows")
    )

    def evaluate(name: str, prediction: Column) -> Column:
        squared_error = F.col("test_rows") * (
            F.col("test_variance") + (F.col("test_mean") - prediction) ** 2
        )
        test_count = F.coalesce(F.sum("test_rows"), F.lit(0))
        test_rmse = F.sqrt(F.try_divide(F.sum(squared_error), test_count))
        return F.struct(
            F.lit(name).alias("baseline"),
            test_count.alias("test_rows"),
            test_rmse.alias("rmse"),
        )

    baselines = F.array(
        evaluate("overall_mean", overall_mean),
        evaluate(f"{group_col}_mean", F.coalesce(group_mean, overall_mean)),
    )
    return stats_df.agg(baselines.alias("baselines")).select(F.inline("baselines"))


def roc_summary(
    df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    threshold: float | None = None,
) -> DataFrame:
    """Compute ROC metrics for ``score_col`` against the binary ``label``, per group.

    ``auc`` is the exact fraction of positive-negative pairs that the score ranks correctly, with ties counting as
    half. Pairs are never materialized: each distinct score is weighted by the cumulative count of negatives below it.
    ``true_positives`` and ``false_positives`` count the rows above ``threshold``, which defaults to the group's lower
    median, and ``hard_auc`` is the AUC of the predictions at that threshold. Both AUCs are null if a class is empty.
    """
    cumulative_df = running_sums(
        _count_by_class(df, *by, score_col),
        ["positives", "negatives"],
        [score_col],
        within=by,
    )
    if threshold is None:
        count_below, total = (
            F.col(f"positives_{suffix}") + F.col(f"negatives_{suffix}")
            for suffix in ("before", "total")
        )
        is_above_threshold = 2 * count_below >= total
    else:
        is_above_threshold = F.col(score_col) > threshold
    concordant_pairs = F.col("positives") * (
        F.col("negatives_before") + F.col("negatives") / 2
    )
    counts_df = cumulative_df.groupBy(*by).agg(
        *_confusion_counts(is_above_threshold),
        F.sum(concordant_pairs).alias("ordered_pairs"),
    )
    tpr = F.try_divide("true_positives", "positives")
    fpr = F.try_divide("false_positives", "negatives")
    total_pairs = F.col("positives").cast("double") * F.col("negatives")
    auc_cols = {
        "hard_auc": (tpr + 1 - fpr) / 2,
        "auc": F.try_divide("ordered_pairs", total_pairs),
    }
    return counts_df.withColumns(auc_cols).drop("ordered_pairs")


def threshold_counts(df: DataFrame, probability_col: str = "probability") -> DataFrame:
    """Compute class totals and true and false positive counts for each ``threshold_percent`` from 0 to 100.

    Rows are pre-aggregated by the number of thresholds they exceed, which leaves at most 102 rows to explode.
    """
    nearest_percent = F.rint(F.col(probability_col) * 100)
    num_exceeded = (
        (nearest_percent + (F.col(probability_col) > nearest_percent / 100).cast("int"))
        .cast("int")
        .alias("exceeded")
    )
    zero_counts_df = create_literal_df(
        df.sparkSession, [(0, 0, 0)], "exceeded int, positives bigint, negatives bigint"
    )
    return (
        _count_by_class(df, num_exceeded)
        .unionByName(zero_counts_df)
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("threshold_percent")
        .agg(*_confusion_counts(F.col("exceeded") > F.col("threshold_percent")))
    )


def calibration(df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted ``probability`` and observed positive rate for each non-empty bin, indexed from 0."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return df.groupBy(bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_share"),
    )


def ks_distance(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between the values with ``label`` 1 and 0, per group.

    This is the maximum absolute difference between the two empirical CDFs, or null if either class is empty.
    """
    class_cols = ["positives", "negatives"]
    cumulative_df = running_sums(
        _count_by_class(df, *by, value_col), class_cols, [value_col], within=by
    )
    positive_cdf, negative_cdf = (
        F.try_divide(F.col(f"{name}_before") + F.col(name), f"{name}_total")
        for name in class_cols
    )
    class_counts = (F.sum(name).alias(name) for name in class_cols)
    return cumulative_df.groupBy(*by).agg(
        *class_counts, F.max(F.abs(positive_cdf - negative_cdf)).alias("distance")
    )


def _count_by_class(df: DataFrame, *by: Column | str) -> DataFrame:
    label = F.col("label")
    return df.groupBy(*by).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )


def _confusion_counts(is_above_threshold: Column) -> list[Column]:
    """Aggregate the ``positives`` and ``negatives`` columns into class totals and true and false positive counts."""
    count_exprs = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "true_positives": F.when(is_above_threshold, F.col("positives")),
        "false_positives": F.when(is_above_threshold, F.col("negatives")),
    }
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    ]
