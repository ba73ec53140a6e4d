"""Category indexing: from 0 by descending frequency, ties by code point; null and unseen values share the next index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.operators.joins import join_table
from weirflow.operators.running import running_sums
from weirflow.session import create_literal_df
from weirflow.storage import create_scratch_folder

_INDEX_SCHEMA = "category string, category_index int"


def index_name(column: str) -> str:
    """Return the name of the index column for ``column``."""
    return f"{column}_index"


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and non-null ``category``, in a single pass for all columns."""
    return (
        _unpivot_categories(df, columns)
        .dropna()
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the index lookup table for columns of any cardinality. Each column's last index is the null category."""
    unpivoted_df = _unpivot_categories(df, columns).withColumn("row_count", F.lit(1))
    null_df = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        unpivoted_df.schema.toNullable(),
    )
    counts_df = (
        unpivoted_df.union(null_df)
        .groupBy("column_name", "category")
        .agg(F.sum("row_count").alias("row_count"))
    )
    order_by = [F.col("category").isNull(), F.desc("row_count"), "category"]
    ranked_df = running_sums(
        counts_df.withColumn("one", F.lit(1)), ["one"], order_by, within=["column_name"]
    )
    index_col = F.col("one_before").cast("int").alias("category_index")
    return ranked_df.select("column_name", index_col, "category", "row_count")


def find_unseen_categories(
    incoming_df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return row counts for the categories in ``incoming_df`` that do not appear in the training data."""
    known_df = count_categories(train_df, columns)
    return count_categories(incoming_df, columns).join(
        known_df, ["column_name", "category"], "left_anti"
    )


class CategoryIndexer(Transformer):
    """Adds index columns by joining a persisted category index of any size, partitioned by column name.

    Each column's lookup table is broadcast if it is small. Otherwise a skewed category is spread across many tasks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__()
        self._spark, self._path = spark, path

    def save(self, path: str) -> None:
        """Copy the category index to a new directory."""
        _store(self._index(), path)

    @cached_property
    def _spare_numbers(self) -> list[tuple[int, str]]:
        """Ascending (index for unseen values, column name) pairs. That index also equals the column's cardinality."""
        return sorted(
            self._index()
            .filter(F.col("category").isNull())
            .select("category_index", "column_name")
            .collect()
        )

    def _index(self) -> DataFrame:
        return self._spark.read.schema(
            f"{_INDEX_SCHEMA}, row_count bigint, column_name string"
        ).parquet(self._path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for unseen_index, name in self._spare_numbers:
            lookup_df = self._spark.read.schema(_INDEX_SCHEMA).parquet(
                f"{self._path}/column_name={name}"
            )
            joined_df = join_table(
                dataset, lookup_df.toDF(name, "_number"), name, dataset.columns, "left"
            )
            index_col = F.coalesce("_number", F.lit(unseen_index)).cast("double")
            dataset = joined_df.select(
                *dataset.columns, index_col.alias(index_name(name))
            )
        return dataset


def fit_indexer(train_df: DataFrame, columns: Sequence[str]) -> CategoryIndexer:
    """Fit a ``CategoryIndexer`` on ``train_df``, for use as the first stage of a pipeline."""
    path = f"{create_scratch_folder(train_df.sparkSession, 'categories')}/index"
    _store(build_category_index(train_df, columns), path)
    return CategoryIndexer(train_df.sparkSession, path)


def split_indexer(model: PipelineModel) -> tuple[CategoryIndexer | None, PipelineModel]:
    """Split a pipeline into its ``CategoryIndexer``, if any, and the remaining MLlib stages."""
    first, *rest = model.stages
    return (
        (first, PipelineModel(rest))
        if isinstance(first, CategoryIndexer)
        else (None, model)
    )


def _store(index_df: DataFrame, path: str) -> None:
    index_df.write.partitionBy("column_name").parquet(path)


def _unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "category")
