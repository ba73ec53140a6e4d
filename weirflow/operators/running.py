"""Running aggregates and row numbers for data too large to sort in one task.

An ordered window over a whole table, or over a few huge groups, runs in one task per group. This module instead
range-partitions the rows by sort order. Each range is aggregated in its own task, starting from a seed row that holds
the aggregate of all preceding ranges.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.session import create_literal_df
from weirflow.storage import materialize

# monotonically_increasing_id stores the row index in this many lower bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total.

    ``order_by`` must be unique within each group.
    """
    return _accumulate(df, columns, order_by, within, F.sum).fillna(
        0, [f"{name}_before" for name in columns]
    )


def running_max(
    df: DataFrame,
    column: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows (null for the first row).

    ``order_by`` must be unique within each group.
    """
    return _accumulate(df, [column], order_by, within, F.max).drop(f"{column}_total")


def number_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Add a consecutive, zero-based row number in input order, without shuffling the rows."""
    # The IDs depend on the partitioning, so materialize them before they are read twice.
    with_ids = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()), "numbering"
    )
    with_ids = with_ids.withColumn("_task", F.shiftright("_id", _ROW_INDEX_BITS))
    partition_sizes = dict(sorted(with_ids.groupBy("_task").count().collect()))
    offsets = zip(
        partition_sizes,
        itertools.accumulate(partition_sizes.values(), initial=0),
        strict=False,
    )
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_task bigint, _start bigint"
    )
    row_number = F.col("_start") + F.col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return with_ids.join(F.broadcast(offsets_df), "_task").select(
        *df.columns, row_number.alias(output_column)
    )


def is_first_in_partition() -> Column:
    """Return a column that is true for the first row of each Spark partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1) == 0


def _accumulate(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    within: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each column over the group's preceding rows (``<column>_before``) and all rows (``<column>_total``)."""
    # Range bounds are sampled and differ between evaluations, so materialize each row's range ID.
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged = materialize(partitioned, "ranges")

    group_window = Window.partitionBy(*within)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        ranged.groupBy(*within, "_range")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(
            *within,
            "_range",
            F.lit(True).alias("_is_seed"),
            *(agg_func(name).over(preceding_ranges).alias(name) for name in columns),
            *(
                agg_func(name).over(group_window).alias(f"_{name}_total")
                for name in columns
            ),
        )
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    seeded = ranged.unionByName(seeds, allowMissingColumns=True).repartitionById(
        len(ranged.inputFiles()), "_range"
    )
    range_window = Window.partitionBy("_range", *within).orderBy(
        F.desc_nulls_last("_is_seed"), *order_by
    )
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        f"{name}_before": agg_func(name).over(preceding_rows) for name in columns
    }
    aggregates |= {
        f"{name}_total": F.first(f"_{name}_total").over(preceding_rows)
        for name in columns
    }
    return (
        seeded.withColumns(aggregates)
        .filter(F.col("_is_seed").isNull())
        .select(*df.columns, *aggregates)
    )
