"""DataFrame helpers for text UDFs, materializing intermediate tables, bounded sampling and skew-aware joins."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from weirflow.llm.support.texts import chunks
from weirflow.session import (
    SKEW_SETTINGS,
    fits_broadcast,
    get_shuffle_partitions,
    temporary_settings,
)
from weirflow.storage import create_scratch_folder, temporary_folder

# Mixture planning collects one total per source to the driver, so the number of sources is capped.
MAX_SOURCES = 100_000

# Shuffle files can be cleaned up once the table is written.
_WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Writes a DataFrame to shared storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def with_text_results(
    docs: DataFrame, work: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply ``work`` to chunks of the ``text`` column, adding or replacing the columns declared in ``schema``."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_chunk(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(work(texts), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in chunks(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    results = F.arrow_udf(process_batch, result_type).asNondeterministic()(
        F.col("text").cast("string")
    )
    return with_struct_fields(docs, results, result_type.names)


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and expand its fields ``names`` into columns, replacing any of the same name."""
    struct_col = unique_column_name(rows, "fields")
    return (
        rows.withColumn(struct_col, struct)
        .drop(*names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing
    )


def keep_result(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared storage and read it back. The files persist until the application ends."""
    return _written(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


@contextmanager
def working_tables(rows: DataFrame, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes tables in the session's shared storage. The tables are deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(rows.sparkSession, label) as folder:
        yield lambda table: _written(table, f"{folder}/{next(table_ids)}")


def bounded_sample(
    rows: DataFrame, limit: int, total_rows: int, by: Sequence[str]
) -> DataFrame:
    """Sample up to ``limit`` of ``total_rows`` rows, taking the smallest hashes of the ``by`` columns in order."""
    sample_key = uniform(*by)
    # Filter first so tasks emit little more than the sample in total, regardless of the number of tasks.
    return (
        rows.where(sample_key <= (1.2 * limit + 100) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def join_lookup(
    rows: DataFrame, key: str, table: DataFrame, salt: Column | str
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with at most one row per key, using null-safe equality.

    The table is broadcast if it fits Spark's broadcast threshold. Otherwise the join is salted by ``salt``. Each lookup
    row is replicated only to the salt buckets its key uses, which spreads hot keys at no extra cost for rare ones.
    """
    lookup_key, bucket, lookup_bucket = (
        unique_column_name(rows, prefix) for prefix in ("key", "lane", "other_lane")
    )
    table = table.withColumnRenamed(key, lookup_key)
    keys_match = F.col(key).eqNullSafe(F.col(lookup_key))
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys_match, "left").drop(lookup_key)
    salted = rows.withColumn(
        bucket,
        F.pmod(F.xxhash64(salt), F.lit(4 * get_shuffle_partitions(rows.sparkSession))),
    )
    replicated = (
        salted.select(key, F.col(bucket).alias(lookup_bucket))
        .distinct()
        .join(table, keys_match)
        .drop(key)
    )
    return salted.join(
        replicated, keys_match & (F.col(bucket) == F.col(lookup_bucket)), "left"
    ).drop(lookup_key, bucket, lookup_bucket)


def sum_by_source(rows: DataFrame, value_col: str) -> dict[str | None, int]:
    """Sum a column per ``source`` and return the totals with sources in code point order, null last."""
    totals = rows.groupBy("source").agg(F.sum(value_col)).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mixture takes at most {MAX_SOURCES} sources; combine them into fewer first"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(spark, _WRITE_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
