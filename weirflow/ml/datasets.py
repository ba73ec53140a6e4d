"""Dataset preparation: quarantining invalid rows and creating train, validation and test splits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.numbers import is_multiple, deterministic_uniform
from weirflow.stores.versions import VersionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The valid rows, along with the count and Parquet directory of the quarantined rows."""

    usable: DataFrame
    set_aside_count: int
    set_aside_folder: str


def quarantine_invalid_rows(
    df: DataFrame, is_valid: Column, quarantine_path: str
) -> ValidationResult:
    """Keep the rows that satisfy ``is_valid``, which must never be null, and quarantine the rest for inspection."""
    spark = df.sparkSession
    with VersionStore(spark, quarantine_path).write(replacing_from=0) as output_dir:
        df.filter(~is_valid).write.mode("append").parquet(output_dir)
    # An Observation could count rows during the write, but in Spark 4.1 a session that has used one can no longer
    # apply newly fitted models. This count reads only the Parquet footers.
    invalid_count = spark.read.schema(df.schema).parquet(output_dir).count()
    log.info("set aside %d unusable rows in %s", invalid_count, output_dir)
    return ValidationResult(df.filter(is_valid), invalid_count, output_dir)


def with_holdout(df: DataFrame) -> DataFrame:
    """Add ``data_split``: 'test' for every fifth ``row_id``, else 'train'. All models share this split."""
    return df.withColumn(
        "data_split", F.when(is_multiple("row_id", 5), "test").otherwise("train")
    )


def with_random_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 12345
) -> DataFrame:
    """Add a pseudorandom ``data_split``, derived deterministically from ``row_id`` and the seed.

    Unlike with ``randomSplit``, a row stays in the same split when the table is reordered, repartitioned or appended to.
    """
    return df.withColumn(
        "data_split",
        F.when(deterministic_uniform("row_id", seed) < test_fraction, "test").otherwise(
            "train"
        ),
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``data_split`` is 'train'."""
    return df.filter(F.col("data_split") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``data_split`` is 'test'."""
    return df.filter(F.col("data_split") == "test")


def is_validation() -> Column:
    """True for the 20% of training rows used as the validation set for hyperparameter tuning."""
    return F.pmod("row_id", F.lit(25)).between(1, 4)
