"""A counter stream backed by Spark's rate source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rate_stream(spark: SparkSession, rows_per_second: int = 10) -> DataFrame:
    """Return an unbounded stream of ``tick_value`` counting up from 0, with its scheduled timestamp ``tick_at``."""
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    return rate_df.select(
        F.col("value").alias("tick_value"), F.col("timestamp").alias("tick_at")
    )
