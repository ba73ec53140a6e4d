"""SparkSession setup and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Make AQE split skewed join partitions more aggressively than it does by default.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# Let a task write several output partitions concurrently instead of sorting by the partition columns first.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression costs several JVM calls in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.RLock()
_CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "weirflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a session in UTC. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_settings(spark, _get_unset_defaults(spark, SKEW_SETTINGS))
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    shuffle_partitions: int | None = None,
) -> Iterator[None]:
    """Apply ``shuffle_partitions`` and any ``defaults`` the user has not set, restoring previous values on exit."""
    with _SETTINGS_LOCK:
        overrides = _get_unset_defaults(spark, defaults) | (
            {_SHUFFLE_PARTITIONS: shuffle_partitions} if shuffle_partitions else {}
        )
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        _apply_settings(spark, overrides)
        try:
            yield
        finally:
            _apply_settings(spark, previous_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, without a shuffle.

    Use this for aggregations with few groups and large partial results, such as sketches. The number of partial
    results to merge then scales with cluster size rather than with the number of input splits.
    """
    spark = df.sparkSession
    return df.coalesce(
        4 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size that Spark reckons for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool, so the cluster is not idle between Spark jobs."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
