"""A persistent progress log of every micro-batch. Spark itself retains only about the last 100 updates per query."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from weirflow.storage import HadoopFileSystem

# The subset of Spark's progress JSON that the report uses.
_PROGRESS_SCHEMA = (
    "name string, batchId bigint, timestamp string, numInputRows bigint, inputRowsPerSecond double, "
    "processedRowsPerSecond double, durationMs map<string, bigint>, eventTime map<string, string>, "
    "stateOperators array<struct<numRowsTotal bigint, numRowsRemoved bigint, memoryUsedBytes bigint, "
    "numRowsDroppedByWatermark bigint>>"
)


class ProgressLogger(StreamingQueryListener):
    """Listens to a session's queries and writes a JSON progress file to ``folder`` as each micro-batch completes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._session = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._last_recorded: dict[str, int] = {}
        self._changed = threading.Condition()
        self._files.write_text(f"{folder}/_progress", "")

    def onQueryStarted(self, event) -> None:
        """No-op: only micro-batch progress is logged."""

    def onQueryTerminated(self, event) -> None:
        """No-op: only micro-batch progress is logged."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if is_batch(progress):
            filename = f"{progress.runId}-{progress.batchId:012d}.json"
            self._files.write_text(f"{self._folder}/_{filename}", progress.json)
            self._files.rename(
                f"{self._folder}/_{filename}", f"{self._folder}/{filename}"
            )
            with self._changed:
                self._last_recorded[str(progress.runId)] = progress.batchId
                self._changed.notify_all()

    def catch_up(self, query: StreamingQuery, timeout_seconds: float = 60) -> None:
        """Block until all of the query's completed micro-batches are logged. Listener events arrive asynchronously."""
        last_batch_id = max(
            (
                progress.batchId
                for progress in query.recentProgress
                if is_batch(progress)
            ),
            default=-1,
        )
        run_id = str(query.runId)
        with self._changed:
            if not self._changed.wait_for(
                lambda: self._last_recorded.get(run_id, -1) >= last_batch_id,
                timeout_seconds,
            ):
                raise TimeoutError(
                    f"batch {last_batch_id} of {query.name} was not recorded in {self._folder}"
                )

    def report(self, query: StreamingQuery) -> DataFrame:
        """Return the ``read_progress_report`` rows for one query, along with its current status."""
        self.catch_up(query)
        status_cols = F.lit(query.isActive).alias("is_active"), F.lit(
            query.status["message"]
        ).alias("status")
        progress_df = read_progress_report(self._session, self._folder).filter(
            F.col("query") == query.name
        )
        return progress_df.select(*status_cols, "*").drop("query")


@contextmanager
def recording_progress(spark: SparkSession, folder: str) -> Iterator[ProgressLogger]:
    """Register a ``ProgressLogger`` for the duration of the block."""
    listener = ProgressLogger(spark, folder)
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)


def read_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``ProgressLogger`` directory as one row per micro-batch: input rows, rates, watermark and state metrics.

    ``dropped_rows`` counts late rows at the stateful operator. For an aggregation, that is after partial aggregation
    has combined the rows of each group within a task.
    """

    def sum_state_metric(metric: str) -> Column:
        return F.aggregate(
            f"stateOperators.{metric}", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return spark.read.json(folder, _PROGRESS_SCHEMA).select(
        F.col("name").alias("query"),
        F.col("batchId").alias("batch_id"),
        F.col("timestamp").cast("timestamp").alias("started_at"),
        F.col("durationMs")["triggerExecution"].alias("duration_millis"),
        F.col("numInputRows").alias("input_rows"),
        F.col("inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
        F.col("eventTime")["watermark"].cast("timestamp").alias("watermark"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("memoryUsedBytes").alias("state_bytes"),
        sum_state_metric("numRowsRemoved").alias("forgotten_rows"),
        sum_state_metric("numRowsDroppedByWatermark").alias("dropped_rows"),
    )


def is_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether ``progress`` describes an executed micro-batch rather than an idle update."""
    return "addBatch" in progress.durationMs
