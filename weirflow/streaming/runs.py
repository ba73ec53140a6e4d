"""Trigger, checkpoint and Spark settings for starting a streaming query."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from weirflow.session import SKEW_SETTINGS, UNSORTED_WRITE_SETTINGS, temporary_settings
from weirflow.storage import HadoopFileSystem

_STREAM_SETTINGS = {
    **SKEW_SETTINGS,
    **UNSORTED_WRITE_SETTINGS,
    # State evicted by the watermark would otherwise stay in memory as part of the previous state store version. Only a
    # retried task needs that version, and it can load it from the checkpoint.
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    # No job has more than one stateful operator. With this disabled, Spark filters late rows using the watermark from
    # all previous micro-batches, instead of one that lags a micro-batch behind whenever there is a backlog.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

# RocksDB keeps state on the executors' disks, and checkpoints only each micro-batch's changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four, each of which has its own memory and checkpoint files.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_SKIP_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class OwnershipConflictError(ValueError):
    """Raised when a checkpoint or output directory belongs to another stream."""


@dataclass(frozen=True)
class StreamRun:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: The job's dedicated checkpoint directory. Restarting with it resumes where the job stopped.
        trigger_seconds: Processing-time trigger interval (0: as fast as possible); the job runs until stopped.
            ``None`` processes all available input and then terminates.
        state_partitions: Number of state partitions; defaults to the session's shuffle partitions. Cannot be changed
            after the first start.
        state_on_disk: Keep state in RocksDB, which is slower than on-heap state but not limited by heap size. Cannot
            be changed after the first start.
        idle_batches: Run a no-data micro-batch as soon as the watermark advances. Required for output that is emitted
            when a window closes. Other jobs can defer eviction until their next input and save a state scan.
        reset: Start from the beginning in a new checkpoint generation. The previous generation is kept.
        explain: Print the stream's schema and query plan before it starts.
        fixed: Serialized parameters that the state depends on, set by ``fixing``.
    """

    checkpoint: str
    trigger_seconds: float | None = None
    state_partitions: int | None = None
    state_on_disk: bool = False
    idle_batches: bool = True
    reset: bool = False
    explain: bool = False
    fixed: str = ""

    def branch(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def fixing(self, **parameters: object) -> StreamRun:
        """Return a copy that rejects checkpointed state built with different values of these parameters."""
        return replace(self, fixed=json.dumps(parameters, sort_keys=True))

    @contextmanager
    def writer(
        self, rows: DataFrame, output_dirs: Sequence[str] = (), target: str = ""
    ) -> Iterator[DataStreamWriter]:
        """Yield a writer for ``rows`` with its trigger, checkpoint and query name set. Start it inside the block.

        The stream appends to ``output_dirs``, and ``target`` identifies any other sink. Spark silently skips input
        when two streams share a checkpoint, and silently skips output when a new checkpoint is used with a directory of
        existing batches. So each checkpoint is permanently bound to its sinks, and each directory to one checkpoint.
        """
        spark = rows.sparkSession
        fs = HadoopFileSystem(spark)
        checkpoint = self._generation(fs)
        query_signature = " ".join(
            filter(None, [*map(fs.absolute, output_dirs), target, self.fixed])
        )
        _claim_ownership(
            fs,
            {f"{checkpoint}/_purpose": query_signature}
            | {f"{path}/_checkpoint": checkpoint for path in output_dirs},
        )

        name = f"{checkpoint.split('/')[-2]}-{zlib.crc32(checkpoint.encode()):08x}"
        writer = (
            rows.writeStream.queryName(name)
            .option("checkpointLocation", checkpoint)
            .trigger(**self._trigger())
        )
        settings = _STREAM_SETTINGS | (
            _ROCKSDB_STATE_SETTINGS if self.state_on_disk else {}
        )
        if not self.idle_batches:
            settings |= _SKIP_EMPTY_BATCH_SETTINGS
        with temporary_settings(spark, settings, self.state_partitions):
            if self.explain:
                rows.printSchema()
                rows.explain("formatted")
            yield writer

    def _trigger(self) -> dict:
        if self.trigger_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.trigger_seconds * 1000)} milliseconds"}

    def _generation(self, fs: HadoopFileSystem) -> str:
        generations = [
            int(path.rsplit("-", 1)[1])
            for path in fs.glob(f"{self.checkpoint}/generation-*")
        ]
        generation = max(generations) + self.reset if generations else 0
        return fs.absolute(f"{self.checkpoint}/generation-{generation}")


def check_not_streaming_output(spark: SparkSession, path: str) -> None:
    """Reject batch appends to a streaming sink. Readers see only files in its metadata log, so rows would be lost."""
    fs = HadoopFileSystem(spark)
    if fs.exists(f"{path}/_checkpoint") or fs.exists(f"{path}/_spark_metadata"):
        raise OwnershipConflictError(
            f"{path} is written by a stream, so a batch job cannot append to it"
        )


def _claim_ownership(fs: HadoopFileSystem, owners_by_path: dict[str, str]) -> None:
    """Write each owner to its marker file. Raises before writing if any marker already has a different owner."""
    existing_owners = {
        path: fs.read_text(path) for path in owners_by_path if fs.exists(path)
    }
    for path, owner in existing_owners.items():
        if owner and owner != owners_by_path[path]:
            raise OwnershipConflictError(
                f"{path.rpartition('/')[0]} is used with {owner}, so it cannot serve {owners_by_path[path]}"
            )
    for path, owner in owners_by_path.items():
        if not existing_owners.get(path):
            fs.write_text(path, owner)
