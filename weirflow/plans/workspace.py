"""Shared plan utilities: input tables, scratch space for outputs, and topic replay."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.schemas import SchemaSpec, load_schema, save_schema
from weirflow.session import get_shuffle_partitions
from weirflow.sources.csv_folder import CsvFolder
from weirflow.sources.replay import (
    TopicReplay,
    assign_balanced_time_slices,
    write_landing_folder,
)
from weirflow.sources.tables import read_parquet, read_table, table_path
from weirflow.sources.topics import FolderTopic
from weirflow.storage import create_scratch_folder, temporary_folder
from weirflow.stores.keyed import ParquetKeyedTable, TableSpec
from weirflow.streaming.runs import StreamRun

ORDER_TOPIC = "order_messages"
ITEM_TOPIC = "order_item_messages"

# Session config key for the number of messages per task in a replayed micro-batch. A larger topic produces more
# micro-batches, not larger ones.
MESSAGES_PER_TASK = "spark.weirflow.replay.messagesPerTask"
_DEFAULT_MESSAGES_PER_TASK = 1_000_000

# Ensures that even a small topic exercises state across micro-batches and watermark-based state eviction.
MIN_BATCHES = 3

# Up to this many slices are written without a shuffle.
_SMALL_SLICE_COUNT = 8

# Stateless jobs retain nothing between rows, so their micro-batch size is capped only to ensure periodic commits.
_STATELESS_BYTES_PER_CORE = 2**30

# A callable that starts a job, given its topics followed by its runner.
StartJob = Callable[..., StreamingQuery]


class Workspace:
    """Inputs and scratch space for one plan run. Outputs are retained until the application exits."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._root = create_scratch_folder(spark, "plan")

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self._data_dir, name)

    def path(self, name: str) -> str:
        """Return the scratch path for an output."""
        return f"{self._root}/{name}"

    def read(self, name: str, schema: SchemaSpec) -> DataFrame:
        """Read the columns in ``schema`` from the Parquet output at ``path(name)``."""
        return read_parquet(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, spec: TableSpec) -> ParquetKeyedTable:
        """Create an empty keyed table."""
        return ParquetKeyedTable(self.spark, self.path(name), spec)

    def scoring_feed(
        self,
        feed: str,
        schema: SchemaSpec,
        passthrough_columns: Sequence[str],
        files_per_trigger: int | None,
    ) -> CsvFolder:
        """Write a scoring feed to a CSV landing folder, round-tripping its schema through a JSON file."""
        lines_df = self.table("scoring_lines").filter(F.col("feed") == feed)
        save_schema(self.spark, schema, self.path(f"{feed}.json"))
        loaded_schema = load_schema(self.spark, self.path(f"{feed}.json"))
        return write_landing_folder(
            lines_df,
            self.path("landing"),
            loaded_schema,
            carry=passthrough_columns,
            files_per_trigger=files_per_trigger,
        )

    def run(self, trigger_seconds: float | None = None) -> StreamRun:
        """Create a runner that uses the plan's checkpoint, so every start resumes the same stream."""
        return StreamRun(self.path("checkpoint"), trigger_seconds)


class OrderReplay(Workspace):
    """Workspace for a plan that streams the captured order topic."""

    def messages(self, name: str = ORDER_TOPIC) -> DataFrame:
        """Read all messages of a captured topic."""
        return self.table(name)

    def topic(self, name: str = ORDER_TOPIC) -> FolderTopic:
        """Return a topic that is read in place, without copying, for jobs that do not depend on message order."""
        max_bytes = (
            _STATELESS_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return FolderTopic(
            table_path(self._data_dir, name), options={"maxBytesPerTrigger": max_bytes}
        )

    @cached_property
    def message_count(self) -> int:
        """The row count of the order topic, which Spark reads from the Parquet footers."""
        return self.messages().count()

    @cached_property
    def messages_per_task(self) -> int:
        """The configured value of ``MESSAGES_PER_TASK``."""
        return int(
            self.spark.conf.get(MESSAGES_PER_TASK, str(_DEFAULT_MESSAGES_PER_TASK))
        )

    @cached_property
    def tasks(self) -> int:
        """Tasks per micro-batch: one per core, or up to the shuffle partition count if the topic is large."""
        required_tasks = math.ceil(self.message_count / self.messages_per_task)
        return max(
            min(required_tasks, get_shuffle_partitions(self.spark)),
            self.spark.sparkContext.defaultParallelism,
        )

    @cached_property
    def batch_count(self) -> int:
        """The number of micro-batches needed to stay within ``messages_per_task``, and at least ``MIN_BATCHES``."""
        return max(
            MIN_BATCHES,
            math.ceil(self.message_count / (self.messages_per_task * self.tasks)),
        )

    def stateful_run(self, trigger_seconds: float | None = None) -> StreamRun:
        """Create the plan's runner with one state partition per task, using RocksDB as the CLI commands do."""
        return replace(
            self.run(trigger_seconds), state_partitions=self.tasks, state_on_disk=True
        )

    def receive_order(self) -> Column:
        """Return a slice ID column that splits messages into micro-batch-sized ranges of receive time."""
        return assign_balanced_time_slices(
            self.messages(), "received_at", self.batch_count
        )

    def any_order(self) -> Column:
        """Hash offsets into ``batch_count`` slices without scanning the messages, for order-independent jobs."""
        return F.pmod(F.hash("msg_offset"), F.lit(self.batch_count))

    @contextmanager
    def playback(
        self,
        columns: Sequence[str],
        slice_expr: Column,
        topic_names: Sequence[str] = (ORDER_TOPIC,),
    ) -> Iterator[TopicReplay]:
        """Yield a sliced replay of ``received_at`` and ``columns``, deleting its files on exit."""
        topic_dfs = [
            self.messages(name).select("received_at", *columns) for name in topic_names
        ]
        with temporary_folder(self.spark, "replay") as folder:
            yield TopicReplay(
                topic_dfs,
                slice_expr,
                folder,
                gather=self.batch_count > _SMALL_SLICE_COUNT,
            )

    def play(
        self,
        start_job: StartJob,
        columns: Sequence[str] = (),
        topic_names: Sequence[str] = (ORDER_TOPIC,),
        idle_batches: bool = True,
    ) -> None:
        """Replay the topics in receive order, one slice per micro-batch. See ``StreamRun`` for ``idle_batches``."""
        runner = replace(
            self.stateful_run(trigger_seconds=0), idle_batches=idle_batches
        )
        with self.playback(columns, self.receive_order(), topic_names) as replay:
            replay.feed(start_job(*replay.topics, runner), replay.slices)

    def play_with_restart(
        self, start_job: StartJob, columns: Sequence[str], slice_expr: Column
    ) -> None:
        """Replay the order topic one slice per micro-batch, restarting the job halfway through."""
        with self.playback(columns, slice_expr) as replay:
            for slice_ids in replay.halves():
                replay.feed(
                    start_job(*replay.topics, self.stateful_run(trigger_seconds=0)),
                    slice_ids,
                )
