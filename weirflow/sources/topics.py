"""Message topics backed by Kafka or a Parquet directory. Both backends expose the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.offsets import get_partition_offsets
from weirflow.operators.running import number_rows
from weirflow.schemas import MESSAGE_SCHEMA
from weirflow.sources.options import FILE_OPTIONS, KAFKA_OPTIONS, check_options
from weirflow.sources.tables import stream_parquet
from weirflow.storage import HadoopFileSystem
from weirflow.streaming.runs import StreamRun, check_not_streaming_output
from weirflow.streaming.sinks import to_parquet


class Topic(Protocol):
    """Reads return ``schemas.MESSAGE_SCHEMA``; writes accept ``msg_key`` and ``msg_value`` as string or binary."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offsets."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def publish_stream(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Append messages derived from another topic. They must retain its ``msg_partition`` and ``msg_offset``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, which are streamed oldest first.

    Files are read whole, so ``messages_per_trigger`` requires ``messages_per_file``, the maximum row count per file.
    Both publish methods respect that limit, and a rate-limited stream fails on a file that exceeds it.
    """

    path: str
    partitions: int = 3
    messages_per_trigger: int | None = None
    messages_per_file: int | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_options(self.options, FILE_OPTIONS)
        if (
            self.messages_per_trigger
            and not 0 < (self.messages_per_file or 0) <= self.messages_per_trigger
        ):
            raise ValueError(
                "messages_per_trigger needs a messages_per_file that is no greater"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if not self.messages_per_trigger:
            return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.options)
        rate_limit = {
            "maxFilesPerTrigger": self.messages_per_trigger // self.messages_per_file
        }
        error_message = F.format_string(
            f"%s holds more than {self.messages_per_file} messages",
            "_metadata.file_path",
        )
        check = F.assert_true(
            F.col("_metadata.row_index") < self.messages_per_file, error_message
        )
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, {**self.options, **rate_limit}
        ).filter(check.isNull())

    def publish(self, messages: DataFrame) -> None:
        """Distribute messages across partitions round-robin, keeping each partition's offsets contiguous."""
        spark = messages.sparkSession
        check_not_streaming_output(spark, self.path)
        latest_offsets = {}
        if HadoopFileSystem(spark).exists(self.path):
            latest_offsets = dict(
                get_partition_offsets(self.read(spark))
                .select("msg_partition", "latest_offset")
                .collect()
            )
        next_offsets = F.array(
            *(
                F.lit(latest_offsets.get(i, 0)).cast("bigint")
                for i in range(self.partitions)
            )
        )

        numbered_df = number_rows(messages.select("msg_key", "msg_value"), "number")
        partition = (
            (F.col("number") + sum(latest_offsets.values())) % self.partitions
        ).cast("int")
        offset = F.get(next_offsets, partition) + F.expr(
            f"number div {self.partitions}"
        )
        assigned_df = numbered_df.withColumns(
            {"msg_partition": partition, "msg_offset": offset}
        )
        self._stamped(assigned_df).write.options(**self._file_limit()).mode(
            "append"
        ).parquet(self.path)

    def publish_stream(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Append messages with their source partition and offset, which preserves ordering and avoids a shuffle."""
        return to_parquet(
            self._stamped(messages), self.path, runner, **self._file_limit()
        )

    def _file_limit(self) -> dict[str, int]:
        return (
            {"maxRecordsPerFile": self.messages_per_file}
            if self.messages_per_file
            else {}
        )

    def _stamped(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            "msg_offset",
            "msg_partition",
            F.lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.current_timestamp().alias("sent_at"),
            F.lit(0).alias("timestamp_type"),
            F.current_timestamp().alias("received_at"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``received_at`` is the micro-batch timestamp. Options prefixed with ``kafka.`` are passed through to the client.
    Writes are at-least-once: a micro-batch that is replayed after a failure is published again.
    """

    data_source: ClassVar[str] = "kafka"

    servers: str
    name: str
    messages_per_trigger: int | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_options(self.options, KAFKA_OPTIONS, open_prefix="kafka.")

    def read(self, spark: SparkSession) -> DataFrame:
        return _from_kafka_records(
            spark.read.load(format=self.data_source, **self._consumer_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": self.messages_per_trigger}
            if self.messages_per_trigger
            else {}
        )
        return _from_kafka_records(
            spark.readStream.load(
                format=self.data_source, **self._consumer_options(), **rate_limit
            )
        )

    def publish(self, messages: DataFrame) -> None:
        _to_kafka_records(messages).write.save(
            format=self.data_source, mode="append", **self._producer_options()
        )

    def publish_stream(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        with runner.writer(
            _to_kafka_records(messages), target=f"kafka topic {self.name}"
        ) as writer:
            return writer.start(format=self.data_source, **self._producer_options())

    def _consumer_options(self) -> dict[str, object]:
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def _producer_options(self) -> dict[str, object]:
        return {**self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, object]:
        passthrough_options = {
            name: value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        return {"kafka.bootstrap.servers": self.servers, **passthrough_options}


def _from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
        F.col("timestampType").alias("timestamp_type"),
        F.current_timestamp().alias("received_at"),
    )


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
    ).toDF("key", "value")
