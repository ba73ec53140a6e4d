"""Replay captured input through a streaming job, for backfills and for testing against historical traffic.

A captured topic is an unordered table of messages, and a captured landing folder is a table of lines. These
functions rewrite the rows, unchanged, as files that simulate their original arrival. All writes are distributed:
no data is funneled through a single node, and a busy hour or a large file is split across many tasks.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.functions.times import to_utc_date
from weirflow.operators.csv_lines import filter_data_lines
from weirflow.operators.running import is_first_in_partition
from weirflow.schemas import SchemaSpec, as_struct
from weirflow.session import (
    UNSORTED_WRITE_SETTINGS,
    coalesce_for_aggregation,
    temporary_settings,
)
from weirflow.sources.csv_folder import CsvFolder
from weirflow.sources.topics import FolderTopic
from weirflow.storage import HadoopFileSystem
from weirflow.streaming.control import drain_queries, stop_streams

_MIN_MESSAGES_PER_FILE = 1000

# Replay files are read once, so favor speed over size and use small row groups that can be split across tasks.
_FAST_PARQUET_OPTIONS = {
    "compression": "lz4_raw",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 * 2**20,
}
_LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def assign_balanced_time_slices(
    df: DataFrame, time_column: str, num_slices: int
) -> Column:
    """Return slice IDs for up to ``num_slices`` time ranges of similar row count. Equal timestamps share a slice."""
    micros = F.unix_micros(time_column)
    quantiles = F.expr(
        f"array({', '.join(f'{step / num_slices}D' for step in range(1, num_slices))})"
    )
    boundaries = (
        coalesce_for_aggregation(df)
        .agg(F.percentile_approx(micros, quantiles, 100 * num_slices))
        .first()[0]
        or []
    )
    return _binary_search_rank(micros, sorted(set(boundaries)))


def assign_daily_slices(time_column: str) -> Column:
    """Return one slice ID per UTC date, as days since the Unix epoch."""
    return F.unix_date(to_utc_date(time_column))


class TopicReplay:
    """Replays captured topics to a running job as numbered slices, one per micro-batch.

    Attributes:
        topics: The sources that the job reads, in the same order as the captured topics. Initially empty.
        slices: The IDs of the non-empty slices, in ascending order.
    """

    def __init__(
        self,
        topic_dfs: Sequence[DataFrame],
        slice_expr: Column,
        folder: str,
        gather: bool = False,
    ) -> None:
        """Stage the messages in a single pass, partitioned by slice. Omitted columns are read as null.

        Each task writes one file per slice in its input. Set ``gather`` if there are many slices: a rebalance
        shuffle then avoids small files and splits any slice that is too large for one task.
        """
        spark = topic_dfs[0].sparkSession
        self._files = HadoopFileSystem(spark)
        self._folders = [f"{folder}/topic-{index}" for index in range(len(topic_dfs))]
        for messages_df, topic_folder in zip(topic_dfs, self._folders, strict=True):
            sliced_df = messages_df.withColumn("slice", slice_expr)
            writer = (
                sliced_df.hint("rebalance", "slice") if gather else sliced_df
            ).write.options(**_FAST_PARQUET_OPTIONS)
            with temporary_settings(spark, UNSORTED_WRITE_SETTINGS):
                writer.partitionBy("slice").parquet(f"{topic_folder}/waiting")
        slice_paths = self._files.glob(f"{folder}/*/waiting/slice=*")
        self.slices = sorted({int(path.rpartition("=")[2]) for path in slice_paths})
        self.topics = [
            FolderTopic(f"{topic_folder}/released/*") for topic_folder in self._folders
        ]

    def halves(self) -> tuple[list[int], list[int]]:
        """Split the slice IDs into two halves, so a job can be restarted between them."""
        midpoint = len(self.slices) // 2
        return self.slices[:midpoint], self.slices[midpoint:]

    def feed(self, query: StreamingQuery, slice_ids: Sequence[int]) -> None:
        """Release the slices one at a time, waiting for each to be processed, then stop the query."""
        try:
            for slice_id in slice_ids:
                self._release(slice_id)
                query.processAllAvailable()
            drain_queries(query)
        finally:
            stop_streams([query])

    def _release(self, slice_id: int) -> None:
        for topic_folder in self._folders:
            if self._files.exists(f"{topic_folder}/waiting/slice={slice_id}"):
                self._files.rename(
                    f"{topic_folder}/waiting/slice={slice_id}",
                    f"{topic_folder}/released/{slice_id}",
                )


def create_rate_limited_topic(
    messages_df: DataFrame,
    order_by: Sequence[str],
    folder: str,
    messages_per_trigger: int,
    tasks: int,
) -> FolderTopic:
    """Write a topic that one run reads in ``order_by`` order, at most ``messages_per_trigger`` rows per micro-batch.

    Each micro-batch consists of up to ``tasks`` files, so it is written and read in parallel.
    """
    files_per_trigger = max(
        1, min(tasks, messages_per_trigger // _MIN_MESSAGES_PER_FILE)
    )
    messages_per_file = messages_per_trigger // files_per_trigger
    # Each sort task ends with a partially filled file, so use at most one partition for every two files.
    num_partitions = max(
        1, min(2 * tasks, messages_df.count() // (2 * messages_per_file))
    )
    sorted_df = messages_df.repartitionByRange(
        num_partitions, *order_by
    ).sortWithinPartitions(*order_by)
    sorted_df.write.options(
        maxRecordsPerFile=messages_per_file, **_FAST_PARQUET_OPTIONS
    ).mode("append").parquet(folder)

    # The file source reads in modification time order, but tasks finish in any order, so set the times explicitly.
    fs = HadoopFileSystem(messages_df.sparkSession)
    part_files = sorted(fs.glob(f"{folder}/part-*"), key=_parse_task_and_file_number)
    base_mtime = int(time.time()) - len(part_files)
    for index, path in enumerate(part_files):
        fs.set_modified(path, (base_mtime + index) * 1000)
    return FolderTopic(
        folder,
        messages_per_trigger=messages_per_trigger,
        messages_per_file=messages_per_file,
        options={"maxFileAge": f"{len(part_files) + 1}s"},
    )


def write_landing_folder(
    lines_df: DataFrame,
    path: str,
    schema: SchemaSpec,
    header: bool = True,
    carry: Sequence[str] = (),
    files_per_trigger: int | None = None,
) -> CsvFolder:
    """Write captured CSV lines to ``path``, one file per task, and return a ``CsvFolder`` that reads them.

    ``carry`` lists passthrough columns that the job also needs, such as line IDs. They become the leading fields.
    """
    struct = StructType(
        [*(lines_df.schema[name] for name in carry), *as_struct(schema)]
    )
    csv_line = F.col("line_text")
    if carry:
        csv_line = F.concat(
            F.to_csv(F.struct(*carry), _LOSSLESS_CSV_OPTIONS), F.lit(","), csv_line
        )
    else:
        # Spark treats a tab-only line as blank. Appending an empty field preserves it without changing any values.
        csv_line = F.when(
            csv_line.rlike(r"\A[\x00-\x20]*\z"), F.concat(csv_line, F.lit(","))
        ).otherwise(csv_line)
    if header:
        csv_line = F.concat(
            F.when(is_first_in_partition(), ",".join(struct.names) + "\n").otherwise(
                ""
            ),
            csv_line,
        )
    filter_data_lines(lines_df, header).select(csv_line).write.option(
        "maxRecordsPerFile", 0
    ).mode("append").text(path)
    return CsvFolder(path, struct, header, files_per_trigger, options={"lineSep": "\n"})


def _binary_search_rank(value: Column, sorted_boundaries: Sequence[int]) -> Column:
    """Count the boundaries that are less than ``value`` using binary search."""
    boundary_array = F.lit(list(sorted_boundaries)).cast("array<bigint>")
    strides = F.lit(
        [2**power for power in range(len(sorted_boundaries).bit_length(), -1, -1)]
    )

    def advance_rank(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + stride - 1) < value, rank + stride
        ).otherwise(rank)

    return F.aggregate(strides, F.lit(0), advance_rank)


def _parse_task_and_file_number(path: str) -> tuple[int, int]:
    """Parse the task and file numbers from a Spark file name, ``part-<task>-<job id>-c<number>.<suffixes>``."""
    name_parts = path.rpartition("/")[2].partition(".")[0].split("-")
    return int(name_parts[1]), int(name_parts[-1].removeprefix("c"))
