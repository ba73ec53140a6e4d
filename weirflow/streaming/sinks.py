"""Streaming sinks. Each function starts a query and returns it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.storage import cached
from weirflow.stores.batches import write_batch_once
from weirflow.stores.keyed import KeyedTable
from weirflow.streaming.runs import StreamRun

# Transforms a micro-batch using any batch DataFrame operation. It may persist the micro-batch, which the sink
# unpersists after the write.
BatchTransform = Callable[[DataFrame], DataFrame]

# Writes a micro-batch, given its DataFrame and batch id.
BatchWriter = Callable[[DataFrame, int], object]


def to_parquet(
    rows: DataFrame,
    path: str,
    runner: StreamRun,
    partition_by: Sequence[str] = (),
    **options: object,
) -> StreamingQuery:
    """Append to a Parquet directory, exactly once across restarts. ``options`` are passed to Spark's writer."""
    with runner.writer(rows, [path]) as writer:
        return writer.start(
            path, format="parquet", partitionBy=list(partition_by), **options
        )


def to_catalog_table(
    rows: DataFrame, table_name: str, path: str, runner: StreamRun
) -> StreamingQuery:
    """Append to a catalog table stored at ``path``, which can be queried with SQL while the stream runs."""
    with runner.writer(rows, [path]) as writer:
        return writer.toTable(table_name, format="parquet", path=path)


def to_batch_folders(
    rows: DataFrame,
    path: str,
    runner: StreamRun,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    per_batch: BatchTransform | None = None,
) -> StreamingQuery:
    """Write each micro-batch to its own directory exactly once, applying ``per_batch`` first if given.

    Unlike ``to_parquet``, this supports any output mode.
    """
    write_batch = _with_batch_transform(
        per_batch,
        lambda df, batch_id: write_batch_once(df, path, batch_id, partition_by),
    )
    with runner.writer(rows, [path]) as writer:
        return writer.outputMode(mode).foreachBatch(write_batch).start()


def to_keyed_table(
    rows: DataFrame,
    table: KeyedTable,
    runner: StreamRun,
    per_batch: BatchTransform | None = None,
    last_by: Sequence[str] = (),
) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, applying ``per_batch`` first if given. See ``upsert`` for ``last_by``."""
    with runner.writer(rows, target=table.location) as writer:
        return writer.foreachBatch(
            _with_batch_transform(per_batch, lambda df, _: table.upsert(df, last_by))
        ).start()


def aggregate_to_keyed_table(
    aggregated_df: DataFrame,
    table: KeyedTable,
    runner: StreamRun,
    mode: str = "update",
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Keep a keyed table in sync with a streaming aggregation that is grouped by the table's key.

    In ``update`` mode each micro-batch upserts the changed groups; in ``complete`` mode it overwrites the table with a
    full snapshot. ``after_write`` is called with the batch id once the write is visible, before Spark commits the batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            table.overwrite(batch_df, distinct_keys=True, confirm_truncate=True)
        else:
            table.upsert(batch_df, distinct_keys=True)
        if after_write:
            after_write(batch_id)

    with runner.writer(aggregated_df, target=table.location) as writer:
        return writer.outputMode(mode).foreachBatch(write_batch).start()


def to_console(
    rows: DataFrame, runner: StreamRun, mode: str = "append", truncate: bool = False
) -> StreamingQuery:
    """Print each micro-batch's row count and first rows. Spark's console sink would collect all rows to the driver."""

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            print(f"Batch {batch_id}: {batch_df.count()} rows")
            batch_df.show(truncate=truncate)

    with runner.writer(rows, target="console") as writer:
        return writer.outputMode(mode).foreachBatch(show_batch).start()


def _with_batch_transform(
    transform: BatchTransform | None, write_batch: BatchWriter
) -> BatchWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(transform(batch_df) if transform else batch_df, batch_id)
        finally:
            if batch_df.is_cached:
                batch_df.unpersist()

    return process_batch
