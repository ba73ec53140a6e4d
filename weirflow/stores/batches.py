"""Idempotent writes to a Parquet table with one directory per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.storage import HadoopFileSystem, temporary_folder


def write_batch_once(
    batch_df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to ``path/<partition directories>/batch_id=<id>``.

    Data is written to a hidden staging directory, then renamed into place one partition at a time. Partitions committed
    by an earlier attempt are skipped. Like Spark's own checkpoints, this requires a file system with atomic renames.
    """
    spark = batch_df.sparkSession
    fs = HadoopFileSystem(spark)
    with temporary_folder(spark, "_incoming", parent=path) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        batch_df.write.partitionBy(*partition_by).parquet(staged_path)
        for partition_dir in fs.glob(
            staged_path + "".join(f"/{name}=*" for name in partition_by)
        ):
            target_dir = (
                f"{path}{partition_dir.removeprefix(staged_path)}/batch_id={batch_id}"
            )
            if not fs.exists(target_dir):
                fs.rename(partition_dir, target_dir)
