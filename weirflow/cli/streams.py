"""Commands that inspect streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.cli.arguments import REPORT_OPTIONS, CommandGroup, required
from weirflow.streaming.progress import read_progress_report

group = CommandGroup("streams", "look into running and finished streams")


@group.command(
    required("--input", "the folder that a streaming command was given as --progress")
    | REPORT_OPTIONS
)
def progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a job's micro-batches, newest first, with input rows, rates, watermark and state metrics."""
    return read_progress_report(spark, args.input).orderBy(F.desc("started_at"))
