"""Command-line interface that exposes each job as a subcommand with its paths as arguments."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.cli import (
    feeds,
    models,
    orders,
    replays,
    streams,
    tables,
    topics,
    windowed,
)
from weirflow.session import build_session
from weirflow.sources.options import UnknownOptionError
from weirflow.stores.keyed import TruncationNotConfirmedError
from weirflow.streaming.control import monitor_queries
from weirflow.streaming.progress import recording_progress
from weirflow.streaming.runs import OwnershipConflictError

COMMAND_GROUPS = [
    module.group
    for module in (feeds, topics, orders, windowed, tables, models, streams, replays)
]

# Usage errors, reported without a stack trace.
_USER_ERRORS = (
    OwnershipConflictError,
    FileNotFoundError,
    TruncationNotConfirmedError,
    UnknownOptionError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``weirflow <group> <command> <options>``."""
    parser = argparse.ArgumentParser(
        "weirflow", description="Streaming ingestion, keyed tables and model scoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="group")
    for group in COMMAND_GROUPS:
        group.add_to(subparsers)
    return parser


def run(
    spark: SparkSession,
    args: argparse.Namespace,
    stop_request: threading.Event | None = None,
) -> None:
    """Run a parsed command, monitoring any streaming queries until they terminate or ``stop_request`` is set."""
    progress_dir = getattr(args, "progress", None)
    with (
        recording_progress(spark, progress_dir) if progress_dir else nullcontext()
    ) as recorder:
        result = args.command(spark, args)
        if not isinstance(result, StreamingQuery | list):
            _handle_result(result, args)
            return
        queries = result if isinstance(result, list) else [result]
        monitor_queries(*queries, stop_request=stop_request)
        for query in queries if recorder else ():
            recorder.catch_up(query)


def _handle_result(result: DataFrame | None, args: argparse.Namespace) -> None:
    match result:
        case DataFrame() as report_df if args.explain:
            report_df.printSchema()
            report_df.explain("formatted")
        case DataFrame() as report_df if args.save:
            report_df.write.parquet(args.save)
        case DataFrame() as report_df:
            report_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. A streaming command stops cleanly on SIGTERM or Ctrl-C."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirflow").setLevel(logging.INFO)
    spark = build_session(args.app_name)
    stop_request = threading.Event()
    if "checkpoint" in args:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_request.set())
    try:
        run(spark, args, stop_request)
    except _USER_ERRORS as error:
        raise SystemExit(f"weirflow: {error}") from None
    finally:
        spark.stop()
