"""Waiting for, inspecting and stopping streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.streaming.progress import is_batch

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


def monitor_queries(
    *queries: StreamingQuery, stop_request: threading.Event | None = None
) -> None:
    """Block until the queries terminate, logging each micro-batch with its observed metrics.

    If one fails, the others are stopped and its error is raised. Setting ``stop_request`` stops them all. A
    micro-batch interrupted by a stop is not committed, and is replayed on restart.
    """
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while last_logged_ids and not (stop_request and stop_request.is_set()):
            for query in list(last_logged_ids):
                terminated = query.awaitTermination(_POLL_SECONDS)
                last_logged_ids[query] = _log_batches(
                    query, after=last_logged_ids[query]
                )
                if terminated:
                    del last_logged_ids[query]
    finally:
        stop_streams(queries)


def drain_queries(*queries: StreamingQuery) -> None:
    """Wait for running queries to process all available input, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
            _log_batches(query, after=-1)
    finally:
        stop_streams(queries)


def get_active_stream_statuses(spark: SparkSession) -> dict[str, str]:
    """Return the status message of each active query in the session, keyed by name (or id if unnamed)."""
    return {
        query.name or query.id: query.status["message"]
        for query in spark.streams.active
    }


def stop_streams(queries: Iterable[StreamingQuery]) -> list[str]:
    """Stop the given queries that are still active and return their names. Pass ``spark.streams.active`` to stop all."""
    active_queries = [query for query in queries if query.isActive]
    for query in active_queries:
        query.stop()
        log.info("stopped %s", query.name)
    return [query.name for query in active_queries]


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log the micro-batches with an id greater than ``after``, and return the last id logged."""
    if not log.isEnabledFor(logging.INFO):
        return after
    for progress in filter(is_batch, query.recentProgress):
        if progress.batchId > after:
            metrics = "".join(
                f", {name} {row.asDict()}"
                for name, row in progress.observedMetrics.items()
            )
            log.info(
                "%s batch %d: %d input rows%s",
                query.name,
                progress.batchId,
                progress.numInputRows,
                metrics,
            )
            after = progress.batchId
    return after
