"""Plans that label, deduplicate and count the order topic by time window."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from weirflow.jobs import windowed as jobs
from weirflow.operators.windows import Windows
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import OrderReplay
from weirflow.sources.replay import assign_daily_slices
from weirflow.streaming.control import monitor_queries

log = logging.getLogger(__name__)

_WINDOW_LABEL_COLUMNS = "order_id, order_status, received_at AS order_receive_time, window_start, window_end"
_WINDOW_COUNT_COLUMNS = "window_start, window_end, count(*) AS message_count"
_TUMBLING_ORDERS = sql.windowed(sql.decode_orders(), "received_at", 120)
_SLIDING_ORDERS = sql.windowed(sql.decode_orders(), "received_at", 60, 30)


def orders_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every message with the two minutes in which it was received."""
    return _run_window_labeling(spark, data_dir, "2 minutes")


TUMBLING_LABELS_SQL = f"SELECT {_WINDOW_LABEL_COLUMNS} FROM {_TUMBLING_ORDERS}"


def orders_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread every message over the two overlapping minutes in which it was received."""
    return _run_window_labeling(spark, data_dir, "1 minute", "30 seconds")


SLIDING_LABELS_SQL = f"SELECT {_WINDOW_LABEL_COLUMNS} FROM {_SLIDING_ORDERS}"


def _run_window_labeling(
    spark: SparkSession, data_dir: str, length: str, slide: str | None = None
) -> DataFrame:
    work = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.assign_arrival_windows(
            spark, work.topic(), work.path("labelled"), work.run(), length, slide
        )
    )
    return work.read("labelled", f"{jobs.ARRIVAL_SCHEMA}, {jobs.WINDOW_SCHEMA}")


def status_dedup_by_receive_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one message per status and receive time, remembering each pair for an hour."""
    return _run_dedup_by_timestamp(spark, data_dir, jobs.ARRIVAL_SCHEMA)


def status_dedup_sliding_by_receive_time(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Spread messages over sliding minutes, then keep one row per status and receive time."""
    return _run_dedup_by_timestamp(
        spark,
        data_dir,
        f"{jobs.ARRIVAL_SCHEMA}, {jobs.WINDOW_SCHEMA}",
        length="1 minute",
        slide="30 seconds",
    )


DEDUP_BY_TIMESTAMP_SQL = f"""
    SELECT max(order_id) AS order_id, order_status, received_at AS order_receive_time
    FROM {sql.decode_orders()} GROUP BY ALL"""
SLIDING_DEDUP_BY_TIMESTAMP_SQL = f"""
    SELECT max(order_id) AS order_id, order_status, received_at AS order_receive_time,
           max(window_start) AS window_start, max(window_end) AS window_end
    FROM {_SLIDING_ORDERS} GROUP BY ALL"""


def _run_dedup_by_timestamp(
    spark: SparkSession, data_dir: str, schema: str, **window: str
) -> DataFrame:
    work = OrderReplay(spark, data_dir)
    output = work.path("firsts")
    work.play(
        lambda topic, run: jobs.deduplicate_statuses_by_receive_time(
            spark, topic, output, run, **window
        ),
        ["msg_value"],
        idle_batches=False,
    )
    return work.read("firsts", schema)


def status_dedup_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each status once per two minutes."""
    return _run_dedup_by_window(
        spark, data_dir, Windows("received_at", "2 minutes", delay="1 minute")
    )


TUMBLING_STATUSES_SQL = (
    f"SELECT DISTINCT order_status, window_start, window_end FROM {_TUMBLING_ORDERS}"
)


def status_dedup_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each status once per overlapping minute."""
    return _run_dedup_by_window(
        spark,
        data_dir,
        Windows("received_at", "1 minute", "30 seconds", delay="2 minutes"),
    )


SLIDING_STATUSES_SQL = (
    f"SELECT DISTINCT order_status, window_start, window_end FROM {_SLIDING_ORDERS}"
)


def _run_dedup_by_window(
    spark: SparkSession, data_dir: str, windows: Windows
) -> DataFrame:
    work = OrderReplay(spark, data_dir)
    output = work.path("firsts")
    work.play(
        lambda topic, run: jobs.deduplicate_statuses_by_window(
            spark, topic, windows, output, run
        ),
        ["msg_value"],
        idle_batches=False,
    )
    return work.read("firsts", f"order_status string, {jobs.WINDOW_SCHEMA}")


def minute_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute, writing only the counts that each micro-batch changed."""
    return _run_update_mode_counts(
        spark, data_dir, Windows("received_at", "1 minute", delay="1 minute")
    )


def minute_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute in any order of arrival, replacing the whole table after every micro-batch."""
    work = OrderReplay(spark, data_dir)
    table = work.keyed_table("counts", jobs.WINDOW_COUNTS_SPEC)
    minutes = Windows("received_at", "1 minute")
    monitor_queries(
        jobs.maintain_window_counts(
            spark, work.topic(), minutes, table, work.stateful_run(), mode="complete"
        )
    )
    return table.read()


MINUTE_COUNTS_SQL = f"SELECT {_WINDOW_COUNT_COLUMNS} FROM {sql.windowed(sql.messages(), 'received_at', 60)} GROUP BY ALL"


def sliding_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute sliding by 30 seconds, writing only the counts that each micro-batch changed."""
    return _run_update_mode_counts(
        spark,
        data_dir,
        Windows("received_at", "1 minute", "30 seconds", delay="2 minutes"),
    )


SLIDING_COUNTS_SQL = f"SELECT {_WINDOW_COUNT_COLUMNS} FROM {sql.windowed(sql.messages(), 'received_at', 60, 30)} GROUP BY ALL"


def _run_update_mode_counts(
    spark: SparkSession, data_dir: str, windows: Windows
) -> DataFrame:
    work = OrderReplay(spark, data_dir)
    table = work.keyed_table("counts", jobs.WINDOW_COUNTS_SPEC)
    work.play(
        lambda topic, run: jobs.maintain_window_counts(
            spark, topic, windows, table, run
        ),
        idle_batches=False,
    )
    return table.read()


def minute_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute, writing each count once, a minute after its window has ended."""
    work = OrderReplay(spark, data_dir)
    minutes = Windows("received_at", "1 minute", delay="1 minute")
    work.play(
        lambda topic, run: jobs.append_closed_window_counts(
            spark, topic, minutes, work.path("counts"), run
        )
    )
    return work.read("counts", jobs.WINDOW_COUNTS_SPEC.schema)


CLOSED_MINUTE_COUNTS_SQL = f"""
    {MINUTE_COUNTS_SQL} HAVING window_end <= (SELECT max(received_at) - INTERVAL 1 MINUTE FROM {sql.messages()})"""


def event_time_counts_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute of event time, a receive day at a time, without those whose window had closed."""
    work = OrderReplay(spark, data_dir)
    minutes = Windows("sent_at", "1 minute", delay="1 hour")
    work.play_with_restart(
        lambda topic, run: jobs.append_closed_window_counts(
            spark, topic, minutes, work.path("counts"), run
        ),
        ["sent_at"],
        assign_daily_slices("received_at"),
    )
    return work.read("counts", jobs.WINDOW_COUNTS_SPEC.schema)


def event_time_counts_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sliding hour of event time, a receive day at a time, and keep every revision of a count."""
    work = OrderReplay(spark, data_dir)
    hours = Windows("sent_at", "1 hour", "30 minutes", delay="1 hour")
    work.play_with_restart(
        lambda topic, run: jobs.append_count_updates(
            spark, topic, hours, work.path("revisions"), run
        ),
        ["sent_at"],
        assign_daily_slices("received_at"),
    )
    return work.read(
        "revisions", f"received_day date, {jobs.WINDOW_COUNTS_SPEC.schema}"
    )


_DAILY_WATERMARKS = f"""
    WITH dated AS (SELECT sent_at, received_at::date AS received_day FROM {sql.messages()}),
    marks AS (
        SELECT received_day,
               max(max(sent_at)) OVER (ORDER BY received_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 HOUR AS watermark
        FROM dated GROUP BY received_day)"""
ON_TIME_COUNTS_SQL = f"""{_DAILY_WATERMARKS}
    SELECT {_WINDOW_COUNT_COLUMNS} FROM {sql.windowed("dated", "sent_at", 60)} JOIN marks USING (received_day)
    WHERE (watermark IS NULL OR window_end > watermark)
      AND window_end <= (SELECT max(sent_at) - INTERVAL 1 HOUR FROM dated)
    GROUP BY ALL"""
COUNT_REVISIONS_SQL = f"""{_DAILY_WATERMARKS}
    SELECT received_day, window_start, window_end,
           (sum(count(*)) OVER (PARTITION BY window_start ORDER BY received_day))::bigint AS message_count
    FROM {sql.windowed("dated", "sent_at", 3600, 1800)} JOIN marks USING (received_day)
    WHERE watermark IS NULL OR window_end > watermark
    GROUP BY received_day, window_start, window_end"""


class PlannedFailure(RuntimeError):
    """Brings a job down on purpose, to prove that it recovers."""


def status_counts_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per status and ten minutes through a recovery drill.

    The job is brought down at the worst moment, when the table shows a micro-batch that the checkpoint does not
    record as done. The restart replays that batch on the earlier counts, and ends as an unbroken run would.
    """
    work = OrderReplay(spark, data_dir)
    table = work.keyed_table("status_counts", jobs.STATUS_COUNTS_SPEC)
    windows = Windows("received_at", "10 minutes", delay="10 minutes")

    def fail(batch_id: int) -> None:
        raise PlannedFailure(f"recovery drill after writing batch {batch_id}")

    with work.playback(["msg_value"], work.receive_order()) as playback:
        run = work.stateful_run(trigger_seconds=0)
        start = partial(
            jobs.keep_status_counts, spark, *playback.topics, windows, table, run
        )
        earlier, later = playback.halves()
        playback.feed(start(), earlier)
        try:
            playback.feed(start(after_write=fail), later)
        except StreamingQueryException as error:
            if PlannedFailure.__name__ not in str(error):
                raise
            log.info("the job failed as planned; restarting it from its checkpoint")
        playback.feed(start(), later)
    return table.read()


STATUS_COUNTS_SQL = f"""
    SELECT order_status, {_WINDOW_COUNT_COLUMNS} FROM {sql.windowed(sql.decode_orders(), "received_at", 600)} GROUP BY ALL"""


def hourly_distinct_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders and customers of each hour from sketches of a fixed size."""
    work = OrderReplay(spark, data_dir)
    table = work.keyed_table("estimates", jobs.DISTINCT_ESTIMATES_SPEC)
    hours = Windows("received_at", "1 hour", delay="1 hour")
    work.play(
        lambda topic, run: jobs.maintain_distinct_estimates(
            spark, topic, hours, table, run
        ),
        ["msg_value"],
        idle_batches=False,
    )
    return table.read().drop("window_end")


# The true numbers that the sketches estimate.
HOURLY_DISTINCT_SQL = f"""
    SELECT window_start, count(*) AS message_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count
    FROM {sql.windowed(sql.decode_orders(), "received_at", 3600)} GROUP BY window_start"""
