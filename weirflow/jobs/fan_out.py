"""Fan out one order topic to four sinks concurrently."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.jobs.enrichment import NameReader, keep_customer_by_order
from weirflow.jobs.orders import archive_orders, republish_orders
from weirflow.operators.messages import decode_json
from weirflow.schemas import ARCHIVED_ORDER_SCHEMA
from weirflow.sources.tables import read_parquet
from weirflow.sources.topics import Topic
from weirflow.stores.keyed import KeyedTable
from weirflow.streaming.control import stop_streams
from weirflow.streaming.runs import StreamRun


@dataclass(frozen=True)
class FanOut:
    """Stream orders to an archive, a JSON topic, a delivered-orders directory and a customer-by-order table.

    Each sink has its own query and checkpoint, so a slow sink does not block the others.
    """

    archive: str
    json_topic: Topic
    delivered: str
    customer_by_order: KeyedTable

    def start(
        self, spark: SparkSession, topic: Topic, read_names: NameReader, run: StreamRun
    ) -> list[StreamingQuery]:
        """Start all four queries. If any fails to start, stop those already running and re-raise."""
        jobs = {
            "archive": partial(archive_orders, spark, topic, self.archive),
            "json_topic": partial(
                republish_orders, spark, topic, self.json_topic, "json"
            ),
            "delivered": partial(
                archive_orders, spark, topic, self.delivered, status="delivered"
            ),
            "customer_by_order": partial(
                keep_customer_by_order, spark, topic, read_names, self.customer_by_order
            ),
        }
        queries = []
        try:
            for name, start_job in jobs.items():
                queries.append(start_job(run.branch(name)))
        except Exception:
            stop_streams(queries)
            raise
        return queries

    def tally(self, spark: SparkSession) -> DataFrame:
        """Return the row count and distinct order count for each sink."""
        sink_dfs = {
            "archive": read_parquet(spark, self.archive, ARCHIVED_ORDER_SCHEMA),
            "json_topic": decode_json(self.json_topic.read(spark), ["order_id"]),
            "delivered": read_parquet(spark, self.delivered, ARCHIVED_ORDER_SCHEMA),
            "customer_by_order": self.customer_by_order.read().withColumnRenamed(
                "oid", "order_id"
            ),
        }
        count_exprs = F.count("*").alias("row_count"), F.count_distinct(
            "order_id"
        ).alias("order_count")
        count_dfs = [
            df.agg(F.lit(name).alias("sink_name"), *count_exprs)
            for name, df in sink_dfs.items()
        ]
        return reduce(DataFrame.unionByName, count_dfs)
