"""Distributed connected components using recursive graph contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.support.arrays import union_components
from weirflow.llm.support.frames import Materializer, join_lookup
from weirflow.session import get_shuffle_partitions

EDGE_SCHEMA = "one bigint, other bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame,
    materialize: Materializer,
    links_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Label each ``node`` that has an edge to another with ``component_id``, the smallest node in its component.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each task finds the local
    components of its partition. Each node is then contracted into one of its local components, chosen by hash, which
    shrinks both chains and stars by a constant factor. The contracted graph is solved recursively.

    The first level uses at least the configured number of shuffle partitions, so only a contracted graph is solved in
    a single task.
    """
    links = materialize(
        links.filter(F.col("one") != F.col("other")).select("one", "other")
    )
    min_partitions = get_shuffle_partitions(links.sparkSession) if level == 0 else 1
    n_partitions = max(min_partitions, math.ceil(links.count() / links_per_task))
    partitioned_edges = links.withColumn(
        "share", F.pmod(F.xxhash64("one", "other"), F.lit(n_partitions)).cast("int")
    )
    grouped_edges = partitioned_edges.repartitionById(n_partitions, "share").groupBy(
        "share"
    )
    local_components = materialize(
        grouped_edges.applyInArrow(
            _find_local_components, "node bigint, component_id bigint"
        )
    )
    if n_partitions == 1:
        return local_components

    parent_id = F.min_by("component_id", F.xxhash64("component_id", F.lit(level)))
    parents = materialize(
        local_components.groupBy("node").agg(parent_id.alias("parent"))
    )
    partially_contracted = local_components.join(parents, "node").select(
        F.col("parent").alias("one"), F.col("component_id").alias("node")
    )
    contracted_edges = join_lookup(
        partially_contracted.distinct(), "node", parents, salt="one"
    ).select("one", F.col("parent").alias("other"))
    parent_components = connected_components(
        contracted_edges.distinct(), materialize, links_per_task, level + 1
    ).withColumnRenamed("node", "parent")
    labelled = join_lookup(parents, "parent", parent_components, salt="node")
    return materialize(
        labelled.select(
            "node", F.coalesce("component_id", "parent").alias("component_id")
        )
    )


def _find_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = np.arange(len(nodes))
    union_components(labels, node_indices[: len(links)], node_indices[len(links) :])
    return pa.table({"node": nodes, "component_id": nodes[labels]})
