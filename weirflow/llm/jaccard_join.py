"""Exact grouping of near-duplicate documents, using a metric-space similarity join on word shingle sets.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The join therefore starts from
the connected neighbourhoods computed in ``shingles``, which no link crosses. Spark recursively partitions any region
that is too large for one task into Voronoi regions around pivots, with overlap windows at the boundaries. Once a region
fits, the same partitioning continues inside a task.

A dense cluster of near-duplicates falls within every window and cannot be partitioned this way. However, members that
link to connected pivots already form one component, the *core*, and need no pairwise comparison. Only non-core members
are compared against all members, in task-sized tiles. A sparse region that extends far beyond its pivots, such as a
long chain of revisions, is first partitioned by rare shingle.

Tiling replicates each member many times, so members are delta-encoded against the pivots' common shingles. Tiles are
joined in batches, so only one batch of replicated rows is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.shingles import (
    assign_neighbourhoods,
    rare_shingles,
    build_shingle_sets,
)
from weirflow.llm.support.arrays import (
    Groups,
    to_list_array,
    find_runs,
    union_components,
)
from weirflow.llm.support.blocks import BLOCK_BYTES
from weirflow.llm.support.components import EDGE_SCHEMA, connected_components
from weirflow.llm.support.frames import (
    Materializer,
    keep_result,
    join_lookup,
    working_tables,
)
from weirflow.llm.voronoi import NUM_PIVOTS, USEFUL_SPLIT_RATIO, JaccardSpace
from weirflow.session import create_literal_df, get_shuffle_partitions

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Size limits for a region joined in a single task. Runtime can grow quadratically with the member count.
REGION_BYTES = 8 * 2**20
REGION_MEMBERS = 256

_SHINGLE_SET_COLUMNS = ("doc_id", "n_shingles", "shared")
_MEMBER_SCHEMA = (
    "region bigint, doc_id bigint, n_shingles bigint, shared binary, label bigint"
)


@dataclass(frozen=True)
class _JoinConfig:
    """Similarity threshold, per-task size limit, and whether to emit all links or just enough to connect each group."""

    percent: int
    region_bytes: int
    every_pair: bool


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    region_bytes: int = REGION_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking those with Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).
    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.

    A text shorter than ``shingle_words`` produces a single shingle. Null or blank texts have no shingles and are never
    linked. Rows with a null id are never linked and get a null component. Rows with the same id belong to the same
    component. Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    with working_tables(docs, "jaccard-join") as materialize:
        sets = materialize(
            build_shingle_sets(
                docs,
                shingle_words,
                min_percent,
                block_bytes,
                materialize,
                may_fold=True,
            )
        )
        links = _links(
            sets, materialize, _JoinConfig(min_percent, region_bytes, every_pair=False)
        )
        duplicate_links = sets.select(
            F.col("doc_id").alias("one"), F.col("copy_of").alias("other")
        )
        components = connected_components(
            links.unionByName(duplicate_links), materialize
        ).withColumnRenamed("node", "doc_id")
        grouped = sets.select("doc_id", "n_shingles").join(components, "doc_id", "left")
        return keep_result(
            grouped.withColumn("component_id", F.coalesce("component_id", "doc_id")),
            "groups",
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the minimum id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, **options).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("is_first")
    ).count()
    duplicates = keep_result(id_counts.filter("NOT is_first OR count > 1"), "surplus")
    join_condition = docs["doc_id"] == duplicates["doc_id"]
    repeated_ids = duplicates.filter("is_first")
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    region_bytes: int = REGION_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all links underlying ``find_near_duplicate_groups``, collapsing identical shingle sets into one class.

    Returns two DataFrames: each row's ``doc_id`` and ``class_id`` (the minimum id in its class), and the linked class
    pairs with ``one < other``. A cluster of distinct near-duplicates produces a quadratic number of pairs, whereas
    grouping it takes only linear work.
    """
    with working_tables(docs, "jaccard-join") as materialize:
        sets = materialize(
            build_shingle_sets(
                docs,
                shingle_words,
                min_percent,
                BLOCK_BYTES,
                materialize,
                may_fold=False,
            )
        )
        may_have_duplicates = F.octet_length("shared") == 8 * F.col("n_shingles")
        digests = sets.select(
            "doc_id", F.when(may_have_duplicates, F.sha2("shared", 256)).alias("digest")
        )
        min_ids = materialize(
            digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("first"))
        )
        class_id = F.coalesce("first", "doc_id").alias("class_id")
        classes = keep_result(
            join_lookup(digests, "digest", min_ids, salt="doc_id").select(
                "doc_id", class_id
            ),
            "classes",
        )

        distinct_sets = sets.join(
            classes.filter("doc_id = class_id"), "doc_id", "left_semi"
        )
        links = _links(
            distinct_sets,
            materialize,
            _JoinConfig(min_percent, region_bytes, every_pair=True),
        )
        ordered = links.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        return classes, keep_result(ordered.filter("one < other").distinct(), "pairs")


def _links(sets: DataFrame, keep: Materializer, goal: _JoinConfig) -> DataFrame:
    regions = assign_neighbourhoods(sets, goal.percent, keep)
    members = (
        sets.filter(F.col("shared").isNotNull())
        .join(regions, "doc_id")
        .select("region", *_SHINGLE_SET_COLUMNS)
    )
    return reduce(DataFrame.unionByName, _region_links(members, keep, goal))


def _region_links(
    members: DataFrame, keep: Materializer, goal: _JoinConfig
) -> Iterator[DataFrame]:
    """Yield the links within each region, partitioning oversized regions one level at a time.

    A member's ``label`` is the id of a document already known to be in the same component.
    """
    members = members.withColumn("label", F.col("doc_id"))
    size_aggs = (
        _slices(goal.region_bytes).alias("slices"),
        _estimate_bytes().alias("bytes"),
        F.min("n_shingles").alias("least"),
    )
    # Prune members with too few shared shingles to match even the smallest set in their region.
    n_shared = F.octet_length("shared") / 8
    can_link = 100 * n_shared >= goal.percent * (
        F.col("n_shingles") + F.col("least") - n_shared
    )
    while True:
        members = keep(members)
        sizes = keep(members.groupBy("region").agg(*size_aggs))
        total_bytes, max_slices = sizes.agg(F.sum("bytes"), F.max("slices")).first()
        n_tasks = (total_bytes or 0) // goal.region_bytes
        if (max_slices or 0) <= 2:
            yield _join_in_tasks(members, goal, n_tasks)
            return
        with_sizes = join_lookup(
            members,
            "region",
            keep(sizes.filter(F.col("slices") > 2).drop("bytes")),
            salt="doc_id",
        )
        yield _join_in_tasks(
            with_sizes.filter(F.col("slices").isNull()).drop("slices", "least"),
            goal,
            n_tasks,
        )

        assigned = keep(
            _compare_with_pivots(
                keep(with_sizes.filter(F.col("slices").isNotNull() & can_link)),
                goal.percent,
            )
        )
        yield assigned.select(
            F.col("doc_id").alias("one"), F.explode("linked").alias("other")
        )
        plans, shingle_cells = _verdicts(assigned, keep, goal)
        strategies = {row.way for row in plans.select("way").distinct().collect()}
        with_plans = join_lookup(
            assigned.drop("linked"), "region", plans, salt="doc_id"
        )
        if "tiles" in strategies:
            yield from _join_in_tiles(with_plans.filter("way = 'tiles'"), keep, goal)
        if not strategies & {"pivots", "shingles"}:
            return
        by_pivot = with_plans.filter("way = 'pivots'").withColumn(
            "cell", F.explode("cells")
        )
        by_shingle = with_plans.filter("way = 'shingles'").join(
            shingle_cells, ["region", "doc_id"]
        )
        members = by_pivot.unionByName(by_shingle).select(
            F.xxhash64("region", "cell").alias("region"), *_SHINGLE_SET_COLUMNS, "label"
        )


def _estimate_bytes(among: Column | None = None) -> Column:
    return F.sum(
        F.when(
            F.lit(True) if among is None else among, F.octet_length("shared") + 64
        ).otherwise(0)
    )


def _slices(region_bytes: int, among: Column | None = None) -> Column:
    """Return the number of slices needed for the selected members, at half the region size limit per slice.

    The count is capped so that slices of very long documents still average about two members.
    """
    n_members = F.count("*") if among is None else F.count_if(among)
    n_regions = F.greatest(
        _estimate_bytes(among) / region_bytes, n_members / REGION_MEMBERS
    )
    return F.ceil(F.least(2 * n_regions, n_members / 2))


def _compare_with_pivots(members: DataFrame, percent: int) -> DataFrame:
    """Select pivots for each oversized region and compare every slice of its members against them.

    Pivots are the members with the lowest fraction of unshared shingles, as these are central to their clusters.
    """
    member_hash = F.xxhash64("doc_id", "region")
    unshared_ratio = 1 - F.octet_length("shared") / 8 / F.col("n_shingles")
    selected = members.groupBy(
        "region", "slices", F.pmod(member_hash, F.lit(NUM_PIVOTS)).alias("cell")
    ).agg(
        F.min_by(
            F.struct(*_SHINGLE_SET_COLUMNS),
            F.struct(unshared_ratio, member_hash, F.xxhash64("shared")),
        ).alias("pivot")
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    pivots = selected.select("region", "cell", "pivot.*", slice_ids).toDF(
        "region", "cell", *_SHINGLE_SET_COLUMNS, "slice"
    )
    sliced = members.withColumn("slice", F.pmod(member_hash, "slices"))
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        pivots.groupBy("region", "slice")
    )
    schema = f"{_MEMBER_SCHEMA}, linked array<bigint>, cells array<bigint>, differences binary"
    return cogrouped.applyInArrow(
        lambda rows, pivot_rows: _compare_slice_with_pivots(rows, pivot_rows, percent),
        schema,
    )


def _compare_slice_with_pivots(
    members: pa.Table, pivots: pa.Table, percent: int
) -> pa.Table:
    sets = pa.concat_tables(
        [
            pivots.sort_by("cell").select(_SHINGLE_SET_COLUMNS),
            members.select(_SHINGLE_SET_COLUMNS),
        ],
        promote_options="default",
    )
    space = JaccardSpace(
        sets["shared"].to_pylist(), sets["n_shingles"].to_numpy(), percent
    )
    ids = sets["doc_id"].to_numpy()
    n_pivots = len(pivots)
    distances, links = space.compare(np.arange(len(sets)), np.arange(n_pivots))
    pivot_labels = np.arange(n_pivots)
    union_components(pivot_labels, *np.nonzero(links[:n_pivots]))
    links = links[n_pivots:]
    cells = space.regions(distances[n_pivots:])
    labels = np.where(
        links.any(axis=1),
        ids[pivot_labels[links.argmax(axis=1)]],
        members["label"].to_numpy(),
    )
    return pa.table(
        {name: members[name] for name in ("region", *_SHINGLE_SET_COLUMNS)}
        | {
            "label": labels,
            "linked": to_list_array(ids[np.nonzero(links)[1]], links.sum(axis=1)),
            "cells": to_list_array(np.nonzero(cells)[1], cells.sum(axis=1)),
            "differences": pa.array(
                space.differences(np.arange(n_pivots, len(sets)), np.arange(n_pivots)),
                pa.binary(),
            ),
        }
    )


def _verdicts(
    placed: DataFrame, keep: Materializer, goal: _JoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Choose a join strategy for each region.

    Returns each region's ``core`` label and strategy (``way``), and the candidate cells from
    ``_partition_by_rare_shingles``. A region is partitioned by 'pivots' or 'shingles' if that requires substantially
    fewer comparisons than 'tiles'.
    """

    def count_pairs(cells: DataFrame, name: str) -> DataFrame:
        return (
            cells.groupBy("region", "cell")
            .count()
            .groupBy("region")
            .agg(F.sum(F.pow("count", 2)).alias(name))
        )

    n_members = F.sum("count").cast("double")
    n_outside_core = n_members if goal.every_pair else n_members - F.max("count")
    label_counts = placed.groupBy("region", "label").count().groupBy("region")
    cores = label_counts.agg(
        F.max_by("label", F.struct("count", "label")).alias("core"),
        (USEFUL_SPLIT_RATIO * n_outside_core * n_members).alias("allowed"),
        (2 * F.max("count") < n_members).alias("sprawls"),
    )
    cells = placed.select("region", F.explode("cells").alias("cell"))
    regions = keep(cores.join(count_pairs(cells, "by_pivots"), "region"))

    sparse_regions = regions.filter("sprawls AND by_pivots > allowed").select(
        "region", "sprawls"
    )
    shingle_cells = create_literal_df(
        placed.sparkSession, [], "region bigint, doc_id bigint, cell bigint"
    )
    if not sparse_regions.isEmpty():
        shingle_cells = keep(
            _partition_by_rare_shingles(
                join_lookup(placed, "region", sparse_regions, salt="doc_id").filter(
                    "sprawls"
                ),
                keep,
                goal,
            )
        )
    strategy = F.expr(
        "CASE WHEN allowed = 0 THEN 'done' WHEN by_pivots <= allowed THEN 'pivots' "
        "WHEN by_shingles <= allowed THEN 'shingles' ELSE 'tiles' END"
    )
    costs = regions.join(count_pairs(shingle_cells, "by_shingles"), "region", "left")
    return keep(costs.select("region", "core", strategy.alias("way"))), shingle_cells


def _partition_by_rare_shingles(
    members: DataFrame, keep: Materializer, goal: _JoinConfig
) -> DataFrame:
    """Assign a region's members to one ``cell`` per rare shingle. Shingles with identical posting lists share a cell."""
    shingles = members.withColumn("shingle", F.explode(rare_shingles(goal.percent)))
    postings = keep(
        shingles.select(
            "region", "doc_id", F.xxhash64("region", "shingle").alias("key")
        ).distinct()
    )
    cells = keep(
        postings.groupBy("key").agg(F.bit_xor(F.xxhash64("doc_id")).alias("cell"))
    )
    return join_lookup(postings, "key", cells, salt="doc_id").drop("key").distinct()


def _join_in_tiles(
    members: DataFrame, keep: Materializer, goal: _JoinConfig
) -> Iterator[DataFrame]:
    """Join each slice of non-core members against every slice in its region. Core slices are numbered last."""
    in_core = F.lit(False) if goal.every_pair else F.col("label") == F.col("core")
    n_outer, n_inner = F.col("outer"), F.col("inner")
    encoded = F.coalesce("differences", "shared")
    omitted = (
        ((F.octet_length("shared") - F.octet_length(encoded)) / 8)
        .cast("bigint")
        .alias("omitted")
    )
    members = members.select(
        "region",
        "doc_id",
        "n_shingles",
        encoded.alias("shared"),
        omitted,
        "label",
        "core",
    )
    if not goal.every_pair:
        # Identical members have the same links, so deduplicate those that are already connected.
        members = members.groupBy(members.drop("doc_id").columns).agg(
            F.min("doc_id").alias("doc_id")
        )
    members = keep(members)
    slice_aggs = [
        _slices(goal.region_bytes, ~in_core).alias("outer"),
        _slices(goal.region_bytes, in_core).alias("inner"),
    ]
    byte_aggs = [
        _estimate_bytes().alias("bytes"),
        _estimate_bytes(~in_core).alias("outer_bytes"),
    ]
    sizes = keep(
        members.groupBy("region").agg(*slice_aggs, *byte_aggs).filter(n_outer > 0)
    )
    with_sizes = join_lookup(members, "region", sizes, salt="doc_id").filter(
        n_outer > 0
    )

    member_hash = F.xxhash64("doc_id")
    slice_id = F.col("own")
    sliced = with_sizes.withColumn(
        "own",
        F.when(in_core, n_outer + F.pmod(member_hash, n_inner)).otherwise(
            F.pmod(member_hash, n_outer)
        ),
    )
    replicated = sliced.withColumn(
        "met",
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ),
    )
    # A region has many full-size tiles, so use consecutive ids to distribute them evenly across tasks.
    tile_id = (
        F.shiftright("region", 1)
        + F.least(slice_id, "met") * (n_outer + n_inner)
        + F.greatest(slice_id, "met")
    )
    tiled = replicated.select(
        tile_id.alias("region"), *_SHINGLE_SET_COLUMNS, "label", "omitted"
    )

    replicated_bytes = (
        F.col("bytes").cast("double") * n_outer
        + F.col("outer_bytes").cast("double") * n_inner
    )
    n_tiles, member_bytes, tile_bytes = sizes.agg(
        F.sum(n_outer * (n_outer + n_inner)), F.sum("bytes"), F.sum(replicated_bytes)
    ).first()
    if not n_tiles:
        return
    # Each batch rescans all members, so make it at least as large as that input, and large enough to fill every task.
    n_batches = math.ceil(
        tile_bytes
        / max(
            member_bytes,
            get_shuffle_partitions(members.sparkSession) * goal.region_bytes,
        )
    )
    for batch_id in range(n_batches):
        batch_tiles = tiled.filter(F.pmod("region", F.lit(n_batches)) == batch_id)
        renumbered = batch_tiles.withColumn(
            "region", F.expr(f"(region - {batch_id}) div {n_batches}")
        )
        yield keep(
            _join_in_tasks(renumbered, goal, n_tiles // n_batches)
            .filter("one != other")
            .distinct()
        )


def _join_in_tasks(members: DataFrame, goal: _JoinConfig, bundles: int) -> DataFrame:
    """Self-join each region that fits in a single task.

    Most regions are tiny, so they are sent to Python workers in bundles of roughly the region size limit.
    """
    n_partitions = get_shuffle_partitions(members.sparkSession)
    bundle_id = F.pmod("region", F.lit(max(bundles, n_partitions))).cast("int")
    bundled = members.withColumn("bundle", bundle_id).repartitionById(
        max(n_partitions, bundles // 16), "bundle"
    )
    return bundled.groupBy("bundle").applyInArrow(
        lambda rows: _join_bundle(rows, goal), EDGE_SCHEMA
    )


def _join_bundle(members: pa.Table, goal: _JoinConfig) -> pa.Table:
    members = members.sort_by("region")
    ids, sizes, known_labels = (
        members[name].to_numpy() for name in ("doc_id", "n_shingles", "label")
    )
    omitted = (
        members["omitted"].to_numpy()
        if "omitted" in members.column_names
        else np.zeros_like(sizes)
    )
    shared, links = members["shared"].to_pylist(), []
    for start, count in zip(*find_runs(members["region"].to_numpy()), strict=True):
        region = slice(start, start + count)
        space = JaccardSpace(
            shared[region], sizes[region], goal.percent, omitted[region]
        )
        links.append(
            ids[region][
                (
                    space.pairs()
                    if goal.every_pair
                    else _spanning_pairs(space, known_labels[region])
                )
            ]
        )
    return pa.table(list(np.hstack(links)), ["one", "other"])


def _spanning_pairs(space: JaccardSpace, known_labels: np.ndarray) -> np.ndarray:
    """Pair one representative of each known label in a region with the first member of its connected component."""
    groups = Groups(known_labels)
    representatives = groups.reduce(np.minimum, np.arange(len(known_labels)))
    labels = groups.spread(representatives)
    space.join(labels)
    return np.stack([representatives, labels[representatives]])
