"""Near-duplicate embedding detection, using an inverted multi-index with double-precision verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to one index cell and probes its nearest
cells. The probe count is calibrated to the target recall against ground-truth links computed by brute force. A pair is
found if either vector probes the other's cell.

Neighbouring cells share a task. To handle skew, large cells and the probes of hot cells are split across several
tasks, which bounds both the indexed and the probing vectors per task. Each task emits per-vector link counts and a
spanning forest rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.multi_index import MultiIndex
from weirflow.llm.support.arrays import (
    Groups,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    union_components,
)
from weirflow.llm.support.components import EDGE_SCHEMA, connected_components
from weirflow.llm.support.frames import (
    Materializer,
    bounded_sample,
    keep_result,
    join_lookup,
    uniform,
    working_tables,
)
from weirflow.session import create_literal_df, get_shuffle_partitions

_DIGEST_TYPE = "struct<high bigint, low bigint>"
_SEARCH_RESULT_SCHEMA = f"digest {_DIGEST_TYPE}, n_links bigint, {EDGE_SCHEMA}"
_SAMPLE_PER_CENTROID = 16
_PROBES_PER_INDEXED_VECTOR = 4
_VECTOR_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2**18
_QUERY_ID_MODULUS = 50
_QUERY_SAMPLE_SIZE = 2048
_QUERIES_PER_PASS = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the nearest-neighbour search.

    Attributes:
        min_cosine: Minimum cosine similarity for a link. Pairs below this threshold are never linked.
        recall: Target fraction of true links to find, both overall and averaged over the vectors that have links.
        vectors_per_cell: Target cell size, used to size the codebooks.
        sample_size: Maximum number of vectors used to fit the codebooks. A codebook has at most one centroid per 16
            sampled vectors, so increase this for datasets above roughly ten million vectors.
        vectors_per_task: Target number of indexed vectors per task.
    """

    min_cosine: float = 0.9
    recall: float = 0.96
    vectors_per_cell: int = 64
    sample_size: int = 16_384
    vectors_per_task: int = 8192


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components by cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked to it directly),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Embeddings that are null, empty or all zero, or contain a null or non-finite value, are never linked. Rows with a
    null id are never linked and are always kept. Each embedding dimension is indexed and searched separately.
    Duplicate rows link to each other, and rows with the same id belong to the same component. Other columns are
    ignored, and empty input produces an empty result.
    """
    rows = _with_digests(vectors)
    with working_tables(vectors, "embedding-dedup") as materialize:
        is_query = F.bool_or(F.col("vec_id") % _QUERY_ID_MODULUS == 0).alias("is_query")
        aggs = [F.min("vec_id").alias("node"), F.count("*").alias("copies"), is_query]
        distinct = materialize(
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest", "embedding")
            .agg(*aggs)
        )
        matches = create_literal_df(vectors.sparkSession, [], _SEARCH_RESULT_SCHEMA)
        for dim, count in (
            distinct.groupBy(F.size("embedding")).count().filter("count > 1").collect()
        ):
            matches = matches.unionByName(
                _search_neighbors(
                    distinct.filter(F.size("embedding") == dim),
                    count,
                    config,
                    materialize,
                )
            )
        matches = materialize(matches)

        link_counts = matches.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        lookup = distinct.join(link_counts, "digest", "left").join(
            connected_components(matches, materialize), "node", "left"
        )
        links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links")
        lookup = materialize(
            lookup.select(
                "digest", links, F.coalesce("component_id", "node").alias("group")
            )
        )
        component_id = F.coalesce("group", "vec_id")
        result = join_lookup(
            materialize(rows.drop("embedding")), "digest", lookup, salt="vec_id"
        ).select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return keep_result(result, "vector-groups")


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    min_cosine: float = 0.9,
    id_modulus: int = _QUERY_ID_MODULUS,
    queries_per_pass: int = _QUERIES_PER_PASS,
) -> float:
    """Measure the recall of a ``find_near_duplicate_vectors`` result on the ids divisible by ``id_modulus``.

    Ground truth is computed by brute force, comparing one batch of these rows against all rows in each pass. Returns
    1.0 if there are no true links.
    """
    rows = _with_digests(vectors).filter(F.col("digest").isNotNull())
    is_query = F.col("vec_id") % id_modulus == 0
    query_count = rows.filter(is_query).count()
    n_passes = math.ceil(query_count / queries_per_pass)
    batches = (
        rows.filter(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(n_passes)) == i))
        for i in range(n_passes)
    )
    true_links = (
        sum(_count_matches(rows, batch.toArrow(), min_cosine) for batch in batches)
        - query_count
    )
    return (
        result.filter(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links > 0
        else 1.0
    )


class _ShardLayout:
    """Maps index cells to tasks. A *shard* is a group of small cells or one slice of a large cell. Each *lane* is a
    shard replica: a task that receives all of the shard's indexed vectors and a subset of the vectors that probe it.
    """

    def __init__(
        self, cell_sizes: np.ndarray, probe_counts: np.ndarray, capacity: int
    ) -> None:
        self._slices = -(-cell_sizes // capacity)
        is_large = self._slices > 1
        small_shards = lengths_to_offsets(np.where(is_large, 0, cell_sizes)) // capacity
        large_shards = (
            small_shards[-1]
            + 1
            + lengths_to_offsets(np.where(is_large, self._slices, 0))
        )
        self._first_shard = np.where(is_large, large_shards[:-1], small_shards[:-1])
        shard_probes = np.bincount(
            concat_ranges(self._first_shard, self._slices),
            np.repeat(probe_counts, self._slices),
            large_shards[-1],
        )
        self._lanes = np.ceil(
            shard_probes.clip(max=cell_sizes.sum())
            / (_PROBES_PER_INDEXED_VECTOR * capacity)
        ).astype(np.int64)
        self._first_task = lengths_to_offsets(self._lanes)
        self.tasks = int(self._first_task[-1])

    def route(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replicate each vector to every task that needs it, tagged with the cells it is indexed in or probes there.

        Indexed vectors carry their full ``probes`` list. Probe-only vectors carry just the first entry, their own cell.
        """
        probes = batch["probes"].flatten().to_numpy().reshape(len(batch), -1)
        hashes = batch["digest"].field("low").to_numpy() & (2**62 - 1)
        index_shards = (
            self._first_shard[probes[:, 0]]
            + (hashes >> 31) % self._slices[probes[:, 0]]
        )
        index_rows = lengths_to_run_ids(self._lanes[index_shards])
        index_tasks = concat_ranges(
            self._first_task[index_shards], self._lanes[index_shards]
        )

        slices = self._slices[probes.ravel()]
        probe_shards = concat_ranges(self._first_shard[probes.ravel()], slices)
        probe_ids = lengths_to_run_ids(slices)
        probe_rows = probe_ids // probes.shape[1]
        probe_tasks = (
            self._first_task[probe_shards]
            + hashes[probe_rows] % self._lanes[probe_shards]
        )

        # Encode the role as 2 * cell for an indexed vector and 2 * cell + 1 for a probing vector.
        roles = np.concatenate(
            [2 * probes[index_rows, 0], 2 * probes.ravel()[probe_ids] + 1]
        )
        route_keys = np.concatenate(
            [
                index_tasks * len(batch) + index_rows,
                probe_tasks * len(batch) + probe_rows,
            ]
        )
        groups = Groups(route_keys)
        tasks, rows = np.divmod(route_keys[groups.examples], len(batch))
        routed = (
            batch.drop_columns("probes")
            .take(rows)
            .append_column("task", pa.array(tasks, pa.int32()))
        )
        lengths = np.where(
            groups.reduce(np.minimum, roles % 2) == 0, probes.shape[1], 1
        )
        routed = routed.append_column(
            "probes",
            to_list_array(
                probes.ravel()[concat_ranges(rows * probes.shape[1], lengths)], lengths
            ),
        )
        return routed.append_column(
            "roles", to_list_array(roles[groups.members(slice(None))[0]], groups.sizes)
        )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the embedding, or null if the id is null or the embedding is invalid."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    nullable_digest = F.when(is_valid, digest).cast(_DIGEST_TYPE)
    return vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        "embedding",
        nullable_digest.alias("digest"),
    )


def _scale_embeddings(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length embeddings as a scaled float64 matrix, along with its row norms.

    Scaling by powers of two is exact and prevents overflow.
    """
    matrix = (
        pc.list_flatten(column).to_numpy().reshape(len(column), -1).astype(np.float64)
    )
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_embeddings(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix, norms = _scale_embeddings(column)
    return matrix / norms[:, None]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _VECTOR_BATCH_SIZE)
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE)
        )


def _search_neighbors(
    vectors: DataFrame, count: int, config: SearchConfig, materialize: Materializer
) -> DataFrame:
    """Index ``count`` distinct vectors of equal dimension and compare each with the vectors in the cells it probes."""
    sample = _normalize_embeddings(
        bounded_sample(vectors, config.sample_size, count, ["digest"]).toArrow()[
            "embedding"
        ]
    )
    n_centroids = min(
        math.isqrt(count // config.vectors_per_cell),
        len(sample) // _SAMPLE_PER_CENTROID,
    )
    index = MultiIndex.fit(sample, max(n_centroids, 1))
    # Calibration sees few or no links when they are rare, so use the estimate as a lower bound.
    estimate = index.probes_for(sample, config.min_cosine, config.recall)
    min_cosine = config.min_cosine
    n_probes = max(estimate, _calibrate_probe_count(vectors, count, index, config))
    vectors = vectors.drop("is_query")

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            cells = index.nearest_cells(
                _normalize_embeddings(batch["embedding"]), n_probes
            )
            yield batch.append_column(
                "probes", to_list_array(cells.ravel(), np.full(len(batch), n_probes))
            )

    base_schema = vectors.schema.toNullable().toDDL()
    indexed = materialize(
        vectors.mapInArrow(add_probes, f"{base_schema}, probes array<bigint>")
    )
    by_cell = indexed.select(F.posexplode("probes").alias("rank", "cell")).groupBy(
        "cell"
    )
    cells, *counts = (
        by_cell.agg(F.count_if(F.col("rank") == 0), F.count("*")).toArrow().columns
    )
    cell_loads = np.zeros((2, index.size**2), np.int64)
    cell_loads[:, cells.to_numpy()] = [column.to_numpy() for column in counts]
    layout = _ShardLayout(*cell_loads, config.vectors_per_task)

    routed_schema = (
        f"{base_schema}, task int, probes array<bigint>, roles array<bigint>"
    )
    routed = indexed.mapInArrow(
        lambda batches: map(layout.route, _split_batches(batches)), routed_schema
    )
    partitioned = routed.repartitionById(
        max(get_shuffle_partitions(vectors.sparkSession), layout.tasks // 16), "task"
    )
    return partitioned.groupBy("task").applyInArrow(
        lambda rows: _verify_candidates(rows, min_cosine), _SEARCH_RESULT_SCHEMA
    )


def _calibrate_probe_count(
    vectors: DataFrame, count: int, index: MultiIndex, config: SearchConfig
) -> int:
    """Return the minimum probe count that meets the target recall for sampled queries against all ``count`` vectors.

    The queries are the vectors with an id divisible by 50, plus a hash-based sample in case such ids are rare. The
    target applies to both overall and mean per-query recall, so easy links in dense clusters cannot mask missed pairs.
    """
    queries = vectors.filter(
        F.col("is_query") | (uniform("node", "digest") < _QUERY_SAMPLE_SIZE / count)
    )
    n_passes = math.ceil(queries.count() / _QUERIES_PER_PASS)
    gains = np.zeros((index.size**2, 2))
    for i in range(n_passes):
        batch = queries.filter(F.pmod("digest.low", F.lit(n_passes)) == i).toArrow()
        for n_probes, *gain in _count_links_by_probes(
            vectors, batch, index, config.min_cosine
        ).collect():
            gains[n_probes - 1] += gain
    cumulative = gains.cumsum(axis=0)
    linked_queries = cumulative[-1, 1]
    # Add a margin of two standard errors so the target also holds for vectors outside the query sample.
    margin = 2 * math.sqrt(config.recall * (1 - config.recall) / max(linked_queries, 1))
    return (
        int(
            (cumulative >= min(config.recall + margin, 1) * cumulative[-1])
            .all(axis=1)
            .argmax()
        )
        + 1
    )


def _count_links_by_probes(
    vectors: DataFrame, queries: pa.Table, index: MultiIndex, min_cosine: float
) -> DataFrame:
    """Aggregate the queries' true links by required ``probes``, as a count and a weight that sums to 1 per query."""
    query_matrix = _normalize_embeddings(queries["embedding"])
    query_copies = queries["copies"].to_numpy().astype(np.float64)
    query_digests = pc.struct_field(queries["digest"], "high").to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrix = _normalize_embeddings(batch["embedding"])
            copies = batch["copies"].to_numpy()
            digests = batch["digest"].field("high").to_numpy()
            for block in np.array_split(
                np.arange(len(query_matrix)),
                len(query_matrix) * len(matrix) // _PAIR_BATCH_SIZE + 1,
            ):
                left, right = np.nonzero(
                    (query_matrix[block] @ matrix.T >= min_cosine)
                    & (query_digests[block, None] != digests)
                )
                if len(left):
                    pairs = np.column_stack([left, len(block) + right])
                    query_idx = block[left]
                    probes = index.probes_to_meet(
                        np.vstack([query_matrix[block], matrix]), pairs
                    )
                    groups = Groups(probes * len(query_matrix) + query_idx)
                    links = groups.reduce(
                        np.add, query_copies[query_idx] * copies[right]
                    )
                    keys = {
                        "query": query_idx[groups.examples],
                        "probes": probes[groups.examples],
                    }
                    yield pa.record_batch(
                        keys | {"pairs": groups.sizes, "links": links}
                    )

    counts = vectors.mapInArrow(
        count_links, "query bigint, probes bigint, pairs bigint, links double"
    )
    totals = counts.groupBy("query", "probes").agg(
        F.sum("pairs").alias("pairs"), F.sum("links").alias("links")
    )
    weighted = totals.withColumn(
        "share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("query"))
    )
    return weighted.groupBy("probes").agg(F.sum("links"), F.sum("share"))


def _verify_candidates(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Compare probing vectors with indexed vectors and return link counts and spanning forest edges.

    If two vectors probe each other's cells, the pair is counted once, for the probe with the smaller digest.
    """
    matrix, norms = _scale_embeddings(rows["embedding"])
    digests = pc.struct_field(rows["digest"], "high").to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    cells = pc.list_flatten(rows["probes"]).to_numpy()
    lengths = pc.list_value_length(rows["probes"]).to_numpy()
    assigned_cells = cells[lengths_to_offsets(lengths)[:-1]]
    probe_keys = np.sort(cells * len(rows) + lengths_to_run_ids(lengths))
    for indexed, probing in _iter_candidate_blocks(rows["roles"]):
        cosines = (
            matrix[probing]
            @ matrix[indexed].T
            / np.outer(norms[probing], norms[indexed])
        )
        is_match = (cosines >= min_cosine) & (probing[:, None] != indexed)
        if is_match.any():
            links = is_match & (digests[probing, None] < digests[indexed])
            left, right = np.nonzero(
                is_match
                & ~links
                & (assigned_cells[probing, None] != assigned_cells[indexed])
            )
            reverse_keys = assigned_cells[probing[left]] * len(rows) + indexed[right]
            links[left, right] = (
                probe_keys.take(np.searchsorted(probe_keys, reverse_keys), mode="clip")
                != reverse_keys
            )
            n_links[probing] += links @ copies[indexed]
            n_links[indexed] += copies[probing] @ links
            left, right = np.nonzero(links & (labels[probing, None] != labels[indexed]))
            union_components(labels, probing[left], indexed[right])
    columns = {
        "digest": rows["digest"],
        "n_links": n_links,
        "one": rows["node"],
        "other": rows["node"].take(labels),
    }
    return pa.table(columns).filter(n_links > 0)


def _iter_candidate_blocks(
    roles: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each cell's indexed vectors, paired with each block of its probing vectors."""
    flat_roles = pc.list_flatten(roles).to_numpy()
    order = np.argsort(flat_roles)
    flat_roles = flat_roles[order]
    rows = lengths_to_run_ids(pc.list_value_length(roles).to_numpy())[order]
    for start, count in zip(*find_runs(flat_roles // 2), strict=True):
        cell_rows = rows[start : start + count]
        is_probe = flat_roles[start : start + count] % 2 == 1
        indexed = cell_rows[~is_probe]
        probing = cell_rows[is_probe]
        for block in np.array_split(
            probing, len(probing) * len(indexed) // _PAIR_BATCH_SIZE + 1
        ):
            yield indexed, block


def _count_matches(rows: DataFrame, queries: pa.Table, min_cosine: float) -> int:
    def group_by_dim(column: pa.Array | pa.ChunkedArray) -> dict[int, np.ndarray]:
        dims = pc.list_value_length(column).to_numpy()
        return {
            dim: _normalize_embeddings(column.filter(dims == dim))
            for dim in np.unique(dims)
        }

    queries_by_dim = group_by_dim(queries["embedding"])

    def count_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in _split_batches(batches)
            for block in group_by_dim(batch["embedding"]).items()
        )
        matches = sum(
            np.count_nonzero(matrix @ queries_by_dim[dim].T >= min_cosine)
            for dim, matrix in blocks
            if dim in queries_by_dim
        )
        yield pa.record_batch({"matches": [matches]})

    return (
        rows.select("embedding")
        .mapInArrow(count_partition_matches, "matches bigint")
        .agg(F.sum("matches"))
        .first()[0]
    )
