"""Build word shingle sets and find candidate documents for similarity comparison.

Candidates come from prefix filtering. With shingles sorted by ascending corpus frequency, two sets with Jaccard
similarity of at least ``t`` share a shingle among the first ``n - ceil(t * n) + 1`` of each, where ``n`` is the set's
size. Documents that share such a *rare shingle* are neighbours, and only neighbours can match.

Rare shingles also arise from edits and from chance overlap between unrelated texts, so in a large corpus they chain
many clusters together. As a second filter, the median common shingle of two similar sets must fall within an equally
short range near the middle of each. A *neighbourhood* is connected by both rare shingles and these *middle shingles*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.support.arrays import (
    GOLDEN_GAMMA,
    Groups,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from weirflow.llm.support.blocks import (
    BLOCK_BYTES,
    plan_blocks,
    measure_duplicate_share,
    lookup_frequencies,
    select_ids_and_texts,
)
from weirflow.llm.support.components import connected_components
from weirflow.llm.support.frames import Materializer
from weirflow.llm.support.texts import TextBuffer, chunks

# Co-locating duplicates skews block sizes and can add a shuffle of all text, so it only pays off if they are common.
_MIN_DEDUP_SHARE = 1 / 8


def build_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_bytes: int,
    materialize: Materializer,
    may_fold: bool,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``shared`` and ``copy_of``.

    ``shared`` holds the 64-bit hashes of the shingles that also occur in other documents, rarest first. It is null if
    there are too few to reach a similarity of ``threshold_pct`` with any document.

    The hashes are larger than the source text, so if ``may_fold`` is set and the corpus has many exact duplicates,
    each block is deduplicated and the first copy of a text is canonical. The other copies are excluded from frequency
    counts and have a null ``shared``. If they match the canonical document, ``copy_of`` holds its id.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")

    def extract_shingle_hashes(block: pa.Table) -> np.ndarray:
        return _hash_shingles(
            block["text"].take(np.unique(_find_canonical_rows(block, deduplicate))),
            shingle_size,
        )[0]

    def build_block_sets(block: pa.Table, received: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        return _build_shingle_table(
            block,
            _find_canonical_rows(block, deduplicate),
            received,
            shingle_size,
            threshold_pct,
        )

    docs = select_ids_and_texts(docs)
    layout = plan_blocks(docs, block_bytes)
    deduplicate = may_fold and measure_duplicate_share(docs) > _MIN_DEDUP_SHARE
    partitioned_docs = (
        layout.deal_by_text(docs, materialize) if deduplicate else layout.deal(docs)
    )
    schema = "doc_id bigint, n_shingles bigint, shared binary, copy_of bigint"
    return layout.each(
        build_block_sets,
        schema,
        partitioned_docs,
        layout.frequencies(partitioned_docs, extract_shingle_hashes),
    )


def assign_neighbourhoods(
    shingle_sets: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Return each ``doc_id`` that may match another document, with its neighbourhood id as ``region``."""
    # Each document has one node in the rare-shingle graph and another in the middle-shingle graph.
    nodes = F.array(
        *(F.xxhash64(F.lit(graph), "doc_id") for graph in ("rare", "middle"))
    )
    shingle_sets = shingle_sets.filter(F.col("shared").isNotNull()).select(
        "doc_id", "n_shingles", "shared", nodes.alias("nodes")
    )
    schema = "one bigint, shingles array<bigint>, neighbours array<bigint>"
    star_graphs = materialize(
        shingle_sets.mapInArrow(
            lambda batches: _iter_star_graphs(batches, threshold_pct), schema
        )
    )

    intra_batch_edges = star_graphs.select(
        "one", F.explode("neighbours").alias("other")
    )
    node_shingles = star_graphs.select("one", F.explode("shingles").alias("shingle"))
    cross_batch_edges = node_shingles.select(
        "one", F.min("one").over(Window.partitionBy("shingle")).alias("other")
    )
    components = connected_components(
        intra_batch_edges.unionByName(cross_batch_edges).distinct(), materialize
    )

    doc_components = (
        shingle_sets.select("doc_id", F.explode("nodes").alias("node"))
        .distinct()
        .join(components, "node")
    )
    regions = doc_components.groupBy("doc_id").agg(
        F.bit_xor(F.xxhash64("component_id")).alias("region"), F.count("*").alias("n")
    )
    return regions.filter("n = 2").drop("n")


def rare_shingles(threshold_pct: int) -> Column:
    """Extract the rare shingle hashes from the ``shared`` column as an array of hex strings."""
    n_unshared = F.expr("n_shingles - octet_length(shared) div 8")
    n_rare = (
        F.expr(f"least(n_shingles * {100 - threshold_pct} div 100 + 1, n_shingles)")
        - n_unshared
    )
    return F.regexp_extract_all(
        F.hex(F.substring("shared", 1, (8 * n_rare).cast("int"))), F.lit(".{16}"), 0
    )


def _hash_shingles(
    column: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the count per text."""
    parts = [
        _hash_chunk_shingles(TextBuffer.of(column[chunk], lower=True), shingle_size)
        for chunk in chunks(column)
    ]
    hashes, sizes = zip(*parts, strict=True)
    return np.concatenate(hashes), np.concatenate(sizes)


def _hash_chunk_shingles(
    texts: TextBuffer, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    # Zero-pad each text's word hashes so that a short text still produces one full shingle.
    padded_offsets = lengths_to_offsets(words.per_text + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.per_text)] = texts.hashes(
        words.starts, words.lengths
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], run_sums(is_new, offsets)


def _find_canonical_rows(block: pa.Table, deduplicate: bool) -> np.ndarray:
    """Map each row to the index of the first row with the same text, or to itself if ``deduplicate`` is false."""
    if not deduplicate:
        return np.arange(len(block))
    return pc.index_in(block["text"], block["text"]).to_numpy()


def _build_shingle_table(
    block: pa.Table,
    canonical_rows: np.ndarray,
    received: pa.Table,
    shingle_size: int,
    threshold_pct: int,
) -> pa.Table:
    distinct_rows, inverse = np.unique(canonical_rows, return_inverse=True)
    hashes, sizes = _hash_shingles(block["text"].take(distinct_rows), shingle_size)
    frequencies = lookup_frequencies(hashes, received)
    offsets = lengths_to_offsets(sizes)
    n_unshared = run_sums(frequencies == 1, offsets)
    can_match = block["doc_id"].is_valid().to_numpy() & (sizes[inverse] > 0)

    shared: list[bytes | None] = [None] * len(block)
    for doc in np.flatnonzero(
        can_match[distinct_rows] & (100 * (sizes - n_unshared) >= threshold_pct * sizes)
    ):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        shared[distinct_rows[doc]] = hashes[doc_slice][
            np.argsort(frequencies[doc_slice], kind="stable")[n_unshared[doc] :]
        ].tobytes()
    is_duplicate = can_match & (canonical_rows != np.arange(len(block)))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes[inverse],
            "shared": pa.array(shared, pa.binary()),
            "copy_of": block["doc_id"].take(
                pa.array(canonical_rows, mask=~is_duplicate)
            ),
        }
    )


def _iter_star_graphs(
    batches: Iterator[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    """Yield the star graphs for rare shingles and for middle shingles.

    A set has at least ``min_overlap`` shingles in common with any similar set, leaving at most ``slack`` other entries
    in ``shared``. Their k-th common shingle therefore lies between positions k and k + ``slack`` of ``shared``.
    """
    for batch in batches:
        for chunk in chunks(batch["shared"], BLOCK_BYTES):
            shingle_sets = batch[chunk]
            hashes = np.frombuffer(
                b"".join(shingle_sets["shared"].to_pylist()), np.int64
            )
            counts = pc.binary_length(shingle_sets["shared"]).to_numpy() // 8
            min_overlap = -(
                -shingle_sets["n_shingles"].to_numpy() * threshold_pct // 100
            )
            starts = lengths_to_offsets(counts)[:-1]
            slack = counts - min_overlap
            nodes = shingle_sets["nodes"].flatten().to_numpy().reshape(-1, 2)
            doc_indices = lengths_to_run_ids(slack + 1)
            for graph, offset in enumerate((0, min_overlap // 2)):
                yield _build_star_graphs(
                    nodes[:, graph],
                    hashes[concat_ranges(starts + offset, slack + 1)] ^ graph,
                    doc_indices,
                )


def _build_star_graphs(
    nodes: np.ndarray, shingles: np.ndarray, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Build a star graph per shingle, using the first document that contains it as the hub.

    Only the hub lists the shingle. The other documents list the hub as a neighbour.
    """
    by_shingle = Groups(shingles)
    first_docs = by_shingle.spread(by_shingle.reduce(np.minimum, doc_indices))
    is_hub = doc_indices == first_docs
    leaves, hubs = np.divmod(
        np.unique(doc_indices[~is_hub] * len(nodes) + first_docs[~is_hub]), len(nodes)
    )
    return pa.record_batch(
        {
            "one": nodes,
            "shingles": to_list_array(
                shingles[is_hub], np.bincount(doc_indices[is_hub], minlength=len(nodes))
            ),
            "neighbours": to_list_array(
                nodes[hubs], np.bincount(leaves, minlength=len(nodes))
            ),
        }
    )
