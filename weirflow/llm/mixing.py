"""Source mixing to target weights, using Efraimidis-Spirakis sampling of whole documents.

Each source's target is filled with full epochs first. The remaining words come from weighted sampling without
replacement: each document gets an exponentially distributed key divided by its quality weight, the source's documents
are sorted by that key, and their cumulative size is cut off at the remaining budget. Only the cutoff key is broadcast
back to the documents, so no text is shuffled.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.support.frames import (
    sum_by_source,
    uniform,
    unique_column_name,
    with_struct_fields,
    with_text_results,
    working_tables,
)
from weirflow.llm.support.texts import TextBuffer, byte_table_excluding
from weirflow.operators.running import running_sums
from weirflow.session import create_literal_df

# Lower bound on quality weights, so every document has a finite key and can be sampled.
MIN_QUALITY = 1e-6

_FULL_LENGTH_WORDS = 50
_PROSE_BYTES = byte_table_excluding(
    (string.ascii_uppercase + string.digits + string.punctuation).encode()
)


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    Attributes:
        weights: Either a mapping from source to weight, which excludes unlisted sources, or a sequence of weights
            cycled over the sources in code point order, with the null source last.
        budget: Word count of the mixture, as a multiple of the corpus word count.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        seed: Random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count for each source. ``sizes`` must list the sources in code point order."""
        source_weights = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sizes, itertools.cycle(self.weights)))
        )
        weights = {
            source: Fraction(source_weights[source])
            for source in sizes
            if source_weights.get(source, 0) > 0
        }
        remaining_words = Fraction(self.budget) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight,
                Fraction(self.max_epochs * sizes[source]),
            )
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def plan_mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document the mixture includes.

    Adds ``size`` (word count), ``quality_weight``, ``sample_key``, ``source_size``, ``target`` and ``copies``,
    replacing columns with the same names. ``quality`` is each document's sampling weight; by default it increases with
    the fraction of lowercase prose in the text and with its length, up to 50 words. Each source deviates from its
    target by at most half the size of the document at the cutoff. The result is deterministic given the rows and seed.

    Null text has size 0, and a null source is treated as its own source. Null, NaN and non-positive quality values are
    replaced with ``MIN_QUALITY``. Rows with the same ID (including null) and text get the same key and are sampled
    together. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    keyed_df = _with_sample_keys(docs, quality, config.seed)
    source = F.col("source").cast("string")
    with working_tables(docs, "mix") as materialize:
        key_sizes_df = materialize(
            keyed_df.groupBy(source.alias("source"), "sample_key").agg(
                F.sum("size").alias("size")
            )
        )
        sizes = sum_by_source(key_sizes_df, "size")
        targets = config.targets(sizes)
        allocations = {
            name: divmod(targets[name], size) if size else (0, 0)
            for name, size in sizes.items()
        }
        cutoff_keys = _find_cutoff_keys(
            key_sizes_df,
            {name: float(remainder) for name, (_, remainder) in allocations.items()},
        )

    plan_col = unique_column_name(keyed_df, "plan")
    plan_rows = [
        (
            (
                name,
                sizes[name],
                float(targets[name]),
                allocations[name][0],
                cutoff_keys.get(name),
            ),
        )
        for name in sizes
    ]
    schema = f"{plan_col} struct<source string, size bigint, target double, epochs int, last_key double>"
    source_plans_df = F.broadcast(
        create_literal_df(docs.sparkSession, plan_rows, schema)
    )
    extra_copy = F.when(
        F.col("sample_key") <= F.col(f"{plan_col}.last_key"), 1
    ).otherwise(0)
    plan_fields = F.struct(
        F.col(f"{plan_col}.size").alias("source_size"),
        F.col(f"{plan_col}.target").alias("target"),
        (F.col(f"{plan_col}.epochs") + extra_copy).alias("copies"),
    )
    planned_df = keyed_df.join(
        source_plans_df, source.eqNullSafe(F.col(f"{plan_col}.source"))
    )
    return with_struct_fields(
        planned_df, plan_fields, ["source_size", "target", "copies"]
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Build the mixture by emitting each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    quality_cols = [] if quality is None else [quality.alias("given")]
    wrapped_df = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("row"), *quality_cols
    )
    planned_df = plan_mix(
        wrapped_df, config, None if quality is None else F.col("given")
    )
    return planned_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _with_sample_keys(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    quality_col = unique_column_name(docs, "quality")
    input_df = (
        docs
        if quality is None
        else docs.withColumn(quality_col, quality.cast("double"))
    )
    metrics_df = with_text_results(
        input_df, _measure_size_and_quality, "size bigint, quality_weight double"
    ).drop("sample_key")
    weight = F.greatest(
        F.nanvl("quality_weight" if quality is None else quality_col, F.lit(0.0)),
        F.lit(MIN_QUALITY),
    )
    sample_key = -F.log(uniform("doc_id", "text", F.lit(seed))) / weight
    return metrics_df.withColumns(
        {"quality_weight": weight, "sample_key": sample_key}
    ).drop(quality_col)


def _measure_size_and_quality(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(column)
    word_counts = texts.words().per_text
    non_prose_positions = np.flatnonzero(texts.classes(_PROSE_BYTES) == 0)
    prose_ratio = 1 - np.diff(np.searchsorted(non_prose_positions, texts.offsets)) / (
        texts.lengths + 1
    )
    return word_counts, np.square(np.square(prose_ratio)) * np.minimum(
        word_counts / _FULL_LENGTH_WORDS, 1
    )


def _find_cutoff_keys(
    key_sizes_df: DataFrame, budgets: Mapping[str | None, float]
) -> dict[str | None, float]:
    """Return each source's largest sample key for which more than half of the document fits within the budget."""
    cumulative_df = running_sums(
        key_sizes_df, ["size"], ["sample_key"], within=["source"]
    )
    budgets_df = F.broadcast(
        create_literal_df(
            key_sizes_df.sparkSession, budgets.items(), "name string, budget double"
        )
    )
    joined_df = cumulative_df.join(
        budgets_df, F.col("source").eqNullSafe(F.col("name"))
    )
    within_budget_df = joined_df.filter(
        F.col("size_before") + F.col("size") / 2 < F.col("budget")
    )
    return dict(within_budget_df.groupBy("source").agg(F.max("sample_key")).collect())
