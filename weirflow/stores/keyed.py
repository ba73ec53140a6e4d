"""Tables with one row per key and upsert semantics."""

from __future__ import annotations

import logging
import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.operators.dedup import among, get_latest_per_key, anti_join
from weirflow.schemas import SchemaSpec, as_struct
from weirflow.session import create_literal_df
from weirflow.storage import HadoopFileSystem, cached
from weirflow.stores.versions import Version, VersionStore

log = logging.getLogger(__name__)

_KEYED_ROWS_PARTITION = "has_key=true"


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and conflict resolution rule of a keyed table.

    With ``newest_by``, the row with the greatest values in those columns is kept regardless of write order, so late
    data cannot overwrite a newer row. Without it, the last write wins. Rows with a null key column are rejected,
    unless that column is listed in ``nullable_key``.
    """

    schema: SchemaSpec
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    nullable_key: tuple[str, ...] = ()


class TruncationNotConfirmedError(ValueError):
    """Raised when a write would truncate the table without the caller's confirmation."""


class KeyedTable(ABC):
    """Base class for keyed tables. Writes are idempotent, so a restarted stream can safely replay them."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.location = location
        self.spec = spec
        self.schema = as_struct(spec.schema)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents. Filters on the key are pushed down to the store."""

    def upsert(
        self, rows: DataFrame, last_by: Sequence[str] = (), distinct_keys: bool = False
    ) -> int:
        """Insert or update ``rows`` by key, and return the number of rows rejected for a null key.

        ``last_by`` lists the columns that order duplicate keys within ``rows``; they need not be in the table schema.
        Set ``distinct_keys`` only if the keys are already unique; it skips deduplication and its shuffle.
        """
        return self._write(rows, last_by, distinct_keys, truncate=False)

    def overwrite(
        self,
        rows: DataFrame,
        last_by: Sequence[str] = (),
        distinct_keys: bool = False,
        confirm_truncate: bool = False,
    ) -> int:
        """Like ``upsert``, but replace the whole table. Raises before writing unless ``confirm_truncate`` is set."""
        if not confirm_truncate:
            raise TruncationNotConfirmedError(
                f"overwriting {self.location} discards its rows; confirm the truncation"
            )
        return self._write(rows, last_by, distinct_keys, truncate=True)

    @abstractmethod
    def _store(self, deduped_df: DataFrame, truncate: bool) -> int:
        """Write the rows flagged ``has_key``, and return the sum of ``_writes`` over the rejected rows."""

    def _write(
        self,
        rows: DataFrame,
        last_by: Sequence[str],
        distinct_keys: bool,
        truncate: bool,
    ) -> int:
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            *(name for name in last_by if name not in self.schema.names),
        )
        if distinct_keys:
            deduped_df = typed_df.withColumn("_writes", F.lit(1).cast("bigint"))
        else:
            order_cols = list(dict.fromkeys([*self.spec.newest_by, *last_by]))
            deduped_df = get_latest_per_key(
                typed_df, self.spec.key, order_cols, count_as="_writes"
            )
        rejected_count = self._store(
            deduped_df.withColumn("has_key", self._has_key()), truncate
        )
        log.info("%s: rejected %d rows without a key", self.location, rejected_count)
        return rejected_count

    def _has_key(self) -> Column:
        not_null_checks = [
            F.col(name).isNotNull()
            for name in self.spec.key
            if name not in self.spec.nullable_key
        ]
        return reduce(operator.and_, not_null_checks, F.lit(True))


class ParquetKeyedTable(KeyedTable):
    """A merge-on-read Parquet table: a base directory plus one delta directory per write, each sorted by key.

    Write cost depends on the number of incoming rows, not on table size; reads merge the deltas with the base.
    After ``max_changes`` writes the deltas are merged into one directory. They are compacted into the base only once
    they reach half its size, so a stream of small batches does not repeatedly rewrite a large table. Bulk-loaded and
    merged directories are range-partitioned by key, so a lookup reads one file and skips the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, max_changes: int = 16
    ) -> None:
        self._files = HadoopFileSystem(spark)
        super().__init__(spark, self._files.absolute(path), spec)
        self.versions = VersionStore(spark, path)
        self._max_changes = max_changes

    def read(self) -> DataFrame:
        versions = self._filled_versions()
        if not versions:
            return create_literal_df(self.spark, [], self.schema)
        base, *deltas = versions
        if not deltas:
            return self._scan(base)
        # The base is only filtered by the changed keys, which Spark broadcasts as long as the set is small.
        join_args = (
            self._scan(base),
            self._scan(*deltas),
            self.spec.key,
            self.spec.nullable_key,
        )
        matched_base_dfs = [among(*join_args)] if self.spec.newest_by else []
        return anti_join(*join_args).unionByName(
            self._merge([*matched_base_dfs, *map(self._scan, deltas)])
        )

    def load(self, rows: DataFrame) -> None:
        """Bulk-load a new table from a batch DataFrame. Every row must have a valid, unique key."""
        if self._filled_versions():
            raise TruncationNotConfirmedError(
                f"{self.location} has rows already; upsert or overwrite instead"
            )
        self._rewrite(rows.to(self.schema), replacing_from=0)

    def compact(self) -> None:
        """Compact all deltas into a new base, so that subsequent reads are plain scans."""
        self._rewrite(self.read(), replacing_from=0)

    def _store(self, deduped_df: DataFrame, truncate: bool) -> int:
        # Write valid and rejected rows in a single pass so the micro-batch is computed only once.
        with self.versions.write(0 if truncate else None) as version_dir:
            sorted_df = deduped_df.sortWithinPartitions("has_key", *self.spec.key)
            sorted_df.write.partitionBy("has_key").mode("append").parquet(version_dir)
        self._merge_if_due()
        rejected_path = f"{version_dir}/has_key=false"
        if not self._files.exists(rejected_path):
            return 0
        return (
            self.spark.read.schema("_writes bigint")
            .parquet(rejected_path)
            .agg(F.sum("_writes"))
            .first()[0]
        )

    def _merge_if_due(self) -> None:
        versions = self._filled_versions()
        if len(versions) <= self._max_changes:
            return
        base, *deltas = versions
        if 2 * sum(
            self._files.size(version.path) for version in deltas
        ) >= self._files.size(base.path):
            self.compact()
        else:
            self._rewrite(
                self._merge([*map(self._scan, deltas)]), replacing_from=deltas[0].first
            )

    def _rewrite(self, rows: DataFrame, replacing_from: int) -> None:
        with self.versions.write(replacing_from) as version_dir:
            partitioned_df = rows.repartitionByRange(
                *self.spec.key
            ).sortWithinPartitions(*self.spec.key)
            partitioned_df.write.parquet(f"{version_dir}/{_KEYED_ROWS_PARTITION}")

    def _filled_versions(self) -> list[Version]:
        return [
            version
            for version in self.versions.current()
            if self._files.exists(f"{version.path}/{_KEYED_ROWS_PARTITION}")
        ]

    def _scan(self, *versions: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{version.path}/{_KEYED_ROWS_PARTITION}" for version in versions)
        )

    def _merge(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. ``layers`` must be ordered oldest first, each with unique keys."""
        if len(layers) == 1:
            return layers[0]
        indexed_dfs = [
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layers)
        ]
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        return get_latest_per_key(
            union_df, self.spec.key, (*self.spec.newest_by, "_layer")
        ).drop("_layer")


class CassandraTable(KeyedTable):
    """A keyed table in Cassandra. Requires the Spark Cassandra connector on the classpath.

    ``options`` are passed to the connector on every read and write.
    """

    data_source = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        spec: TableSpec,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, f"cassandra://{keyspace}/{table}", spec)
        self._options = {**(options or {}), "keyspace": keyspace, "table": table}

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.data_source, **self._options).select(
            *self.schema.names
        )

    def _store(self, deduped_df: DataFrame, truncate: bool) -> int:
        with cached(deduped_df):
            rejected_count = (
                deduped_df.filter(~F.col("has_key")).agg(F.sum("_writes")).first()[0]
            )
            valid_df = deduped_df.filter("has_key").select(*self.schema.names)
            if truncate:
                writer = valid_df.write.mode("overwrite").option(
                    "confirm.truncate", "true"
                )
            else:
                writer = self._without_outdated(valid_df).write.mode("append")
            writer.save(format=self.data_source, **self._options)
        return rejected_count or 0

    def _without_outdated(self, rows: DataFrame) -> DataFrame:
        """Drop rows older than the stored ones. Cassandra is last-write-wins, so they would overwrite newer data."""
        if not self.spec.newest_by:
            return rows
        key_cols = list(self.spec.key)
        row_version = F.struct(*self.spec.newest_by)
        # With its Catalyst extensions, the connector runs an inner join on the key by fetching only the matching keys.
        stored_df = (
            rows.select(*key_cols)
            .join(self.read(), key_cols)
            .select(*key_cols, row_version.alias("_stored"))
        )
        is_current = F.col("_stored").isNull() | (row_version >= F.col("_stored"))
        return (
            rows.join(stored_df, key_cols, "left")
            .filter(is_current)
            .select(*rows.columns)
        )
