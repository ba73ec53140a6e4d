"""Batch and streaming readers for CSV landing folders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weirflow.functions.fields import WIDE_CSV_OPTIONS, parse_field
from weirflow.operators.dedup import count_duplicates, expand_duplicates
from weirflow.schemas import SchemaSpec, as_struct, build_string_schema
from weirflow.sources.options import CSV_OPTIONS, check_options


@dataclass(frozen=True)
class CsvFolder:
    """CSV source for a folder or glob pattern, with fields mapped by position to an explicit schema.

    Only blank lines are dropped. Empty and missing fields are null, and extra fields are ignored. A field that
    cannot be parsed as its type becomes null without affecting the rest of the row.
    """

    path: str
    schema: SchemaSpec
    header: bool = True
    files_per_trigger: int | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_options(self.options, CSV_OPTIONS)

    def read(self, spark: SparkSession, origin: bool = False) -> DataFrame:
        """Read all existing files as a batch.

        ``origin`` adds the file metadata columns ``file_name``, ``landed_at`` (modification time) and ``block_start``
        (byte offset of the row's file split). A CSV column of the same name takes precedence.
        """
        return self._load(spark.read, origin)

    def read_stream(self, spark: SparkSession, origin: bool = False) -> DataFrame:
        """Stream existing and new files once each, oldest first. See ``read`` for ``origin``."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_trigger}
            if self.files_per_trigger
            else {}
        )
        return self._load(spark.readStream.options(**rate_limit_options), origin)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, origin: bool
    ) -> DataFrame:
        struct = as_struct(self.schema)
        reader = reader.options(header=self.header, **WIDE_CSV_OPTIONS).options(
            **self.options
        )
        raw_df = reader.schema(build_string_schema(struct.names)).csv(self.path)
        columns = {
            field.name: parse_field(raw_df[index], field.dataType)
            for index, field in enumerate(struct)
        }
        if origin:
            # Spark returns a URI-encoded file name. Escape literal plus signs, which url_decode would turn into spaces.
            columns.setdefault(
                "file_name",
                F.url_decode(
                    F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
                ),
            )
            columns.setdefault("landed_at", F.col("_metadata.file_modification_time"))
            columns.setdefault("block_start", F.col("_metadata.file_block_start"))
        return raw_df.select(*(column.alias(name) for name, column in columns.items()))


def add_line_id(lines_df: DataFrame, id_column: str) -> DataFrame:
    """Add a 64-bit ID to a batch DataFrame read with ``origin``, dropping all file metadata except ``file_name``.

    An existing ``id_column`` is preserved. Otherwise the ID is a hash of the file name, the row's values and its index
    among duplicate rows in that file, so each row gets a distinct ID that is stable across runs.
    """
    records_df = lines_df.drop("landed_at", "block_start")
    if id_column in records_df.columns:
        return records_df
    numbered_df = expand_duplicates(
        count_duplicates(records_df, "_copies"), "_copies", number_as=id_column
    )
    return numbered_df.withColumn(
        id_column, F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header using schema inference, which costs an extra pass over the data."""
    return spark.read.options(**WIDE_CSV_OPTIONS).csv(
        path, header=True, inferSchema=True
    )
