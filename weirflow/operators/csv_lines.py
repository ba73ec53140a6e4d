"""Parsing of CSV files stored as a table of lines, with the columns ``line_id``, ``line_no`` and ``line_text``."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from weirflow.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NAIVE_TIMESTAMP_PATTERN,
    WIDE_CSV_OPTIONS,
    is_blank,
    parse_field,
)
from weirflow.schemas import SchemaSpec, as_struct, build_string_schema

# One bit flag per candidate type, narrowest first. Every value is also a valid string.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPES_BY_BIT = {
    _INT: IntegerType(),
    _BIGINT: LongType(),
    _DOUBLE: DoubleType(),
    _TIMESTAMP: TimestampType(),
}


def filter_data_lines(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Drop blank lines and, if ``header`` is set, the first line of each file."""
    non_blank_df = lines_df.filter(~is_blank("line_text"))
    return non_blank_df.filter(F.col("line_no") != 1) if header else non_blank_df


def parse_lines(
    lines_df: DataFrame, schema: SchemaSpec, header: bool = True
) -> DataFrame:
    """Add the fields of each data line as typed columns, as ``CsvFolder`` would read them from files."""
    struct = as_struct(schema)
    fields = [
        parse_field(F.col("_fields")[field.name], field.dataType).alias(field.name)
        for field in struct
    ]
    return _split(filter_data_lines(lines_df, header), struct.names).select(
        *lines_df.columns, *fields
    )


def count_field_defects(lines_df: DataFrame, schema: SchemaSpec) -> DataFrame:
    """For each field, count the data lines, the empty values and the values that fail to parse as its type.

    Readers convert both empty and malformed values to null, so use this to tell them apart.
    """
    struct = as_struct(schema)

    def count_defects(field: StructField) -> Column:
        raw_value = F.col("_fields")[field.name]
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("line_count"),
            (F.count("*") - F.count(raw_value)).alias("empty_count"),
            (
                F.count(raw_value) - F.count(parse_field(raw_value, field.dataType))
            ).alias("misfit_count"),
        )

    summary_df = _split(filter_data_lines(lines_df), struct.names).agg(
        F.array(*map(count_defects, struct)).alias("fields")
    )
    return summary_df.select(F.inline("fields"))


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer the schema of one feed, taking column names from its earliest header and types from all its data lines.

    A column gets the first of int, bigint, double and timestamp that fits all its values, or string if none does
    or if it has no values. Each task reduces its lines to one bitmask per column, so the shuffle is minimal.
    """
    header = (
        lines_df.filter(F.col("line_no") == 1)
        .orderBy("line_id")
        .select("line_text")
        .first()
    )
    column_names = (
        next(csv.reader([header.line_text], escapechar="\\", doublequote=False))
        if header
        else []
    )
    if not column_names:
        return StructType()
    parsed_df = _split(
        filter_data_lines(lines_df), [f"_{i}" for i in range(len(column_names))]
    )
    values_df = parsed_df.select(
        F.posexplode(F.array("_fields.*")).alias("place", "text")
    )
    type_masks = dict(
        values_df.groupBy("place")
        .agg(F.bit_and(_compatible_type_mask(F.col("text"))))
        .collect()
    )
    return StructType(
        [
            StructField(name, _narrowest_type(type_masks.get(i)))
            for i, name in enumerate(column_names)
        ]
    )


def _split(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    # The explode blocks predicate pushdown, which would duplicate from_csv in every filter on a field.
    fields = F.from_csv(
        "line_text", build_string_schema(column_names).toDDL(), WIDE_CSV_OPTIONS
    )
    return lines_df.select("*", F.explode(F.array(fields)).alias("_fields"))


def _compatible_type_mask(raw_value: Column) -> Column:
    integer_mask = (
        F.when(raw_value.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(raw_value.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(raw_value.rlike(INTEGER_PATTERN), integer_mask)
        .when(raw_value.rlike(DECIMAL_PATTERN), _DOUBLE)
        .when(
            raw_value.rlike(NAIVE_TIMESTAMP_PATTERN)
            & raw_value.try_cast("timestamp_ntz").isNotNull(),
            _TIMESTAMP,
        )
        .when(raw_value.isNotNull(), 0)
    )


def _narrowest_type(type_mask: int | None) -> DataType:
    return next(
        (
            data_type
            for bit, data_type in _TYPES_BY_BIT.items()
            if bit & (type_mask or 0)
        ),
        StringType(),
    )
