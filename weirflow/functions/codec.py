"""Serialization and deserialization of message values."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from weirflow.schemas import build_string_schema

# Marks the end of a JSON value. The name is random so that producers cannot include it earlier in the payload.
_SENTINEL_FIELD = f"_{secrets.token_hex(5)}"
_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_UP_TO_LAST_BRACE_PATTERN = rf"(?s)\A(.*)[}}]{_WHITESPACE_PATTERN}\z"
_EMPTY_OBJECT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}[{{]{_WHITESPACE_PATTERN}[}}]{_WHITESPACE_PATTERN}\z"
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_json_with_sentinel(value: Column, fields: Sequence[str]) -> Column:
    """Parse a binary JSON value into a struct with its top-level ``fields`` as strings.

    The parsed fields are valid only if ``has_valid_sentinel`` is true for the result.

    ``from_json`` stops reading after the first object, so it accepts concatenated messages or trailing garbage. To
    detect these, a sentinel field is inserted before the final closing brace. The parser reads the sentinel only if
    the first object spans the entire value.
    """
    text = value.cast("string")
    without_last_byte = F.substr(value, F.lit(1), F.length(value) - 1).cast("string")
    unclosed_json = F.when(text.endswith("}"), without_last_byte).otherwise(
        F.regexp_extract(text, _UP_TO_LAST_BRACE_PATTERN, 1)
    )
    schema = (
        build_string_schema(fields)
        .add(_SENTINEL_FIELD, BooleanType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return F.from_json(
        F.concat(unclosed_json, F.lit(f',"{_SENTINEL_FIELD}":true}}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def has_valid_sentinel(parsed: Column) -> Column:
    """Return whether the input to ``parse_json_with_sentinel`` was exactly one non-empty JSON object."""
    return parsed[_SENTINEL_FIELD].isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_empty_object(value: Column) -> Column:
    """Return whether the value is an empty JSON object. The result is never null."""
    return value.isNotNull() & value.cast("string").rlike(_EMPTY_OBJECT_PATTERN)


def may_contain_text(value: Column, text: str) -> Column:
    """Check, without parsing, whether a binary JSON value may have a field that decodes to ``text``.

    This prefilter allows false positives but no false negatives. An identifier-like string appears verbatim in quotes
    unless the value contains escapes. Any other text could be the normalized form of a number, boolean or nested
    value, so it always passes.
    """
    if not text.isidentifier() or text in ("true", "false"):
        return F.lit(True)
    raw_json = value.cast("string")
    return raw_json.contains(f'"{text}"') | raw_json.contains("\\")


def json_text(columns: Sequence[Column]) -> Column:
    """Serialize the columns as a compact JSON object, omitting nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def row_text(columns: Sequence[Column]) -> Column:
    """Format the columns as ``{a, null, c}``, without quoting and regardless of the session's cast settings."""
    values = [F.coalesce(column.cast("string"), F.lit("null")) for column in columns]
    return F.concat(F.lit("{"), F.concat_ws(", ", *values), F.lit("}"))
