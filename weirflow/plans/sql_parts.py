"""DuckDB SQL fragments shared by the plans' reference queries. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from weirflow.schemas import ORDER_FIELDS

ORDER_COLUMNS = ", ".join(ORDER_FIELDS)

ROUTE = """CASE WHEN order_status = 'delivered' THEN 'delivered'
                WHEN order_status IS NULL THEN 'unknown' ELSE 'not_delivered' END"""

LATEST_FIRST = "sent_at DESC, received_at DESC, msg_partition DESC, msg_offset DESC"


def utc(column: str) -> str:
    """Build an expression that converts a timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def messages(table: str = "order_messages") -> str:
    """Build a subquery that selects a topic's messages with timestamps in UTC."""
    return f"(SELECT * REPLACE ({utc('sent_at')} AS sent_at, {utc('received_at')} AS received_at) FROM {table})"


def decode_orders(table: str = "order_messages") -> str:
    """Build a subquery adding the parsed order fields and ``readable``, the message value if it is a JSON object."""
    fields = ", ".join(f"readable ->> '{name}' AS {name}" for name in ORDER_FIELDS)
    return f"""(
        SELECT *, {fields} FROM (
            SELECT *, CASE WHEN try(json_type(decode(msg_value))) = 'OBJECT' THEN decode(msg_value) END AS readable
            FROM {messages(table)}))"""


def windowed(rows: str, time: str, seconds: int, slide: int | None = None) -> str:
    """Build a subquery adding ``window_start`` and ``window_end``, with one row per window that contains ``time``."""
    slide_seconds = slide or seconds
    return f"""(
        SELECT *, time_bucket(to_seconds({slide_seconds}), {time}, TIMESTAMP 'epoch') - to_seconds(back) AS window_start,
               window_start + to_seconds({seconds}) AS window_end
        FROM (SELECT *, unnest(range(0, {seconds}, {slide_seconds})) AS back FROM {rows}))"""


def csv_fields(table: str, header: bool = True) -> str:
    """Build a subquery that splits each CSV data line in ``table`` into the list column ``field``."""
    return rf"""(
        SELECT *, [
            nullif(if(piece LIKE '"%"', regexp_replace(piece[2:-2], '\\(["\\])', '\1', 'g'), piece), '')
            FOR piece IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS field
        FROM {table} WHERE trim(line_text, ' ') <> '' {"AND line_no <> 1" if header else ""})"""


def try_cast(expr: str, data_type: str) -> str:
    """Build a cast of the string expression ``expr`` to ``data_type`` that yields null for invalid values."""
    patterns = {
        "int": r"[+-]?\d+",
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    }
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{patterns[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def declared_fields(schema: str) -> list[tuple[str, str, str]]:
    """Return (expression, name, type) per DDL schema field. The expression reads its raw value from ``csv_fields``."""
    return [
        (f"field[{position}]", *field.split())
        for position, field in enumerate(schema.split(","), start=1)
    ]


def scoring_fields(feed: str, schema: str) -> str:
    """Build the select list and FROM/WHERE clauses that parse one scoring feed's data lines with a DDL schema."""
    fields = ", ".join(
        f"{try_cast(expr, data_type)} AS {name}"
        for expr, name, data_type in declared_fields(schema)
    )
    return f"{fields} FROM {csv_fields('scoring_lines')} WHERE feed = '{feed}'"
