"""Helpers for collecting results as Python tuples and comparing them with reference SQL."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from weirflow.schemas import SOURCE_TABLE_SCHEMAS
from weirflow.sources.tables import table_path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows, sorted with nulls first. Timestamps are returned as naive UTC datetimes."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def read_parquet_rows(spark, path: str, *columns: str) -> list[tuple]:
    """Read a Parquet directory as sorted tuples."""
    return rows(spark.read.parquet(path), *columns)


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a query in DuckDB and return the result in the same sort order as ``rows``."""
    return _to_sorted_tuples(_run_duckdb_query(data_dir, statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names and rows, including duplicates, match the SQL result. Floats are compared approximately."""
    expected = _run_duckdb_query(data_dir, statement)
    assert df.columns == expected.column_names
    assert rows(df) == [tuple(map(_approx, row)) for row in _to_sorted_tuples(expected)]


def query_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(plan, node_name: str, metric: str) -> int:
    """Sum a metric over all nodes named ``node_name`` in an executed physical plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_value = plan.longMetric(metric).value() if name == node_name else 0
    return node_value + sum(
        sum_plan_metric(child, node_name, metric) for child in children
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the number of shuffle records written."""
    df.collect()
    return sum_plan_metric(
        df._jdf.queryExecution().executedPlan(), "Exchange", "shuffleRecordsWritten"
    )


def is_scan_shuffled(df: DataFrame, scan_substring: str) -> bool:
    """Return whether a scan matching ``scan_substring`` reaches an exchange before a broadcast join filters it."""
    ancestors: list[tuple[int, str]] = []
    shuffle_flags = []
    for line in query_plan(df).partition("== Initial Plan ==")[0].splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            *(ancestor for ancestor in ancestors if ancestor[0] < depth),
            (depth, node),
        ]
        if scan_substring in node:
            operators = [
                text
                for _, text in ancestors
                if "Exchange" in text or "BroadcastHashJoin" in text
            ]
            shuffle_flags.append(bool(operators) and "Exchange" in operators[-1])
    assert shuffle_flags
    return any(shuffle_flags)


def state_rows(query) -> int:
    """Count the rows in a streaming query's state store after its last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def get_data_file_mtimes(path: str) -> dict[Path, int]:
    """Map each Parquet file under ``path`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def _run_duckdb_query(data_dir: str, statement: str):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_sorted_tuples(table) -> list[tuple]:
    columns = (
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_naive_utc(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float | list)
        else value
    )
