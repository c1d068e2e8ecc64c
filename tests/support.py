"""Test helpers for running SQL, inspecting query plans and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from kitline.definitions import expand_definitions, load_sql_definition

# Force large-data query plans on small inputs: no auto broadcast, no partition coalescing and a low hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.kitline.hotGroupRows": "4",
}


def run_sql(source_dir: Path, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against a source directory, expanding any of the library's ``{{definitions}}``."""
    connection = duckdb.connect()
    for path in source_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(expand_definitions(sql))


def fetch_sql_rows(source_dir: Path, sql: str) -> list[tuple]:
    """Run SQL against a source directory and return all rows."""
    return run_sql(source_dir, sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a filtered scan and return the number of rows read from its files."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_definition(df: DataFrame, job_name: str, source_dir: Path) -> None:
    """Assert that a job's columns and rows match those of its SQL definition."""
    expected = run_sql(source_dir, load_sql_definition(job_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        values = [
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)
