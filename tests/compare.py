"""Helpers for comparing Spark results against DuckDB and plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firstuse.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    fields = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert fields[0] == fields[1], set(fields[0]) ^ set(fields[1])
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
