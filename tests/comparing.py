"""Helpers for comparing results with each other or with DuckDB queries, ignoring row order."""

from collections.abc import Iterable, Sequence
from math import isclose

import duckdb
from pyspark.sql import DataFrame

from gainsmith.sources.schemas import TABLE_SCHEMAS
from gainsmith.sources.tables import table_path


def _sort_key(row: Sequence) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, value) for value in floats_last]


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a canonical order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match as multisets, with a relative tolerance of 1e-9 for floats only."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data directory and return its Spark-style dtypes and its rows."""
    duckdb_to_spark_types = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(query)
        types = (str(data_type).lower().replace(" ", "") for data_type in result.types)
        dtypes = [
            (name, duckdb_to_spark_types.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ]
        return dtypes, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a DataFrame matches a query's schema and rows, and return the row count."""
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)
