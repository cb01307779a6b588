"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
import os
from collections.abc import Collection, Sequence

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "position_reports",
    "resent_reports",
    "archived_reports",
    "file_deliveries",
    "file_lines",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(
    sql: str, data_dir: str, tables: Collection[str] = TABLES
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPES.get(str(duckdb_type)))
            for name, duckdb_type, *_ in cursor.description
        ]
        return dtypes, cursor.fetchall()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, approx_columns: Collection[str] = ()
) -> None:
    """Assert that the schema and rows match the query's. `approx_columns` may be off by max(4, 25%)."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    approx_indices = [result_df.columns.index(name) for name in approx_columns]
    assert_same_rows(result_df.collect(), expected_rows, approx_indices)


def assert_same_rows(
    actual: Sequence, expected: Sequence, approx_indices: Collection[int] = ()
) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a 1e-9 tolerance."""

    def row_sort_key(row: Sequence) -> list:
        return [
            _sort_key(value)
            for index, value in enumerate(row)
            if index not in approx_indices
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        for index, (actual_value, expected_value) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            is_close = is_near_count if index in approx_indices else _values_match
            assert is_close(
                actual_value, expected_value
            ), f"column {index}: {tuple(actual_row)} instead of {tuple(expected_row)}"


def is_near_count(estimate: int | None, exact: int | None) -> bool:
    """Return whether an approximate count is within the error bound of max(4, 25%)."""
    if estimate is None or exact is None:
        return estimate is exact
    return abs(estimate - exact) <= max(4, 0.25 * exact)


def _values_match(value, truth) -> bool:
    if isinstance(value, float) and isinstance(truth, float):
        both_nan = math.isnan(value) and math.isnan(truth)
        return both_nan or math.isclose(value, truth, rel_tol=1e-9, abs_tol=1e-9)
    return value == truth


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (1, value)
