"""Helpers for comparing a job's result with its reference SQL."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, with a 1e-9 float tolerance. Row order is checked if ``ordered``."""
    actual_rows = to_tuples(actual)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows in place of {len(expected)}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual, to_tuples(expected), ordered)
