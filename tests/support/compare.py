"""Compare results as multisets of rows, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_sorted_rows(result: Rows) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first and then by floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if v is None else (1, 0) if isinstance(v, float) else (2, v)
            for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-15)
        return type(left) is type(right) and left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(values_match, actual_row, expected_row)
        ):
            raise AssertionError(
                f"found {actual_row!r:.500} where {expected_row!r:.500} was expected"
            )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()
