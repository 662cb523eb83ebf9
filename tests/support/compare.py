"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "BIGINT[]": "array<bigint>",
}


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str):
    """Assert that `actual` has the same schema and rows as DuckDB's result for `statement`."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(actual, expected.fetchall())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 10) for value in row if isinstance(value, float)
        ]

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=sort_key)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def data_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under `directory` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
