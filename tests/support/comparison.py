"""Compare a DataFrame with the result of a DuckDB SQL query over the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each trip and zone table in a folder."""
    connection = duckdb.connect()
    for path in [
        *Path(folder).glob("trip*.parquet"),
        *Path(folder).glob("zone*.parquet"),
    ]:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(statement: str, folder: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    statement: str,
    folder: str,
    rows: Sequence[tuple] | None = None,
) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order.

    A mean rounded to two decimals may round up or down if it lies within 1e-9 of a
    midpoint, since the result depends on floating-point summation order.
    """
    with connect(folder) as connection:
        expected = connection.sql(statement)
        actual_types = [
            (name, _SQL_TYPES[spark_type]) for name, spark_type in result_df.dtypes
        ]
        assert actual_types == list(zip(expected.columns, map(str, expected.types)))
        perturbed_sql = {
            statement.replace(", 2) AS ", f" {sign} 1e-9, 2) AS ") for sign in "+-"
        }
        accepted_results = [
            connection.sql(variant).fetchall() for variant in perturbed_sql
        ]
    assert_same_rows(result_df.collect() if rows is None else rows, *accepted_results)


def assert_same_rows(actual: Iterable[tuple], *accepted: Iterable[tuple]) -> None:
    """Assert that, after sorting, each value matches the same cell in an accepted result."""
    actual, accepted = _sort_rows(actual), [_sort_rows(rows) for rows in accepted]
    assert len(actual) == len(
        accepted[0]
    ), f"{len(actual)} rows instead of {len(accepted[0])}"
    for row, *expected_rows in zip(actual, *accepted):
        if row not in expected_rows:
            for value, *expected_values in zip(row, *expected_rows, strict=True):
                is_accepted = any(
                    _is_close(value, expected) for expected in expected_values
                )
                assert is_accepted, f"{row} is not {expected_rows[0]}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    rows = [tuple(row) for row in rows]
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if value != value else (1, value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )
