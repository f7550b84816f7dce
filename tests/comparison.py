"""Compare a DataFrame with a DuckDB query result by column names, types and rows, ignoring row order."""

import math
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(
    data_dir: str, before: date | None = None, timestamp_col: str = "loaded_at"
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table in `data_dir`, excluding rows dated on or after `before`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        relation = connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        )
        apply_cutoff = before and timestamp_col in relation.columns
        (
            relation.filter(f"coalesce({timestamp_col} < '{before}', true)")
            if apply_cutoff
            else relation
        ).create_view(path.stem)
    return connection


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n  found {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running `sql` on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        schema = [
            (name, _to_spark_type(str(data_type)))
            for name, data_type in zip(expected.columns, expected.types)
        ]
        assert df.dtypes == schema, f"\n  found {df.dtypes}\n wanted {schema}"
        assert_same_rows(df.collect(), expected.fetchall())
