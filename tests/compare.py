"""Helpers for comparing Spark results against DuckDB queries on the same tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value):
        return value.timestamp() * 1e6 // 1 if isinstance(value, datetime) else value

    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([normalize_value(row[i]) for i in non_float_indices])
    )


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)
    return got == expected


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and floating-point rounding error."""
    got = df.toArrow()
    expected = run_sql(sql, data_dir)
    got_columns, expected_columns = (
        [(c.name, _normalize_type(c.type)) for c in table.schema]
        for table in (got, expected)
    )
    assert (
        got_columns == expected_columns
    ), f"columns {got_columns}, expected {expected_columns}"
    assert (
        got.num_rows == expected.num_rows
    ), f"{got.num_rows} rows, expected {expected.num_rows}"
    for got_row, expected_row in zip(_sorted_rows(got), _sorted_rows(expected)):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"row {got_row}, expected {expected_row}"
