"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for every Parquet table in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order that is robust to floating-point noise."""
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(row: tuple) -> list:
        values = (
            round(row[index], 6) if isinstance(row[index], float) else row[index]
            for index in sort_columns
        )
        return [(value is None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, ignoring row order. Floats use a 1e-9 tolerance."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
