"""Helpers for comparing query results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str | Path) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame, with timestamps in UTC regardless of the session time zone."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not change the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    values = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in columns
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is None, value) for value in row],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that the schemas match (column names, types and order) and that the rows match in any order."""
    tables = [
        actual.toArrow(),
        expected if isinstance(expected, pa.Table) else expected.toArrow(),
    ]
    actual_types, expected_types = (
        [(f.name, _normalize_type(f.type)) for f in table.schema] for table in tables
    )
    assert (
        actual_types == expected_types
    ), f"columns {actual_types}, expected {expected_types}"
    actual_rows, expected_rows = map(_sorted_rows, tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"row {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
