"""Helpers for writing small tables and for comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratesmith.schema import TABLE_SCHEMAS


def write_rows(path, table, rows):
    """Write tuples as a Parquet file with the declared schema of ``table``."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def connect(data_dir):
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Sort by non-float columns first so rounding cannot misalign rows."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*actual)
    ]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [getattr(t, "value_type", t) for t in actual.schema.types] == [
        getattr(t, "value_type", t) for t in expected.schema.types
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
