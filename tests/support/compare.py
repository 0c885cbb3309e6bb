"""Compare Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.plain_sql import get_job_sql, with_views
from spokewise.sources.schemas import SCHEMAS

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each source table in `source_dir`."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `result` has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, job_name: str, source_dir: str | Path
) -> None:
    """Assert that `result` matches the schema and rows of the job's reference SQL."""
    with connect(source_dir) as conn:
        expected = conn.sql(get_job_sql(job_name))
        actual_types = [
            (column, _DUCKDB_TYPES[dtype]) for column, dtype in result.dtypes
        ]
        assert actual_types == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result, expected.fetchall())


def sql_rows(job_name: str, source_dir: str | Path) -> list[tuple]:
    """Run a job's reference SQL and return the sorted rows."""
    with connect(source_dir) as conn:
        return _sort_rows(conn.sql(get_job_sql(job_name)).fetchall())


def query_rows(query: str, source_dir: str | Path) -> list[tuple]:
    """Run a query against the source tables and shared views and return the sorted rows."""
    with connect(source_dir) as conn:
        return _sort_rows(conn.sql(with_views(query)).fetchall())
