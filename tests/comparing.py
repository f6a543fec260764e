"""Helpers for comparing Spark results with expected rows or with DuckDB queries over the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote

import duckdb
from pyspark.sql import DataFrame

from tarnworks.datasets import SCHEMAS
from tarnworks.tables.versioned import VersionedTable

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's column names, types and rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected = list(zip(result.columns, spark_types, strict=True))
        assert df.dtypes == expected, f"got columns {df.dtypes}, expected {expected}"
        assert_rows(df, result.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the datasets in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. If the DataFrame has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


def data_files(folder: Path) -> dict[Path, int]:
    """Map each Parquet file under a local folder to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def file_names(table: VersionedTable, version_no: int | None = None) -> set[str]:
    """Return a version's data file paths, relative to the table's ``data`` folder."""
    return {
        unquote(uri).rpartition("/data/")[2]
        for uri in table.read(version_no).inputFiles()
    }
