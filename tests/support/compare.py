"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from adloom.sources.tables import input_path


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in records(df)]


def read_input_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and float rounding error."""
    actual_counts = Counter(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    extra, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(df: DataFrame, sql_path: Path, data_dir: str) -> None:
    columns, rows = run_sql(sql_path.read_text(encoding="utf-8"), data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def files_below(folder: str | Path) -> dict[str, bytes]:
    """Read all files under ``folder`` recursively and return their contents keyed by relative path."""
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def _order(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
