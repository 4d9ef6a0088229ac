"""Check that each query with a DuckDB SQL file in the same directory matches that reference SQL."""

import inspect
from pathlib import Path

import pytest

import adloom
from adloom.catalog import discover_queries
from tests.support.compare import assert_matches_sql

QUERIES = discover_queries()
SQL_FILES = sorted(Path(adloom.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda sql_file: sql_file.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    query = QUERIES[statement.stem]
    assert Path(inspect.getfile(query)).parent == statement.parent
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
