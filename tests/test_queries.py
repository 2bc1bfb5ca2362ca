"""Tests that compare built-in queries with their DuckDB reference SQL."""

import inspect

import pytest

from tallydiff.cli import available_queries
from tests.support import assert_same_rows, run_sql, to_tuples

QUERIES = available_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
QUERIES_REQUIRING_FILES = {"text_scan", "word_count_job"}
EMPTY_INPUT_ROW_COUNTS = {
    "snapshot_column_profile": 10,
    "approx_key_overlap": 1,
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, tables_dir, name):
    actual = QUERIES[name](spark, tables_dir).toArrow()
    expected = run_sql(tables_dir, EXPECTED_SQL[name])
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, to_tuples(expected))
