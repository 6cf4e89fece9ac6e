"""Test queries against their reference SQL and on empty input tables."""

import pytest

from skytally.queries.catalog import all_queries, load_reference_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
REFERENCE_SQL = load_reference_sql()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), REFERENCE_SQL[name], tables)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
