"""Tests that every query expressible in SQL matches its DuckDB reference query."""

from __future__ import annotations

import pytest

from tapewire.queries.catalog import discover_queries
from tests.compare import assert_matches_sql, get_reference_sql


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, get_reference_sql(query))
