"""Check each named query that has reference SQL against DuckDB's result for that SQL."""

import pytest

from tests.comparison import assert_matches_sql
from viewledger.queries.catalog import get_all_queries, get_reference_sql

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
