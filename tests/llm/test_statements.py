"""Test the exact corpus queries against their reference SQL."""

import pytest

from graphtables.llm import queries
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    tables = ["documents", "benchmark"]
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir, tables)
