"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from importlib import import_module

import pytest

from sitetally.queries.catalog import get_all_queries
from tests.comparing import assert_matches_sql

# Overrides for SQL constants that are named after what they compute rather than after their query.
SQL_CONSTANT_NAMES = {
    "approx_frequent_query_words": "FREQUENT_QUERY_WORDS",
    "custom_spec_report": "EXAMPLE_REPORT_CELLS",
}


def get_queries_with_sql():
    for name, query in get_all_queries().items():
        sql = getattr(
            import_module(f"{query.__module__}_sql"),
            SQL_CONSTANT_NAMES.get(name, name.upper()),
            None,
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)
