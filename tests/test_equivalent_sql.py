"""Tests that each query with a SQL equivalent returns the same result as that SQL."""

import pytest

from tests.comparison import assert_same_table, run_sql
from tillsift.catalog import equivalent_sql, named_queries

parametrize_queries = pytest.mark.parametrize(
    "query",
    [query for query in named_queries().values() if equivalent_sql(query)],
    ids=lambda query: query.__name__,
)


def check(spark, query, data_dir):
    assert_same_table(query(spark, data_dir), run_sql(equivalent_sql(query), data_dir))


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_data, query):
    check(spark, query, sample_data(0.01))


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_hot_key_splitting(spark, odd_data, query):
    check(spark, query, odd_data)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_data, query):
    check(spark, query, empty_data)
