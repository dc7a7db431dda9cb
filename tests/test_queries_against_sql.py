"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from driftwell.queries import (
    drift_sql,
    preparation_sql,
    profiling_sql,
    records_sql,
    resampling_sql,
    streams_sql,
)
from driftwell.queries.catalog import standard_queries
from tests.helpers import assert_matches_sql, run_queries_concurrently

SQL_BY_QUERY = {
    query: getattr(module, name.upper())
    for name, query in standard_queries().items()
    for module in (
        preparation_sql,
        profiling_sql,
        resampling_sql,
        drift_sql,
        records_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def result_of(spark, every_folder):
    return run_queries_concurrently(spark, SQL_BY_QUERY, *every_folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(result_of, every_folder, query):
    data_dir, _ = every_folder
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)
