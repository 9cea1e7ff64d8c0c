"""Test that every query with a SQL reference returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries.catalog import discover_queries, has_sql, render_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run all selected comparisons concurrently, since running these small jobs serially leaves most cores idle."""
    data_dirs = {"ordinary": small_dir, "awkward": awkward_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]), render_sql(name), data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
