"""Tests that each named query with reference SQL matches the result of that SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from tests.concurrency import submit_for_selected_tests
from tramlake import runtime
from tramlake.plans.catalog import discover_queries, get_query_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Submit the selected comparisons, forcing large-input plans for the edge-case dataset."""

    def compare(name):
        query = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)

    with pytest.MonkeyPatch.context() as patch:
        if data_dir == awkward_dir:
            patch.setattr(runtime, "SMALL_INPUT_BYTES", -1)
        yield from submit_for_selected_tests(request, compare)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
