"""Test that every query with a SQL definition returns the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from muster import definitions, queries
from tests.support import assert_same_table, run_sql

DEFINED_QUERIES = sorted(definitions.names() & set(queries.__all__))

# Test modules that verify the results of queries without a SQL definition.
DEDICATED_TEST_MODULES = [
    "test_calendars",
    "test_estimates",
    "test_iterative",
    "test_models",
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Cases run concurrently as small queries leave cores idle."""

    def run_query(name, data_dir):
        return getattr(queries, name)(spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
@pytest.mark.parametrize("data", ["messy_dir", "sample_dir"])
def test_query_matches_sql_definition(results, request, data, name):
    expected = run_sql(request.getfixturevalue(data), definitions.build_statement(name))
    assert expected.num_rows, "the data should exercise the query"
    assert_same_table(results[name, data].result(), expected)
