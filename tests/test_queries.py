"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

import re
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark.queries.index import discover_queries
from tests.helpers import assert_same_table, run_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, spark, table_folders):
    """Submit the selected queries up front to run concurrently, since planning time dominates small queries."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, table_folders[tables]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(results, table_folders, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_sql(table_folders[tables], SQL_BY_QUERY[name]),
    )


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert set(QUERIES) - set(SQL_BY_QUERY) == {
        "approx_org_content",
        "approx_size_quantiles",
        "failure_causes",
        "predict_import_failure",
    }
