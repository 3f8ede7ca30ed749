"""Compare each query that has a reference SQL statement against it on column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_query_sql_params

PACKAGES = (
    "plans",
    "ingest",
    "maintenance",
    "quality",
    "reports",
    "graphs",
    "streaming",
)
CASES = [
    case
    for package in PACKAGES
    for case in get_query_sql_params(
        *(
            import_module(f"tripstrata.{package}.{name}")
            for name in ("queries", "duckdb_sql")
        )
    )
]

# Physical operators that evaluate every pair of rows or call a Python UDF once per row.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Map each selected query to a future of its rows and plan. Small queries mostly wait, so run them concurrently."""

    def run_query(query):
        result_df = query(spark.newSession(), data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(run_query, query)
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(runs, data_dir, query, sql):
    rows, plan = runs[query].result()
    assert_matches_sql(rows, sql, data_dir)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
