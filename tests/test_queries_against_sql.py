"""Check that every query with a matching ``*_SQL`` constant returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from factward import queries
from tests.support import assert_same_rows, create_duckdb_connection

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
QUERY_SQL_PAIRS = {
    name: (query_fn, getattr(module, f"{name.upper()}_SQL"))
    for module in QUERY_MODULES
    for name, query_fn in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}
QUERY_SQL_PAIRS["build_case_table"] = (
    queries.cases.build_case_table,
    queries.cases.CASE_TABLE_SQL,
)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. They run concurrently because each is mostly idle on small tables."""

    def run_query(name):
        result_df = QUERY_SQL_PAIRS[name][0](spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(results, folder, name):
    actual, plan = results[name].result()
    with create_duckdb_connection(folder) as conn:
        assert_same_rows(actual, conn.sql(QUERY_SQL_PAIRS[name][1]).to_arrow_table())
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
