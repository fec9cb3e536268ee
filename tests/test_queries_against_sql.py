"""Every query with an exact result matches its reference SQL on both the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratingloom.queries.registry import has_sql, named_queries, plain_sql
from tests.support import assert_same_table, open_tables, physical_plan

EXACT_QUERIES = {
    name: query for name, query in named_queries().items() if has_sql(name)
}


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def runs(request, spark):
    """Yield the data directory and a (plan, result) future per selected query. Tiny inputs run faster concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(query):
        result_df = query(spark, data_dir)
        return physical_plan(result_df), result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_query, query)
        for name, query in EXACT_QUERIES.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    plan, actual = futures[name].result()
    assert_same_table(
        actual, open_tables(data_dir).sql(plain_sql(name)).to_arrow_table()
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
