"""Check each query with an exactly defined result against its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql
from watchthrough.plans.catalog import QUERIES
from watchthrough.plans.sql import list_sql_queries, build_statement


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test. Planning dominates these small queries, so they run concurrently."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("tables", ["rough_dir", "small_dir"])
def test_query_matches_reference_sql(results, request, tables, name):
    expected = run_sql(request.getfixturevalue(tables), build_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(results[tables, name].result(), expected)
