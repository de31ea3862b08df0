"""Run every query on empty tables with auto-broadcast disabled and check its intermediate and final physical plans."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from watchthrough.plans.catalog import QUERIES


@pytest.fixture(scope="module")
def runs(spark, empty_dir, request):
    """Yield a mapping from each selected query to a future of its result rows and physical plans."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan(df: DataFrame) -> None:
        plans[df.sparkSession.conf.get("tested.query")].append(
            df._jdf.queryExecution().executedPlan().toString()
        )

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name: str) -> tuple[pa.Table, str]:
        session = spark.newSession()
        session.conf.set("tested.query", name)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        result_df = QUERIES[name](session, empty_dir)
        record_plan(result_df)
        return result_df.toArrow(), "\n".join(plans[name])

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        pool = ThreadPoolExecutor(max_workers=5)
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_and_row_udfs_and_only_broadcast_hot_keys(runs, name):
    _, plans = runs[name].result()
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert all("_hot" in join for join in re.findall("BroadcastHashJoin.*", plans))
