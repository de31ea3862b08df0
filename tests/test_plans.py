"""Test the query plan properties that determine scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    PARAMS,
    create_engagement_df,
    table,
    values,
    make_engagement_row,
)
from watchthrough.jobs.source_tables import store_by_premiere
from watchthrough.operators.changes import apply_changes_to_source
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.plans import completion, stages
from watchthrough.plans.catalog import QUERIES
from watchthrough.session import scoped_settings
from watchthrough.sources.workspace import materialize

CORE_QUERIES = ["completion_rollup"] + [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (stages.__name__, completion.__name__)
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_no_cross_join_row_udf_single_partition_or_forced_broadcast(
    spark, small_dir, plan_of, name
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.findall(
        "CartesianProduct|Broadcast|BatchEvalPython|SinglePartition", plan
    )


def test_rollup_uses_three_scans_with_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["completion_rollup"](spark, small_dir))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    read_schemas = re.findall("ReadSchema: .*", plan)
    assert [
        "GreaterThanOrEqual(series_premiere_dt,2024-01-01)" in filters
        for filters in pushed_filters
    ] == [True] * 3
    for column in ("episode_display_title", "episode_watch_minutes", "episode_air_dt"):
        assert sum(column in schema for schema in read_schemas) == 1


def test_lookback_scan_prunes_older_partitions(spark, tmp_path):
    premieres = [None, date(2023, 12, 31), PARAMS.cutoff]
    rows = [
        make_engagement_row(user, 1, series_premiere_dt=premiere)
        for user, premiere in enumerate(premieres)
    ]
    partitioned_df = store_by_premiere(create_engagement_df(spark, rows), str(tmp_path))
    pruned_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if str(PARAMS.cutoff) not in str(path)
    ]
    for path in pruned_files:
        # Deliberately corrupt the file so the scan fails unless its partition is pruned.
        path.write_bytes(b"not parquet")
    assert len(pruned_files) == 2
    assert values(filter_to_lookback(partitioned_df, PARAMS), "user_id") == [2]


def test_merge_shuffles_only_changed_seasons(spark, plan_of):
    change = make_engagement_row(
        1, 1, change_id=1, change_type="delete", received_at=NOON
    )
    hit_season_df = create_engagement_df(
        spark, [make_engagement_row(0, 1, season_display_title="Hit")]
    )
    hit_viewers_df = hit_season_df.withColumn(
        "user_id", F.expr("explode(sequence(1L, 50000L))")
    )
    source_df = materialize(
        hit_viewers_df.unionByName(
            create_engagement_df(
                spark, [make_engagement_row(1, 1), make_engagement_row(2, 1)]
            )
        ),
        "source",
    )
    # The change keys exceed the broadcast threshold, but the list of changed seasons does not.
    deletes_df = table(spark, "engagement_changes", [change])
    changes_df = materialize(
        deletes_df.withColumn("user_id", F.expr("explode(sequence(2L, 20001L))")),
        "changes",
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged_df = apply_changes_to_source(source_df, changes_df)
        assert merged_df.toArrow().num_rows == 50_001
    plan = plan_of(merged_df)
    assert "SortMergeJoin" in plan
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)))
        <= 20_000
    )
