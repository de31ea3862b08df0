"""Test shuffle size and partition balance when the data is skewed toward one row, user or device."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    PARAMS,
    create_arrow_table,
    create_engagement_df,
    make_play_row,
    table,
    values,
    make_engagement_row,
)
from watchthrough.functions.running import STRETCH_ROWS
from watchthrough.operators.households import assign_households
from watchthrough.operators.profiles import (
    build_viewer_profiles,
    count_viewing_patterns,
)
from watchthrough.operators.subscriptions import attribute_plans
from watchthrough.plans.catalog import QUERIES
from watchthrough.session import scoped_settings
from watchthrough.sources.tables import SCHEMAS

COPIES = 60_000

# One query for each grouping that the operators apply to viewing data.
GROUPING_QUERIES = [
    "completion_rollup",
    "viewer_episode_arrays",
    "survivorship",
    "episodic_completion",
    "threshold_sensitivity",
    "user_season_progress",
    "split_viewer_impact",
    "repeated_row_impact",
    "episode_pair_conversion",
    "completion_growth",
    "window_increments",
    "cumulative_snapshot_audit",
    "segment_reach_subtotals",
    "next_season_return",
    "approx_rolling_reach",
    "play_plan_attribution",
    "time_to_complete",
    "signups_by_season",
    "within_episode_retention",
    "household_survivorship",
]


@pytest.fixture(scope="module")
def flooded_dir(rough_dir, tmp_path_factory) -> str:
    """Copy the ``rough_dir`` tables, adding many duplicates of one engagement row and one play."""
    data_dir = tmp_path_factory.mktemp("flooded")
    duplicates_by_table = {
        "episode_engagement": [make_engagement_row(1, 1)] * COPIES,
        "plays": [make_play_row(-1, 1, 1)] * COPIES,
    }
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            pq.read_table(f"{rough_dir}/{name}.parquet"), table_dir / "rough.parquet"
        )
        pq.write_table(
            create_arrow_table(name, duplicates_by_table.get(name, [])),
            table_dir / "flood.parquet",
        )
    return str(data_dir)


def explode_range(column: str, count: int = COPIES) -> dict:
    return {column: F.expr(f"explode(sequence(1L, {count}L))")}


def assert_balanced_partitions(spark, df, expected_count: int) -> None:
    """Assert that ``df`` has ``expected_count`` rows and each of the eight partitions holds under 20% of them."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = values(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count(),
            "count",
        )
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < 0.2 * expected_count
    )


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_duplicates_are_aggregated_before_any_shuffle(spark, flooded_dir, capsys, name):
    result_df = QUERIES[name](spark, flooded_dir)
    result_df.collect()
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < COPIES / 3


def test_profile_size_does_not_grow_with_duplicate_rows(spark):
    duplicates_df = create_engagement_df(
        spark, [make_engagement_row(None, 3)]
    ).withColumns(explode_range("copy", 300_000))
    [profile] = build_viewer_profiles(duplicates_df, PARAMS).collect()
    assert (profile.engaged_rows, profile.running_rows) == (
        300_000,
        [0] * 3 + [300_000] * 13,
    )


def test_hot_season_is_balanced_across_partitions_and_aggregates_to_one_pattern(spark):
    hot_season_df = create_engagement_df(
        spark, [make_engagement_row(0, 1), make_engagement_row(0, 2)]
    ).withColumns(explode_range("user_id"))
    assert_balanced_partitions(
        spark, build_viewer_profiles(hot_season_df, PARAMS), COPIES
    )
    assert values(
        count_viewing_patterns(hot_season_df, PARAMS), "engaged_rows", "viewers"
    ) == [(2, COPIES)]


@pytest.mark.parametrize("minutes_apart", [1, 0])
def test_single_user_timeline_is_split_across_partitions_even_with_identical_timestamps(
    spark, minutes_apart
):
    num_plays = 60 * STRETCH_ROWS
    base_play = make_play_row(0, 7, 1)
    signup = {
        "subscription_event_id": 1,
        "user_id": 7,
        "event_at": base_play["started_at"],
        "event_kind": "start",
    }
    numbered_df = table(spark, "plays", [base_play]).withColumns(
        explode_range("play_id", num_plays)
    )
    plays_df = numbered_df.withColumn(
        "started_at", F.expr(f"started_at + play_id * INTERVAL {minutes_apart} MINUTE")
    )
    attributed_df = attribute_plans(
        plays_df, table(spark, "subscription_events", [signup])
    )
    assert_balanced_partitions(
        spark, attributed_df.filter("subscription_event_id = 1"), num_plays
    )


def test_public_device_does_not_merge_users_into_a_household(spark):
    public_device_df = table(
        spark, "plays", [make_play_row(1, 0, 1, device_id=5)]
    ).withColumns(explode_range("user_id"))
    assert (
        assign_households(public_device_df).filter("household_id = user_id").count()
        == COPIES
    )
