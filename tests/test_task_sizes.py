"""Tests for how shuffle size and rows per task scale with the number of users."""

import re
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    PARAMS,
    create_arrow_table,
    create_engagement_df,
    table,
    values,
    make_engagement_row,
    write_tables,
)
from watchthrough import session
from watchthrough.functions.codebook import Codebook
from watchthrough.jobs import refresh
from watchthrough.models.recommendations import DEFAULT_NEIGHBOURS, recommend
from watchthrough.operators.audience import segment_reach_subtotals
from watchthrough.operators.cleaning import dedupe_engagement
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.operators.progress import split_viewer_impact
from watchthrough.operators.reconciliation import compare_feeds
from watchthrough.operators.rollup import ROLLUP_SCHEMA
from watchthrough.operators.tuning import threshold_sensitivity
from watchthrough.plans.catalog import QUERIES

NUM_USERS = 2_000

AUTO_SIZED_QUERIES = [
    "cumulative_snapshot_audit",
    "split_viewer_impact",
    "ordered_report",
    "completion_rates",
    "completion_rollup",
    "viewer_flags",
    "incremental_rollup_update",
    "threshold_sensitivity",
]

LOOKBACK_QUERIES = [
    "split_viewer_impact",
    "completion_rates",
    "completion_rollup",
    "viewer_flags",
    "threshold_sensitivity",
]


def create_user_engagement_df(spark, **overrides):
    """Create a DataFrame with one engagement row per user."""
    return create_engagement_df(
        spark, [make_engagement_row(user, 1, **overrides) for user in range(NUM_USERS)]
    )


@pytest.fixture
def shuffled_bytes(capsys):
    """Return a function that executes a DataFrame and measures its largest shuffle in uncompressed bytes."""

    def measure(df) -> float:
        df.collect()
        df.explain("formatted")
        sizes = re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", capsys.readouterr().out
        )
        return max(float(size) * 1_024 ** "BKMG".index(unit) for size, unit in sizes)

    return measure


@pytest.fixture
def own_session(spark, monkeypatch):
    """Return an isolated session configured to split even tiny inputs into multiple partitions."""
    monkeypatch.setattr("watchthrough.sources.parquet._WRITE_SETTINGS", {})
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )
    isolated_session.conf.set("spark.sql.files.openCostInBytes", "1")
    return isolated_session


@pytest.fixture
def wanted_tasks(spark) -> int:
    return 4 * spark.sparkContext.defaultParallelism


@pytest.fixture
def long_history(tmp_path, monkeypatch) -> str:
    """Return a data directory with eight tasks' worth of recent engagement rows clustered after many older rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_USERS // 8)
    monkeypatch.setattr(session, "COUNTED_PIECE", "8k")
    old_rows = [
        make_engagement_row(user, 1, series_premiere_dt=date(2020, 1, 1))
        for user in range(NUM_USERS)
    ]
    rows = create_arrow_table(
        "episode_engagement",
        old_rows * 7 + [make_engagement_row(user, 1) for user in range(NUM_USERS)],
    )
    data_dir = write_tables(tmp_path)
    pq.write_table(
        rows, f"{data_dir}/episode_engagement.parquet", row_group_size=NUM_USERS // 16
    )
    return data_dir


def get_max_scan_task_rows(spark, data_dir: str) -> int:
    """Return the maximum number of lookback-window rows read by one scan task under the current session config."""
    df = filter_to_lookback(
        spark.read.parquet(f"{data_dir}/episode_engagement.parquet"), PARAMS
    )
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def get_max_stage_tasks(spark, build_df) -> int:
    """Build and execute a DataFrame, and return the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert build_df().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_codebook_round_trips_despite_initial_hash_collision(spark, monkeypatch):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, None), ("a", None)], "x string, y string"
    )
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, *columns: F.when(seed == 0, 7).otherwise(real_hash(*columns)),
    )
    codebook = Codebook(df, ["x", "y"], "code")
    assert values(codebook.decode(df.select(codebook.code))) == values(df)


def test_deduplication_does_not_shuffle_long_strings(spark, shuffled_bytes):
    df = create_user_engagement_df(
        spark, episode_display_title="long " * 200, season_display_title="long " * 200
    )
    assert shuffled_bytes(dedupe_engagement(df)) < 100 * NUM_USERS


def test_deduplication_preserves_exact_watch_minutes(spark):
    input_minutes = [float("nan"), None, -0.0, 0.0, float("-inf"), 1.5]
    df = create_engagement_df(
        spark,
        [
            make_engagement_row(user, 1, minutes)
            for user, minutes in enumerate(input_minutes)
        ]
        * 2,
    )
    assert repr(
        values(dedupe_engagement(df), "user_id", "episode_watch_minutes")
    ) == repr(list(enumerate(input_minutes)))


@pytest.mark.parametrize("name", AUTO_SIZED_QUERIES)
def test_task_count_scales_with_row_count(
    own_session, wanted_tasks, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_USERS // wanted_tasks)
    # Read the file as a single split so that only post-shuffle stages can have many tasks.
    own_session.conf.set("spark.sql.files.openCostInBytes", "4m")
    rows = [
        make_engagement_row(user, 1, days_since_premiere=21 if user else 28)
        for user in range(NUM_USERS)
    ]
    data_dir = write_tables(tmp_path, episode_engagement=rows)
    assert (
        get_max_stage_tasks(own_session, lambda: QUERIES[name](own_session, data_dir))
        > wanted_tasks / 2
    )


def test_scan_tuning_resets_for_small_input_and_respects_user_config(
    own_session, wanted_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_USERS // wanted_tasks)
    config_key = "spark.sql.files.minPartitionNum"
    path = str(tmp_path / "rows")
    own_session.range(NUM_USERS, numPartitions=1).write.parquet(path)
    df = own_session.read.parquet(path)
    assert session.tune_parallelism(df).rdd.getNumPartitions() >= wanted_tasks
    session.tune_parallelism(df.limit(1))
    assert own_session.conf.get(config_key, None) is None
    own_session.conf.set(config_key, "3")
    session.tune_parallelism(df)
    assert own_session.conf.get(config_key) == "3"


def test_subtotal_parallelism_accounts_for_all_eight_levels(
    spark, wanted_tasks, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 8 * NUM_USERS // wanted_tasks)
    assert (
        get_max_stage_tasks(
            spark,
            lambda: segment_reach_subtotals(create_user_engagement_df(spark), PARAMS),
        )
        >= wanted_tasks
    )


def test_feed_comparison_does_not_shuffle_long_strings(spark, shuffled_bytes):
    df = create_user_engagement_df(
        spark, season_display_title="long " * 200, plan_tier="long " * 200
    )
    assert shuffled_bytes(compare_feeds(df, df)) < 2 * 100 * NUM_USERS


def test_recommendation_parallelism_accounts_for_all_candidates(
    spark, wanted_tasks, monkeypatch
):
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", 2 * DEFAULT_NEIGHBOURS * NUM_USERS // wanted_tasks
    )
    histories = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "array('Hit', string(id % 50)) AS titles"
    )
    assert get_max_stage_tasks(spark, lambda: recommend(histories)) >= wanted_tasks


def test_split_viewer_merge_uses_one_sort_and_no_per_user_hash_aggregate(spark, capsys):
    split_viewer_impact(create_user_engagement_df(spark), PARAMS).explain()
    assert re.findall(
        r"(Sort|HashAggregate)(?: |\(keys=)\[user_id", capsys.readouterr().out
    ) == ["Sort"]


def test_split_viewer_merge_handles_sparse_episode_numbers_and_null_segments(spark):
    max_long = 2**63 - 1
    viewer_episodes = [
        (1, "basic", None, [1, 63, 64]),
        (1, None, "basic", [63, max_long]),
        (2, None, None, [1, 65, 129, max_long]),
        (3, "basic", "TV", [1, 2, 64]),
        (3, "premium", "TV", [1, 2, 64]),
        (4, "basic", "TV", [1, 2, 3, 64]),
        (4, None, "TV", [2]),
    ]
    rows = [
        make_engagement_row(user, episode, plan_tier=plan, platform_group=platform)
        for user, plan, platform, episodes in viewer_episodes
        for episode in episodes
    ]
    impact = split_viewer_impact(create_engagement_df(spark, rows * 2), PARAMS)
    count_columns = [
        "users",
        "viewers",
        "split_users",
        "user_completers",
        "hidden_completers",
    ]
    assert values(impact, *count_columns) == [(4, 7, 3, 3, 1)]


@pytest.mark.parametrize("name", LOOKBACK_QUERIES)
def test_clustered_recent_rows_are_split_across_scan_tasks(
    own_session, long_history, name
):
    QUERIES[name](own_session, long_history)
    assert (
        get_max_scan_task_rows(own_session, long_history) <= 2 * session.ROWS_PER_TASK
    )


@pytest.mark.parametrize("job", [refresh.rebuild_rollup, refresh.refresh_rollup])
def test_rollup_jobs_tune_scan_parallelism(own_session, long_history, job):
    job(
        own_session.read.parquet(f"{long_history}/episode_engagement.parquet"),
        f"{long_history}/rollup",
        PARAMS,
    )
    assert (
        get_max_scan_task_rows(own_session, long_history) <= 2 * session.ROWS_PER_TASK
    )


def test_viewer_flags_keep_parallelism_after_tuning_for_smaller_input(
    own_session, wanted_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_USERS // wanted_tasks)
    data_dir = write_tables(
        tmp_path,
        episode_engagement=[make_engagement_row(user, 1) for user in range(NUM_USERS)],
    )
    flags = QUERIES["viewer_flags"](own_session, data_dir)
    session.tune_parallelism(own_session.range(1))
    assert flags.rdd.getNumPartitions() >= wanted_tasks


def test_corrections_are_merged_in_tasks_of_bounded_size(
    own_session, long_history, monkeypatch
):
    target = f"{long_history}/rollup"
    captured_dfs = []
    original_corrected_rows = refresh.corrected_rows

    def capture_corrected_rows(*args):
        captured_dfs.append(original_corrected_rows(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(refresh, "corrected_rows", capture_corrected_rows)
    refresh.get_rollup_table(own_session, target).create(ROLLUP_SCHEMA)
    source = own_session.read.parquet(f"{long_history}/episode_engagement.parquet")
    change = make_engagement_row(
        1, 1, change_id=1, change_type="delete", received_at=NOON
    )
    rollup_table = refresh.apply_changes(
        source, table(own_session, "engagement_changes", [change]), target, PARAMS
    )
    assert set(values(rollup_table.read(), "cnt_users_any_ep_time_threshold")) == {
        NUM_USERS - 1
    }
    # Each merge task writes one file, so rows per file equals rows per task.
    assert (
        max(values(captured_dfs[0].groupBy(F.input_file_name()).count(), "count"))
        <= 2 * session.ROWS_PER_TASK
    )


def test_sensitivity_avoids_shuffling_a_counter_per_viewer_and_threshold_pair(
    spark, shuffled_bytes
):
    minutes = range(1, 9)
    percents = range(20, 100, 10)
    sensitivity = threshold_sensitivity(
        create_user_engagement_df(spark), PARAMS, minutes, percents
    )
    assert shuffled_bytes(sensitivity) < 8 * len(minutes) * len(percents) * NUM_USERS
