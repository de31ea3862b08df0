"""Tests for the streaming jobs with out-of-order data, restarts and failures."""

import random
from datetime import date
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    PARAMS,
    create_arrow_table,
    assert_same_rows,
    make_play_row,
    run_sql,
    make_episode_rows,
    table,
    values,
    make_engagement_row,
)
from watchthrough.operators.rollup import completion_rollup
from watchthrough.plans.sql import build_statement
from watchthrough.schema import PLAYS, SchemaError
from watchthrough.session import ROWS_PER_TASK, scoped_settings
from watchthrough.sources.store import StoredTable
from watchthrough.sources.tables import SCHEMAS, Tables, stream_table, with_title_rules
from watchthrough.streaming.audiences import (
    keep_hourly_audience,
    keep_next_episode,
    keep_survivorship,
)
from watchthrough.streaming.ingest import ingest_plays
from watchthrough.streaming.milestones import keep_episode_milestones
from watchthrough.streaming.rollup import keep_rollup
from watchthrough.streaming.sessions import keep_binge_sessions

PLAY_JOBS = {
    "stream_play_ingest": ingest_plays,
    "stream_survivorship": partial(keep_survivorship, params=PARAMS),
    "stream_hourly_audience": keep_hourly_audience,
    "stream_episode_milestones": partial(keep_episode_milestones, params=PARAMS),
    "stream_binge_sessions": keep_binge_sessions,
    "stream_next_episode": keep_next_episode,
}
PARTITIONED_JOBS = [
    name
    for name in PLAY_JOBS
    if name not in ("stream_survivorship", "stream_next_episode")
]


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.folder = base_dir / "feed"
        self.folder.mkdir()
        self.output = str(base_dir / "job")
        self.stream = stream_table(spark, str(self.folder), schema, files_per_batch=1)

    def deliver(self, rows) -> None:
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_with_injected_failure(
    source: FileStreamSource, rows, start_job, monkeypatch, fail_on_path: str = ""
):
    """Stream the rows in random order over three batches, failing the second right after a table write."""
    indices = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
    source.deliver(rows.take(indices[0::3]))
    start_job().wait()

    source.deliver(rows.take(indices[1::3]))
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path: str, *options) -> None:
        original_write(writer, path, *options)
        if path.startswith(source.output) and fail_on_path in path:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        start_job().wait()

    source.deliver(rows.take(indices[2::3]))
    job = start_job()
    job.wait()
    return job


def assert_matches_batch(job, tables: Tables, name: str) -> None:
    actual = job.tables[0].read()
    if name == "stream_play_ingest":
        actual = actual.unionByName(job.tables[1].read().drop("received_on"))
        assert_same_rows(actual.select(*PLAYS.names), tables.read("plays").distinct())
    expected = run_sql(tables.folder, build_statement(name))
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize("name", PLAY_JOBS)
def test_play_jobs_match_batch_after_failure(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    tables = Tables(spark, rough_dir)
    source = FileStreamSource(spark, tmp_path, PLAYS)
    start_job = partial(
        PLAY_JOBS[name], source.stream, tables.read("episodes"), source.output
    )
    job = run_with_injected_failure(
        source, pq.read_table(tables.path("plays")), start_job, monkeypatch
    )
    assert_matches_batch(job, tables, name)


@pytest.mark.parametrize("name", PARTITIONED_JOBS)
def test_partition_pruning_loses_no_data_with_slightly_out_of_order_plays(
    spark, rough_dir, tmp_path, name
):
    tables = Tables(spark, rough_dir)
    source = FileStreamSource(spark, tmp_path, PLAYS)
    plays = pq.read_table(tables.path("plays")).sort_by("received_at")
    rng = random.Random(6)
    indices = sorted(
        range(plays.num_rows), key=lambda index: index + rng.uniform(0, 200)
    )
    for start, end in pairwise([0, 600, -500, -200, None]):
        source.deliver(plays.take(indices[start:end]))
    job = PLAY_JOBS[name](source.stream, tables.read("episodes"), source.output)
    job.wait()
    assert_matches_batch(job, tables, name)


def test_recomputing_batch_after_cache_loss_gives_same_result(
    spark, rough_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, rough_dir)
    source = FileStreamSource(spark, tmp_path, PLAYS)
    plays = pq.read_table(tables.path("plays"))
    source.deliver(plays[:1_500])
    source.deliver(plays[1_500:])
    # Disable caching to simulate losing all executors between actions: each one reruns the batch's stateful operators.
    monkeypatch.setattr(type(source.stream), "persist", lambda df: df)
    job = keep_hourly_audience(source.stream, tables.read("episodes"), source.output)
    job.wait()
    assert_matches_batch(job, tables, "stream_hourly_audience")


def test_stream_table_rejects_schema_mismatch_and_stored_tables(
    spark, rough_dir, tmp_path
):
    tables = Tables(spark, rough_dir)
    with pytest.raises(SchemaError, match="play_id is missing"):
        stream_table(spark, tables.path("episodes"), PLAYS)
    with pytest.raises(ValueError, match="is a stored table"):
        stream_table(spark, StoredTable(spark, str(tmp_path)).create(PLAYS).path, PLAYS)


def test_streaming_rollup_matches_batch_after_failure(
    spark, rough_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, rough_dir)
    source = FileStreamSource(spark, tmp_path, SCHEMAS["episode_engagement"])
    start_job = partial(
        keep_rollup,
        source.stream,
        source.output,
        with_title_rules(PARAMS, tables.read("title_rules")),
    )
    job = run_with_injected_failure(
        source,
        pq.read_table(tables.path("episode_engagement")),
        start_job,
        monkeypatch,
        "/patterns",
    )
    assert_same_rows(
        job.wait(), run_sql(rough_dir, build_statement("completion_rollup"))
    )


def test_late_play_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, PLAYS)
    job = keep_binge_sessions(
        source.stream,
        table(spark, "episodes", make_episode_rows(3)),
        source.output,
        every="0 seconds",
    )

    def process_and_get_sessions(*plays) -> list:
        source.deliver(create_arrow_table("plays", list(plays)))
        job.query.processAllAvailable()
        return values(job.tables[0].read(), "play_count", "episode_count")

    try:
        assert process_and_get_sessions(
            make_play_row(1, 7, 1, minute=0), make_play_row(2, 7, 2, minute=40)
        ) == [(1, 1), (1, 1)]
        assert process_and_get_sessions(
            make_play_row(3, 7, 1, minute=20), make_play_row(1, 7, 1, minute=0)
        ) == [(3, 2)]
    finally:
        job.query.stop()


def test_earlier_play_updates_milestones_and_rewatches_are_dropped(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, PLAYS)
    episodes = table(spark, "episodes", make_episode_rows(1))
    start_job = partial(
        keep_episode_milestones, source.stream, episodes, source.output, PARAMS
    )

    source.deliver(
        create_arrow_table(
            "plays",
            [
                make_play_row(2, 7, 1, minute=90, seconds=450),
                make_play_row(3, 7, 1, minute=200),
            ],
        )
    )
    job = start_job()
    assert values(job.wait(), "milestone", "play_id", "total_seconds") == [
        ("engaged", 2, 450),
        ("finished", 2, 450),
    ]

    source.deliver(
        create_arrow_table("plays", [make_play_row(1, 7, 1, minute=0, seconds=120)])
    )
    job = start_job()
    assert values(job.wait(), "milestone", "play_id", "total_seconds") == [
        ("engaged", 1, 120),
        ("finished", 2, 570),
    ]
    assert values(job.tables[1].read(), "play_id") == [1, 2]


@pytest.mark.parametrize("name", PARTITIONED_JOBS)
def test_batch_prunes_partitions_older_than_its_plays(spark, tmp_path, name):
    source = FileStreamSource(spark, tmp_path, PLAYS)
    start_job = partial(
        PLAY_JOBS[name],
        source.stream,
        table(spark, "episodes", make_episode_rows(2)),
        source.output,
    )
    source.deliver(create_arrow_table("plays", [make_play_row(1, 7, 1, seconds=200)]))
    job = start_job()
    job.wait()
    [old_file] = Path(job.tables[0].path).rglob("*.parquet")
    original_bytes = old_file.read_bytes()

    # Intentionally corrupt the file so the batch fails if it is read.
    old_file.write_bytes(b"not parquet")
    source.deliver(
        create_arrow_table(
            "plays", [make_play_row(2, 7, 2, minute=20 * 1_440, seconds=200)]
        )
    )
    start_job().wait()
    old_file.write_bytes(original_bytes)
    assert job.tables[0].read().count() == 2


def test_milestones_include_watch_time_from_pruned_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, PLAYS)
    episodes = table(spark, "episodes", make_episode_rows(1))
    for play_id, day, seconds in [(1, 0, 100), (3, 40, 400), (2, 20, 30), (4, 60, 600)]:
        source.deliver(
            create_arrow_table(
                "plays",
                [make_play_row(play_id, 7, 1, minute=day * 1_440, seconds=seconds)],
            )
        )
        milestones = keep_episode_milestones(
            source.stream, episodes, source.output, PARAMS
        ).wait()
    assert values(milestones, "milestone", "play_id", "total_seconds") == [
        ("engaged", 2, 130),
        ("finished", 3, 530),
    ]


def test_typical_viewings_are_aggregated_without_sorted_copy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("watchthrough.streaming.milestones.with_earlier")
    source = FileStreamSource(spark, tmp_path, PLAYS)
    for play_id, day, seconds in [(2, 70, 400), (1, 1, 120)]:
        source.deliver(
            create_arrow_table(
                "plays",
                [make_play_row(play_id, 7, 1, minute=day * 1_440, seconds=seconds)],
            )
        )
    job = keep_episode_milestones(
        source.stream,
        table(spark, "episodes", make_episode_rows(1)),
        source.output,
        PARAMS,
    )
    assert values(job.wait(), "milestone", "play_id", "total_seconds") == [
        ("engaged", 1, 120),
        ("finished", 2, 520),
    ]


def test_milestones_for_oversized_viewings_match_batch(
    spark, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("watchthrough.streaming.milestones.STRETCH_ROWS", 1)
    tables = Tables(spark, rough_dir)
    source = FileStreamSource(spark, tmp_path, PLAYS)
    plays = pq.read_table(tables.path("plays"))
    for offset in (0, 1):
        source.deliver(plays.take(list(range(offset, plays.num_rows, 2))))
    job = keep_episode_milestones(
        source.stream,
        tables.read("episodes"),
        source.output,
        PARAMS,
        backlog=ROWS_PER_TASK,
    )
    job.wait()
    assert_matches_batch(job, tables, "stream_episode_milestones")
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions >= 3


def run_with_unreadable_files(start_job, output_dir: str, is_unrelated) -> int:
    """Run the job with unrelated output files temporarily corrupted, and return the number of rows written."""
    backups = {path: path.read_bytes() for path in Path(output_dir).rglob("*.parquet")}
    unrelated_files = [path for path in backups if is_unrelated(path)]
    assert unrelated_files
    for path in unrelated_files:
        # Intentionally corrupt the file so the batch fails if it is read.
        path.write_bytes(b"not parquet")
    start_job().query.awaitTermination()
    for path in unrelated_files:
        path.write_bytes(backups[path])
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(Path(output_dir).rglob("*.parquet")) - set(backups)
    )


@pytest.mark.parametrize("name", PARTITIONED_JOBS)
def test_very_late_play_does_not_read_later_partitions_or_rewrite_other_users(
    spark, tmp_path, name
):
    source = FileStreamSource(spark, tmp_path, PLAYS)
    start_job = partial(
        PLAY_JOBS[name],
        source.stream,
        table(spark, "episodes", make_episode_rows(2)),
        source.output,
    )
    days = (0, 40, 50, 60)
    history = [
        make_play_row(day * 100 + user, user or None, 1, day * 1_440, seconds=100)
        for day in days
        for user in range(50)
    ]
    source.deliver(create_arrow_table("plays", history))
    start_job().wait()

    source.deliver(
        create_arrow_table(
            "plays", [make_play_row(-1, 7, 2, minute=15), make_play_row(-2, None, 2)]
        )
    )
    assert (
        0
        < run_with_unreadable_files(
            start_job, source.output, lambda path: "=2024-01-0" not in str(path)
        )
        <= 3
    )


def test_late_snapshot_row_does_not_read_other_titles_or_viewers_in_other_windows(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, SCHEMAS["episode_engagement"])
    start_job = partial(keep_rollup, source.stream, source.output, PARAMS)
    first_week = {
        "days_since_premiere": 7,
        "cohort_week": 1,
        "cohort_window_end_dt": date(2024, 1, 7),
    }
    other_title_rows = [
        make_engagement_row(
            user, 1, season_display_title="Other", series_premiere_dt=date(2024, 1, 2)
        )
        for user in range(50)
    ]
    source.deliver(create_arrow_table("episode_engagement", other_title_rows))
    start_job().wait()
    other_title_files = set(Path(source.output).rglob("*.parquet"))
    same_title_rows = [
        make_engagement_row(user, 1, **window)
        for user in range(50)
        for window in ({}, first_week)
    ]
    source.deliver(create_arrow_table("episode_engagement", same_title_rows))
    job = start_job()
    job.wait()

    late_rows = [make_engagement_row(7, 2, **first_week)]
    source.deliver(create_arrow_table("episode_engagement", late_rows))
    assert (
        run_with_unreadable_files(
            start_job,
            source.output,
            lambda path: path in other_title_files or "=2024-01-21" in str(path),
        )
        < 20
    )
    assert_same_rows(
        job.wait(),
        completion_rollup(
            table(
                spark,
                "episode_engagement",
                other_title_rows + same_title_rows + late_rows,
            ),
            PARAMS,
        ),
    )
