"""End-to-end tests that chain CLI commands into typical workflows."""

from datetime import date
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    make_play_row,
    make_episode_rows,
    values,
    make_engagement_row,
    write_tables,
)
from watchthrough import cli
from watchthrough.operators.metrics import SURVIVORS
from watchthrough.plans.__main__ import format_query_list
from watchthrough.schema import POSITION
from watchthrough.sources.store import StoredTable

RUN_DATE_ARG = "--run-date 2024-04-15"
DOCS_DIR = Path(__file__).parent.parent / "docs"


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables to ``tmp_path`` and return a CLI runner that expands ``@name`` to a path under it."""
    first_week = {
        "days_since_premiere": 7,
        "cohort_week": 1,
        "cohort_window_end_dt": date(2024, 1, 7),
    }
    rows = [
        make_engagement_row(user, episode, **first_week)
        for user, episode in [(1, 1), (1, 1), (2, 1), (None, 1)]
    ]
    change = {"change_id": 1, "change_type": "upsert", "received_at": NOON}
    write_tables(
        tmp_path,
        episode_engagement=rows,
        engagement_changes=[make_engagement_row(2, 2, **first_week) | change],
        # The second line is deliberately truncated to simulate malformed JSON.
        engagement_exports=[
            {"line_id": 1, "raw_line": '{"user_id": 5}'},
            {"line_id": 2, "raw_line": '{"user'},
        ],
        plays=[make_play_row(1, 7, 1, seconds=200)],
        episodes=make_episode_rows(2),
        seasons=[rows[0] | {"season_id": 1}],
    )

    def run_cli(command: str) -> None:
        cli.run_command(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
        )

    return run_cli


@pytest.fixture
def stored(spark, tmp_path):
    def read_table(table_name: str, *columns: str) -> list:
        table = StoredTable(spark, tmp_path / table_name)
        return values(
            table.read() if table.exists() else spark.read.parquet(table.path), *columns
        )

    return read_table


def test_pipeline_builds_report_from_raw_snapshots_and_cleans_up_checkpoints(
    spark, run, stored, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    run(
        "merge-changes --source @episode_engagement.parquet --changes @engagement_changes.parquet --target @merged"
    )
    run("validate --source @merged --target @checked")
    run("dedupe --source @checked/clean --target @deduped")
    run("partition --source @deduped --target @source")
    run(f"refresh --source @source --target @rollup {RUN_DATE_ARG}")
    run("report --table @rollup --target @report")

    assert stored("checked/quarantine", "faults") == [["missing_key"]]
    assert stored("rollup", POSITION, SURVIVORS) == [(1, 2), (2, 1), (3, 0), (4, 0)]
    files = sorted((tmp_path / "report").glob("*.csv"))
    assert [
        count
        for file in files
        for count in pyarrow.csv.read_csv(file)[SURVIVORS].to_pylist()
    ] == [2, 1, 0, 0]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_apply_changes_updates_streamed_rollup(run, stored):
    source_args = f"--source @episode_engagement.parquet {RUN_DATE_ARG}"
    run(f"stream-rollup {source_args} --target @live")
    assert stored("live/rollup", POSITION, SURVIVORS)[:2] == [(1, 3), (2, 1)]
    run(
        f"apply-changes {source_args} --changes @engagement_changes.parquet --target @live/rollup"
    )
    assert stored("live/rollup", POSITION, SURVIVORS)[:2] == [(1, 3), (2, 2)]


def test_catch_up_export_and_reconcile_snapshots_built_from_plays(
    run, stored, tmp_path
):
    input_args = (
        "--plays @plays.parquet --episodes @episodes.parquet --seasons @seasons.parquet"
    )
    run(
        f"build-snapshots {input_args} --subscription-events @subscription_events.parquet --target @built {RUN_DATE_ARG}"
    )
    run("catch-up --source @built --target @rollup --due 2024-01-08")
    assert stored("rollup", POSITION, SURVIVORS, "refreshed_on")[0] == (
        1,
        1,
        date(2024, 1, 8),
    )
    run("export --table @rollup --target @plain")
    assert pq.read_table(tmp_path / "plain").num_rows == 4
    run(
        "reconcile --source @episode_engagement.parquet --logged @built --target @compared"
    )
    assert stored(
        "compared/summary", "days_since_premiere", "delivered_only", "logged_only"
    )[0] == (7, 2, 1)


def test_stream_plays_applies_threshold_options(run, stored):
    input_args = "--plays @plays.parquet --episodes @episodes.parquet"
    run(
        f"stream-plays milestones {input_args} --target @live --min-threshold-mins 4 --finish-pct-threshold 30"
    )
    assert stored("live/milestones", "milestone") == ["finished"]


def test_load_exports_is_idempotent_and_writes_plain_parquet(run, stored, tmp_path):
    for _ in range(2):
        run("load-exports --lines @engagement_exports.parquet --target @loaded")
    assert pq.read_table(tmp_path / "loaded" / "engagement")["user_id"].to_pylist() == [
        5
    ]
    assert stored("loaded/quarantine", "status") == ["malformed"]


def test_score_propensity_uses_model_saved_by_train_propensity(run, stored):
    run(
        f"train-propensity --source @episode_engagement.parquet --target @model {RUN_DATE_ARG}"
    )
    run(
        f"score-propensity --source @episode_engagement.parquet --model @model --target @scores {RUN_DATE_ARG}"
    )
    assert stored("scores", "user_id") == [1, 2]


def test_runs_named_query_with_and_without_parameters(run, tmp_path):
    run(
        f"query engagement_flags --data @ --target @flags {RUN_DATE_ARG} --min-threshold-mins 41"
    )
    run("query finish_flag_agreement --data @ --target @agreement")
    assert pq.read_table(tmp_path / "flags")["ep_threshold_met"].to_pylist() == [0] * 4
    assert pq.read_table(tmp_path / "agreement")["measured_only"].to_pylist() == [4]
    with pytest.raises(ValueError, match="similar names.*'survivorship'"):
        run("query survivorshp --data @ --target @nothing")


@pytest.mark.parametrize(
    "source, target, message",
    [
        ("plays.parquet", "deduped", "plays.parquet: season_display_title is missing"),
        ("nowhere", "deduped", "Path does not exist"),
        ("episode_engagement.parquet", "", "holds other files"),
    ],
)
def test_invalid_path_exits_with_clear_error_message(
    spark, tmp_path, source, target, message
):
    data_dir = write_tables(tmp_path)
    paths_before = set(tmp_path.iterdir())
    with pytest.raises(SystemExit, match=message):
        cli.main(
            [
                "dedupe",
                "--source",
                f"{data_dir}/{source}",
                "--target",
                f"{data_dir}/{target}",
            ],
            spark,
        )
    assert set(tmp_path.iterdir()) == paths_before


@pytest.mark.skipif(
    not DOCS_DIR.is_dir(), reason="the documentation is only in a full checkout"
)
def test_query_docs_match_catalog():
    assert (DOCS_DIR / "queries.md").read_text() == format_query_list() + "\n"
