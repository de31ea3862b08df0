"""Test rollup table maintenance through the Python API and the CLI."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    PARAMS,
    assert_same_rows,
    create_engagement_df,
    table,
    values,
    make_engagement_row,
    write_tables,
)
from watchthrough import cli
from watchthrough.jobs.refresh import (
    apply_changes,
    catch_up,
    publish_rollup,
    refresh_rollup,
    get_rollup_table,
)
from watchthrough.operators.metrics import STARTERS
from watchthrough.operators.rollup import ROLLUP_SCHEMA
from watchthrough.params import Params

EARLIER_PARAMS = Params(run_date=date(2024, 3, 1))


def make_movie_rows(title: str, premiere: date, num_users: int = 1) -> list[dict]:
    metadata = {
        "season_display_title": title,
        "episodes_intended_total": "0",
        "series_premiere_dt": premiere,
        "cohort_window_end_dt": premiere + timedelta(days=20),
    }
    return [make_engagement_row(user, 1, **metadata) for user in range(num_users)]


def get_starter_counts(rollup_table) -> list:
    return values(rollup_table.read(), "season_label", STARTERS)


def list_partition_files(rollup_table, premiere: str) -> list[str]:
    return [
        path
        for path in rollup_table.read().inputFiles()
        if f"premiere_date={premiere}" in path
    ]


def inject_failure_for_title(df, title: str):
    failure_expr = F.when(
        F.col("season_display_title") == title,
        F.raise_error(F.lit("executor lost")).cast("long"),
    )
    return df.repartition(1).withColumn(
        "user_id", failure_expr.otherwise(F.col("user_id"))
    )


@pytest.fixture
def source(spark):
    movie_rows = (
        make_movie_rows("old", date(2023, 12, 31))
        + make_movie_rows("kept", date(2024, 1, 1))
        + make_movie_rows("gone", date(2024, 2, 1))
    )
    return create_engagement_df(spark, movie_rows)


def test_refresh_overwrites_exactly_the_lookback_range(spark, source, tmp_path):
    historical_files = list_partition_files(
        refresh_rollup(source, str(tmp_path), EARLIER_PARAMS), "2023-12-31"
    )
    rows = (
        make_movie_rows("old", date(2023, 12, 31), 5)
        + make_movie_rows("kept", date(2024, 1, 1), 2)
        + make_movie_rows("new", date(2024, 1, 2), 3)
    )
    current_df = create_engagement_df(spark, rows)

    with pytest.raises(Exception, match="executor lost"):
        refresh_rollup(
            inject_failure_for_title(current_df, "new"), str(tmp_path), PARAMS
        )
    assert get_starter_counts(get_rollup_table(spark, str(tmp_path))) == [
        ("gone", 1),
        ("kept", 1),
        ("old", 1),
    ]

    for _ in range(2):
        rollup_table = refresh_rollup(current_df, str(tmp_path), PARAMS)
        assert get_starter_counts(rollup_table) == [("kept", 2), ("new", 3), ("old", 1)]
    assert get_starter_counts(
        refresh_rollup(create_engagement_df(spark, []), str(tmp_path), PARAMS)
    ) == [("old", 1)]
    assert (
        historical_files
        and list_partition_files(rollup_table, "2023-12-31") == historical_files
    )


def test_published_view_returns_exactly_the_current_rows(spark, source, tmp_path):
    def publish(df, params, **options) -> None:
        df.createOrReplaceTempView("delivered")
        publish_rollup(spark, "delivered", "dashboards.rollup", params, **options)

    def query_view(columns: str = f"season_label, {STARTERS}"):
        return spark.newSession().sql(f"SELECT {columns} FROM dashboards.rollup")

    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path}'")
    publish(source.limit(0), EARLIER_PARAMS)
    assert (query_view("*").columns, values(query_view())) == (ROLLUP_SCHEMA.names, [])
    publish(source, EARLIER_PARAMS)
    current_df = create_engagement_df(
        spark,
        make_movie_rows("old", date(2023, 12, 31), 5)
        + make_movie_rows("kept", date(2024, 1, 1), 2),
    )
    with pytest.raises(Exception, match="executor lost"):
        publish(inject_failure_for_title(current_df, "kept"), PARAMS)
    assert values(query_view()) == [("gone", 1), ("kept", 1), ("old", 1)]

    publish(current_df, PARAMS)
    assert query_view("*").dtypes == [
        (field.name, field.dataType.simpleString()) for field in ROLLUP_SCHEMA
    ]
    command = "publish --source-table delivered --target-view dashboards.rollup --rates --run-date 2024-04-15"
    cli.run_command(command.split(), spark)
    assert values(query_view(f"season_label, {STARTERS}, survivorship_x_of_any")) == [
        ("kept", 2, 1.0),
        ("old", 1, 1.0),
    ]
    publish(source.limit(0), PARAMS)
    assert values(query_view()) == [("old", 1)]


def test_catch_up_resumes_from_failed_run(spark, source, tmp_path):
    first_run = date(2024, 2, 1)
    second_run = date(2024, 4, 15)
    with pytest.raises(Exception, match="executor lost"):
        catch_up(
            inject_failure_for_title(source, "gone"),
            str(tmp_path),
            [second_run, first_run],
            PARAMS,
        )
    assert get_rollup_table(spark, str(tmp_path)).progress() == ["2024-02-01"]

    # Only the first run covers the "old" movie, so repeating that run would trigger the injected failure.
    rollup_table = catch_up(
        inject_failure_for_title(source, "old"),
        str(tmp_path),
        [second_run, first_run],
        PARAMS,
    )
    assert values(rollup_table.read(), "season_label", "refreshed_on") == [
        ("gone", second_run),
        ("kept", second_run),
        ("old", first_run),
    ]
    with pytest.raises(ValueError, match="newer rows"):
        catch_up(source, str(tmp_path), [date(2024, 3, 1)], PARAMS)


def test_refresh_and_catch_up_can_alternate_on_same_table(spark, source, tmp_path):
    refresh_first_path = str(tmp_path / "plain")
    catch_up_first_path = str(tmp_path / "stamped")
    refresh_rollup(source, refresh_first_path, EARLIER_PARAMS)
    # Only the earlier run covers the "old" movie, so repeating that run would trigger the injected failure.
    rollup_table = catch_up(
        inject_failure_for_title(source, "old"),
        refresh_first_path,
        [EARLIER_PARAMS.run_date, PARAMS.run_date],
        PARAMS,
    )
    assert (len(rollup_table.columns()), rollup_table.progress()) == (
        39,
        ["2024-03-01", "2024-04-15"],
    )

    catch_up(source, catch_up_first_path, [EARLIER_PARAMS.run_date], PARAMS)
    rows = values(
        refresh_rollup(source, catch_up_first_path, PARAMS).read(),
        "season_label",
        "refreshed_on",
    )
    assert rows == [
        ("gone", PARAMS.run_date),
        ("kept", PARAMS.run_date),
        ("old", EARLIER_PARAMS.run_date),
    ]


def test_apply_changes_recomputes_only_affected_titles_within_lookback(
    spark, source, tmp_path
):
    unaffected_files = list_partition_files(
        refresh_rollup(source, str(tmp_path), EARLIER_PARAMS), "2024-01-01"
    )
    changes = [
        ("delete", make_movie_rows("gone", date(2024, 2, 1))),
        ("delete", make_movie_rows("old", date(2023, 12, 31))),
        ("upsert", make_movie_rows("new", date(2024, 3, 1))),
    ]
    rows = [
        row | {"change_id": change_id, "change_type": change_type, "received_at": NOON}
        for change_id, (change_type, [row]) in enumerate(changes)
    ]
    for _ in range(2):
        rollup_table = apply_changes(
            source, table(spark, "engagement_changes", rows), str(tmp_path), PARAMS
        )
        assert get_starter_counts(rollup_table) == [("kept", 1), ("new", 1), ("old", 1)]
    assert (
        unaffected_files
        and list_partition_files(rollup_table, "2024-01-01") == unaffected_files
    )


def test_apply_changes_requires_existing_rollup(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError):
        apply_changes(
            source, table(spark, "engagement_changes", []), str(tmp_path), PARAMS
        )


def test_cli_forwards_parameters(spark, tmp_path):
    split_release = {"release_model": "Binge", "episodes_initial_drop": "2"}
    rows = [
        make_engagement_row(1, 1, 3, season_display_title=title, **split_release)
        for title in ("by option", "by rule", "capped")
    ]
    rules = [{"season_display_title": "by rule", "rule_name": "no_binge_cap"}]
    data_dir = write_tables(tmp_path, episode_engagement=rows, title_rules=rules)
    path_args = [
        "--source",
        f"{data_dir}/episode_engagement.parquet",
        "--title-rules",
        f"{data_dir}/title_rules.parquet",
    ]
    options = [
        "--run-date",
        "2024-01-11",
        "--lookback-days",
        "10",
        "--no-binge-cap-titles",
        "by option",
    ]
    cli.run_command(
        [
            "refresh",
            *path_args,
            "--target",
            f"{data_dir}/cli",
            *options,
            "--min-threshold-mins",
            "4",
        ],
        spark,
    )

    params = Params(
        date(2024, 1, 11), 10, 4, no_binge_cap_titles=("by option", "by rule")
    )
    cli_rollup_df = get_rollup_table(spark, f"{data_dir}/cli").read()
    assert_same_rows(
        cli_rollup_df,
        refresh_rollup(
            create_engagement_df(spark, rows), f"{data_dir}/python", params
        ).read(),
    )
    assert cli_rollup_df.count() == 4 + 4 + 2


@pytest.mark.parametrize(
    "option",
    [
        "--run-date=2024-02-30",
        "--lookback-days=-1",
        "--min-threshold-mins=2.5",
        "--finish-pct-threshold=101",
    ],
)
def test_cli_rejects_invalid_parameters_before_writing(spark, tmp_path, option):
    with pytest.raises(SystemExit):
        cli.run_command(
            ["rollup", "--source", "unread", "--target", str(tmp_path), option], spark
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "mistyped",
    [{"run_date": "2024-04-15"}, {"lookback_days": True}, {"air_date_titles": "Show"}],
)
def test_rejects_parameters_of_wrong_type(mistyped):
    with pytest.raises(TypeError):
        Params(**mistyped)


def test_default_parameters():
    assert Params() == Params(
        datetime.now(timezone.utc).date(), 105, 2, 75, "PRIMARY_PLATFORM_GROUP", (), ()
    )
    assert PARAMS.cutoff == date(2024, 1, 1)
