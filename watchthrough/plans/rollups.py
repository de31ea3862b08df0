"""Queries for the completion rollup, its reports, and the jobs that refresh the rollup table."""

import json
from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from watchthrough import cli
from watchthrough.jobs import refresh
from watchthrough.operators import changes, metrics, report, rollup
from watchthrough.params import Params
from watchthrough.plans.inputs import (
    AS_OF,
    read,
    read_recent_engagement,
    load_params_with_rules,
    source,
)
from watchthrough.sources.csv_files import read_csv, write_ordered_csv
from watchthrough.sources.tables import Tables
from watchthrough.sources.workspace import materialize, new_temp_path


def completion_rollup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute sixteen completion counts per season, window, platform, plan and episode position."""
    return rollup.completion_rollup(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def movie_rollup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count starters and finishers per movie, using the rollup schema."""
    return rollup.build_movie_rollup(source(spark, data_dir), params)


def completion_rates(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return the rollup with episodic, survivorship, intended and available completion rates."""
    return metrics.completion_rates(completion_rollup(spark, data_dir, params))


def ordered_report(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Export the completion funnel as sorted CSV files and read them back."""
    funnel_df = report.ordered_report(completion_rollup(spark, data_dir, params))
    report_path = new_temp_path(spark, "report")
    write_ordered_csv(funnel_df, report_path, report.REPORT_POSITION)
    return read_csv(spark, report_path, funnel_df.schema)


def completion_rollup_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup through the CLI with stricter thresholds, a 180-day lookback and partner channel titles."""
    target_path = new_temp_path(spark, "rollup")
    options = (
        "--run-date 2024-03-01 --lookback-days 180 --min-threshold-mins 5 --finish-pct-threshold 90"
        " --title-platform PARTNER_CHANNEL --no-binge-cap-titles --air-date-titles"
    )
    source_path = Tables(spark, data_dir).path("episode_engagement")
    cli.run_command(
        ["rollup", "--source", source_path, "--target", target_path, *options.split()],
        spark,
    )
    return refresh.get_rollup_table(spark, target_path).read()


def refresh_rollup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return the rollup table after two refreshes: 60 days before the run date, then on the run date with corrections."""
    target_path = new_temp_path(spark, "rollup")
    for engagement_df, run_params in _iter_refresh_inputs(spark, data_dir, params):
        refresh.refresh_rollup(engagement_df, target_path, run_params)
    return refresh.get_rollup_table(spark, target_path).read()


def publish_named_rollup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Run the same refreshes as ``refresh_rollup`` using catalog table names, with rates, and query the target via SQL."""
    database = f"completion_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {json.dumps(new_temp_path(spark, 'database'))}"
    )
    source_view = f"{database}_engagement"
    for engagement_df, run_params in _iter_refresh_inputs(spark, data_dir, params):
        engagement_df.createOrReplaceTempView(source_view)
        refresh.publish_rollup(
            spark, source_view, f"{database}.rollup", run_params, rates=True
        )
    spark.catalog.dropTempView(source_view)
    return spark.sql(f"SELECT * FROM {database}.rollup")


def refresh_schedule_catchup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Backfill the last three refreshes of a four-week schedule and return the rollup table."""
    run_dates = [params.run_date - timedelta(weeks=weeks) for weeks in (8, 4, 0)]
    target_path = new_temp_path(spark, "rollup")
    return refresh.catch_up(
        source(spark, data_dir),
        target_path,
        run_dates,
        load_params_with_rules(spark, data_dir, params),
    ).read()


def incremental_rollup_update(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write the rollup, then recompute only the titles affected by corrections."""
    engagement_df, changes_df = read(
        spark, data_dir, "episode_engagement", "engagement_changes"
    )
    params = load_params_with_rules(spark, data_dir, params)
    target_path = new_temp_path(spark, "rollup")
    refresh.refresh_rollup(engagement_df, target_path, params)
    return refresh.apply_changes(engagement_df, changes_df, target_path, params).read()


def rollup_restatement_diff(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Diff the rollup counts before and after corrections, computing only the affected titles."""
    engagement_df, changes_df = read(
        spark, data_dir, "episode_engagement", "engagement_changes"
    )
    params = load_params_with_rules(spark, data_dir, params)
    affected_titles_df = materialize(changes.get_affected_titles(changes_df), "titles")
    before_df = rollup.build_rollup_for_titles(
        engagement_df, affected_titles_df, params
    )
    after_df = rollup.completion_rollup(
        refresh.corrected_rows(engagement_df, changes_df, affected_titles_df, params),
        params,
    )
    return changes.diff_rollups(before_df, after_df)


def rollup_cell_audit(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Audit each season and window for rollup cells that would distort dashboard metrics, such as duplicates."""
    return report.audit_rollup_cells(completion_rollup(spark, data_dir, params))


def _iter_refresh_inputs(
    spark: SparkSession, data_dir: str, params: Params
) -> Iterator[tuple[DataFrame, Params]]:
    """Yield source rows and parameters for a run 60 days before the run date, then for the run date with corrections."""
    engagement_df, changes_df = read(
        spark, data_dir, "episode_engagement", "engagement_changes"
    )
    params = load_params_with_rules(spark, data_dir, params)
    earlier_params = replace(params, run_date=params.run_date - timedelta(days=60))
    yield refresh.filter_closed_windows(
        engagement_df, earlier_params.run_date
    ), earlier_params
    yield refresh.apply_changes_to_lookback(engagement_df, changes_df, params), params
