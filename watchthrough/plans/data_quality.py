"""Queries for loading, correcting, cleaning and auditing the engagement table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchthrough.jobs import source_tables
from watchthrough.operators import audits, changes, cleaning, snapshots, tuning
from watchthrough.params import Params
from watchthrough.plans.inputs import (
    AS_OF,
    read,
    read_recent_engagement,
    load_params_with_rules,
    source,
)
from watchthrough.schema import ENGAGEMENT
from watchthrough.sources.exports import LOADED
from watchthrough.sources.workspace import new_temp_path


def load_engagement_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON Lines exports and return each line's status, with parsed values for accepted lines."""
    tables = source_tables.load_exports(
        *read(spark, data_dir, "engagement_exports"), new_temp_path(spark, "exports")
    )
    loaded_df = tables.accepted.select(
        "line_id", F.lit(LOADED).alias("status"), *ENGAGEMENT.names
    )
    return loaded_df.unionByName(
        tables.quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def merge_engagement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving upserts and deletes to the engagement table, then write and return the result."""
    engagement_df, changes_df = read(
        spark, data_dir, "episode_engagement", "engagement_changes"
    )
    return source_tables.store_merged(
        engagement_df, changes_df, new_temp_path(spark, "merged")
    )


def changes_beyond_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that arrive too late for the refresh under different lookback lengths."""
    return changes.changes_beyond_lookback(*read(spark, data_dir, "engagement_changes"))


def build_engagement_snapshots(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Build the rollup's input snapshots from raw plays and the catalogue, then write and return them."""
    tables = read(
        spark, data_dir, "plays", "episodes", "seasons", "subscription_events"
    )
    return source_tables.build_snapshots(
        *tables, new_temp_path(spark, "snapshots"), params.run_date
    ).read()


def reconcile_viewing_feeds(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write the mismatches between delivered snapshots and the play log, and count them per season and window."""
    tables = read(
        spark, data_dir, "plays", "episodes", "seasons", "subscription_events"
    )
    play_snapshots_df = snapshots.engagement_snapshots(*tables, params.run_date)
    return source_tables.reconcile_feeds(
        source(spark, data_dir),
        play_snapshots_df,
        new_temp_path(spark, "disagreements"),
    )


def window_increments(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the incremental viewing and new starters in each cumulative window."""
    return snapshots.window_increments(
        read_recent_engagement(spark, data_dir, params), params
    )


def validate_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into accepted and quarantine tables, and report validation failures per season."""
    tables = source_tables.validate(
        source(spark, data_dir), new_temp_path(spark, "validated")
    )
    return cleaning.build_validation_report(tables.accepted, tables.quarantine)


def dedupe_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source by viewer, window and episode, write the result, and return a deduplication report."""
    deduped_df = source_tables.store_deduped(
        source(spark, data_dir), new_temp_path(spark, "deduped")
    )
    return cleaning.build_dedupe_report(deduped_df)


def cumulative_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or decreased viewing between consecutive cumulative windows."""
    return snapshots.cumulative_snapshot_audit(source(spark, data_dir))


def snapshot_delivery_audit(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Classify each window due to close by the run date as delivered, incomplete or missing."""
    return snapshots.audit_snapshot_delivery(
        *read(spark, data_dir, "episode_engagement", "seasons"), params
    )


def title_rule_audit(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count the rows each manually maintained title rule applies to, to find misspelled and stale rules."""
    return audits.audit_title_rules(
        *read(spark, data_dir, "episode_engagement", "title_rules"), params
    )


def season_metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasons and windows with conflicting values for metadata that the rollup assumes is constant."""
    return audits.season_metadata_conflicts(source(spark, data_dir))


def dropped_season_audit(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """List seasons excluded from the rollup because of their metadata, with the reason and the affected audience."""
    return audits.dropped_season_audit(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def episode_numbering_audit(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find gaps, inconsistent number formats and missing episodes that make ranks differ from episode numbers."""
    return audits.episode_numbering_audit(
        read_recent_engagement(spark, data_dir, params), params
    )


def finish_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of each platform's 75% finish flag as a fallback for missing runtimes."""
    return tuning.measure_finish_flag_agreement(source(spark, data_dir))


def leaked_episode_viewing(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find episodes watched before their release, with user counts."""
    return audits.leaked_episode_viewing(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def catalog_availability_gap(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find released catalogue episodes that have no viewing and are therefore missing from the rollup."""
    engagement_df = read_recent_engagement(spark, data_dir, params)
    params = load_params_with_rules(spark, data_dir, params)
    return audits.catalog_availability_gap(
        engagement_df, *read(spark, data_dir, "seasons", "episodes"), params
    )
