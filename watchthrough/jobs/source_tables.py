"""Jobs that load, correct, clean and derive engagement tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchthrough.operators.changes import apply_changes_to_source
from watchthrough.operators.cleaning import dedupe_engagement, split_valid_and_invalid
from watchthrough.operators.reconciliation import (
    AGREEING,
    compare_feeds,
    summarize_feed_comparison,
)
from watchthrough.operators.snapshots import engagement_snapshots
from watchthrough.schema import (
    CHANGES,
    ENGAGEMENT,
    EXPORT_LINES,
    PREMIERE,
    WINDOW_END,
    enforce_schema,
)
from watchthrough.sources.exports import LOADED, parse_export_lines
from watchthrough.sources.parquet import AppendOnlyTable, write_once
from watchthrough.sources.store import StoredTable
from watchthrough.sources.workspace import cached, materialize

_LOADED_LINES_SCHEMA = StructType([EXPORT_LINES["line_id"], *ENGAGEMENT])
_REJECTED_LINES_SCHEMA = StructType(list(EXPORT_LINES)).add("status", "string")


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows, as written to storage."""

    accepted: DataFrame
    quarantine: DataFrame


def store_by_premiere(engagement: DataFrame, target: str) -> DataFrame:
    """Write the source partitioned by premiere date, so that lookback scans can prune older partitions."""
    return write_once(
        enforce_schema(engagement, ENGAGEMENT, "engagement"),
        target,
        partition_by=PREMIERE,
    )


def store_merged(engagement: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Write the source with late-arriving upserts and deletes applied."""
    merged = apply_changes_to_source(
        enforce_schema(engagement, ENGAGEMENT, "engagement"),
        enforce_schema(changes, CHANGES, "changes"),
    )
    return write_once(merged, target)


def store_deduped(engagement: DataFrame, target: str) -> DataFrame:
    """Write the source deduplicated to one complete row per grain key, with duplicate counts."""
    return write_once(
        dedupe_engagement(enforce_schema(engagement, ENGAGEMENT, "engagement")), target
    )


def validate(engagement: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid rows to ``output_dir/clean`` and invalid rows, with their errors, to ``output_dir/quarantine``."""
    valid, invalid = split_valid_and_invalid(
        enforce_schema(engagement, ENGAGEMENT, "engagement")
    )
    return ValidationResult(
        write_once(valid, f"{output_dir}/clean"),
        write_once(invalid, f"{output_dir}/quarantine"),
    )


def load_exports(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Append parsed JSON lines to ``output_dir/engagement`` and rejected lines to ``output_dir/quarantine``.

    Rejected lines keep their raw text and status. The load is idempotent: lines already in either table
    are skipped before parsing, so a repeated or interrupted load creates no duplicates.
    """
    accepted = AppendOnlyTable(
        lines.sparkSession, f"{output_dir}/engagement", _LOADED_LINES_SCHEMA
    )
    quarantine = AppendOnlyTable(
        lines.sparkSession, f"{output_dir}/quarantine", _REJECTED_LINES_SCHEMA
    )
    processed_ids = (
        accepted.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    new_lines = enforce_schema(lines, EXPORT_LINES, "export lines").join(
        processed_ids, "line_id", "left_anti"
    )
    parsed = materialize(parse_export_lines(new_lines), "parsed")
    accepted.append(parsed.filter(F.col("status") == LOADED))
    quarantine.append(parsed.filter(F.col("status") != LOADED))
    return ValidationResult(accepted.read(), quarantine.read())


def build_snapshots(
    plays: DataFrame,
    episodes: DataFrame,
    seasons: DataFrame,
    subscription_events: DataFrame,
    target: str,
    run_date: date,
) -> StoredTable:
    """Write engagement snapshots built from plays, replacing every window that ended before ``run_date``."""
    table = StoredTable(plays.sparkSession, target, partition_by=PREMIERE)
    snapshots = engagement_snapshots(
        plays, episodes, seasons, subscription_events, run_date
    )
    if table.exists():
        snapshots = snapshots.unionByName(
            table.read().filter(F.col(WINDOW_END) >= F.lit(run_date))
        )
    table.replace(snapshots, rebalance=False)
    return table


def reconcile_feeds(delivered: DataFrame, logged: DataFrame, target: str) -> DataFrame:
    """Write all mismatches between two engagement tables, and return the totals per season and window."""
    with cached(compare_feeds(delivered, logged)) as comparison:
        write_once(comparison.filter(F.col("kind") != AGREEING), target)
        return materialize(summarize_feed_comparison(comparison), "feed-summary")
