"""Apply late-arriving corrections to the engagement table and measure their effect on the rollup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.relational import join_null_safe
from watchthrough.operators.metrics import COUNT_SPECS
from watchthrough.operators.rollup import CELL_KEY, TITLE_KEY
from watchthrough.schema import ENGAGEMENT, GRAIN, PREMIERE, SEASON_KEY
from watchthrough.sources.workspace import materialize

UPSERT = "upsert"
DELETE = "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each grain key, by ``received_at`` and then ``change_id``."""
    values = F.struct(
        "change_type", *(name for name in ENGAGEMENT.names if name not in GRAIN)
    )
    latest = F.max_by(values, F.struct("received_at", "change_id"))
    return (
        _filter_supported_changes(changes)
        .groupBy(*GRAIN)
        .agg(latest.alias("latest"))
        .select(*GRAIN, "latest.*")
    )


def merge_changes(engagement: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per grain key: an upsert replaces all matching rows, and a delete removes them."""
    unchanged = join_null_safe(
        engagement,
        _filter_supported_changes(changes).select(*GRAIN).distinct(),
        GRAIN,
        "left_anti",
    )
    upserts = get_latest_changes(changes).filter(F.col("change_type") == UPSERT)
    return unchanged.unionByName(upserts.drop("change_type"))


def apply_changes_to_source(engagement: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``merge_changes`` to a full table. Unchanged seasons bypass the merge, so they are never shuffled."""
    changed_seasons = materialize(
        _filter_supported_changes(changes).select(*SEASON_KEY).distinct(),
        "changed-seasons",
    )
    merged = merge_changes(
        join_null_safe(engagement, changed_seasons, SEASON_KEY, "left_semi"), changes
    )
    return join_null_safe(
        engagement, changed_seasons, SEASON_KEY, "left_anti"
    ).unionByName(merged)


def get_affected_titles(changes: DataFrame) -> DataFrame:
    """Return the season and series titles whose rollup rows may be affected by the changes."""
    return _filter_supported_changes(changes).select(*TITLE_KEY).dropna().distinct()


def diff_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per published count that differs between two rollups, with null for a missing cell.

    If conflicting metadata produces multiple rollup rows for a cell, the maximum count is used.
    """
    combined = before.withColumn("restated", F.lit(False)).unionByName(
        after.withColumn("restated", F.lit(True))
    )
    metrics_sql = ", ".join(
        f"named_struct('metric', '{name}', 'count_before', max({name}) FILTER (WHERE NOT restated),"
        f" 'count_after', max({name}) FILTER (WHERE restated))"
        for name in COUNT_SPECS
    )
    return (
        combined.groupBy(*CELL_KEY)
        .agg(F.expr(f"array({metrics_sql})").alias("metrics"))
        .select(*CELL_KEY, F.inline("metrics"))
        .filter("count_before IS DISTINCT FROM count_after")
        .withColumn(
            "difference", F.zeroifnull("count_after") - F.zeroifnull("count_before")
        )
    )


def changes_beyond_lookback(
    changes: DataFrame, lookbacks: Sequence[int] = (35, 70, 105, 140)
) -> DataFrame:
    """Count the corrections a daily refresh would miss per lookback, and report the lookback needed to miss none.

    A change is first processed by the run on the day after it arrives.
    """
    first_run_date = F.date_add(F.col("received_at").cast("date"), 1)
    missed_count = F.count_if(F.col("age") > F.col("lookback_days"))
    return (
        changes.filter(F.col(PREMIERE).isNotNull())
        .select(
            "change_id", *SEASON_KEY, F.datediff(first_run_date, PREMIERE).alias("age")
        )
        .distinct()
        .withColumn(
            "lookback_days", F.explode(F.lit(list(lookbacks)).cast("array<long>"))
        )
        .groupBy(*SEASON_KEY, "lookback_days")
        .agg(
            F.count("*").alias("changes"),
            missed_count.alias("missed_changes"),
            (missed_count / F.count("*")).alias("missed_share"),
            F.max("age").cast("long").alias("lookback_needed"),
        )
    )


def _filter_supported_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_type").isin(UPSERT, DELETE))
