"""Build cumulative snapshots from plays, compute per-window increments, and check that snapshots never decrease."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.measures import (
    WATCH_MINUTES_COL,
    PLATFORM_FLAG_COL,
    PLATFORM_FLAG_PERCENT,
    as_flag,
    watch_minutes_or_null,
)
from watchthrough.functions.relational import aggregate_by, join_null_safe
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.operators.plays import get_distinct_plays, seconds_to_finish
from watchthrough.operators.subscriptions import attribute_plans
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    ENGAGEMENT,
    GRAIN,
    PREMIERE,
    SEASON_KEY,
    VIEWER_COLUMNS,
    WINDOW_END,
)
from watchthrough.sources.workspace import materialize

WINDOW_DAYS = (7, 14, 21, 28, 42, 56, 70, 91)

_SNAPSHOT_KEY = ("episode_id", DAYS_SINCE_PREMIERE, *VIEWER_COLUMNS)


def engagement_snapshots(
    plays: DataFrame,
    episodes: DataFrame,
    seasons: DataFrame,
    subscription_events: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build engagement rows, including ``episode_id``, for every window that ended before ``run_date``.

    A play counts in each window that contains its start time and is attributed to the plan active at
    that time. All windows are aggregated in one pass, so plays are shuffled once rather than once per
    window. The totals are rebalanced by premiere date for writing before they are joined to metadata
    and exploded into one row per window.
    """
    age_days = F.datediff(F.col("started_at").cast("date"), PREMIERE)
    plays_in_range = (
        get_distinct_plays(
            plays, episodes, "started_at", "watch_seconds", "platform_group"
        )
        .join(seasons.select("season_id", PREMIERE), "season_id")
        .withColumn("age", age_days)
        .filter(F.col("age").between(0, max(WINDOW_DAYS) - 1))
        .select(
            "play_id",
            "user_id",
            "started_at",
            "episode_id",
            "platform_group",
            "watch_seconds",
            PREMIERE,
            "age",
        )
    )
    window_structs_sql = ", ".join(
        f"named_struct('{DAYS_SINCE_PREMIERE}', {days}L, 'seconds', sum(watch_seconds) FILTER (WHERE age < {days}))"
        for days in WINDOW_DAYS
    )
    totals = (
        attribute_plans(plays_in_range, subscription_events)
        .groupBy("episode_id", PREMIERE, *VIEWER_COLUMNS)
        .agg(F.expr(f"array({window_structs_sql})").alias("windows"))
        .hint("rebalance", PREMIERE)
    )
    enriched_totals = totals.join(episodes, "episode_id").join(
        seasons.drop(PREMIERE), "season_id"
    )
    snapshots = enriched_totals.select("*", F.inline("windows")).withColumns(
        {
            "cohort_week": F.expr(f"{DAYS_SINCE_PREMIERE} DIV 7"),
            WINDOW_END: F.date_add(
                PREMIERE, F.col(DAYS_SINCE_PREMIERE).cast("int") - 1
            ),
            WATCH_MINUTES_COL: F.col("seconds") / 60,
            PLATFORM_FLAG_COL: as_flag(
                F.col("seconds") >= seconds_to_finish(PLATFORM_FLAG_PERCENT)
            ),
        }
    )
    closed_snapshots = snapshots.filter(
        F.col("seconds").isNotNull() & (F.col(WINDOW_END) < F.lit(run_date))
    )
    return closed_snapshots.select(
        *_SNAPSHOT_KEY,
        *(name for name in ENGAGEMENT.names if name not in _SNAPSHOT_KEY),
    )


def window_increments(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute incremental watch minutes, active viewers and new starters per season and window.

    Only minutes above the previous maximum for the viewer and episode are counted, so a row that
    goes missing or decreases in one window isn't double-counted in the next.
    """
    # Lead with a hash of the key to avoid most string comparisons during the sorts.
    viewer_key = ["viewer_hash", *VIEWER_COLUMNS, *SEASON_KEY]
    minutes = F.greatest(F.max(watch_minutes_or_null()), F.lit(0.0)).alias("minutes")
    snapshot_minutes = (
        aggregate_by(
            engagement.filter(F.col(DAYS_SINCE_PREMIERE).isNotNull()), GRAIN, minutes
        )
        .withColumn("viewer_hash", F.xxhash64(*VIEWER_COLUMNS, *SEASON_KEY))
        .repartition("viewer_hash")
    )
    preceding_rows_window = (
        Window.partitionBy(*viewer_key, "episode_number")
        .orderBy(DAYS_SINCE_PREMIERE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_minutes = F.when(
        F.col("minutes") > F.col("record"), F.col("minutes") - F.col("record")
    ).otherwise(0.0)
    viewer_increments = (
        snapshot_minutes.withColumn(
            "record", F.zeroifnull(F.max("minutes").over(preceding_rows_window))
        )
        .groupBy(*viewer_key, DAYS_SINCE_PREMIERE)
        .agg(
            F.sum(added_minutes).alias("added"),
            (F.max("minutes") >= params.min_threshold_mins).alias("engaged"),
        )
    )
    started_days = F.min(F.when(F.col("engaged"), F.col(DAYS_SINCE_PREMIERE))).over(
        Window.partitionBy(*viewer_key)
    )
    return (
        viewer_increments.withColumn("started_days", started_days)
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
        .agg(
            F.sum("added").alias("added_minutes"),
            F.count_if(F.col("added") > 0).alias("active_viewers"),
            F.count_if(F.col(DAYS_SINCE_PREMIERE) == F.col("started_days")).alias(
                "new_starters"
            ),
        )
    )


def cumulative_snapshot_audit(engagement: DataFrame) -> DataFrame:
    """Find records that are absent from the season's next window ('missing') or have fewer minutes in it ('shrunk')."""
    snapshots = engagement.filter(F.col(DAYS_SINCE_PREMIERE).isNotNull())
    windows = snapshots.select(*SEASON_KEY, DAYS_SINCE_PREMIERE).distinct()
    window_pairs = windows.withColumn(
        "next_days",
        F.lead(DAYS_SINCE_PREMIERE).over(
            Window.partitionBy(*SEASON_KEY).orderBy(DAYS_SINCE_PREMIERE)
        ),
    )

    viewer_episode_key = [*VIEWER_COLUMNS, *SEASON_KEY, "episode_number"]
    history_window = Window.partitionBy(
        F.xxhash64(*viewer_episode_key), *viewer_episode_key
    ).orderBy(DAYS_SINCE_PREMIERE)
    snapshot_minutes = aggregate_by(
        snapshots, GRAIN, F.max(watch_minutes_or_null()).alias("minutes_before")
    ).withColumns(
        {
            "seen_days": F.lead(DAYS_SINCE_PREMIERE).over(history_window),
            "seen_minutes": F.lead("minutes_before").over(history_window),
        }
    )
    comparison = join_null_safe(
        snapshot_minutes,
        materialize(window_pairs.dropna(subset="next_days"), "windows"),
        [*SEASON_KEY, DAYS_SINCE_PREMIERE],
    )
    is_in_next_window = F.col("seen_days").eqNullSafe(F.col("next_days"))
    problem = F.when(~is_in_next_window, "missing").when(
        F.col("seen_minutes") < F.col("minutes_before"), "shrunk"
    )
    return comparison.select(
        *SEASON_KEY,
        *VIEWER_COLUMNS,
        "episode_number",
        DAYS_SINCE_PREMIERE,
        "next_days",
        problem.alias("problem"),
        "minutes_before",
        F.when(is_in_next_window, F.col("seen_minutes")).alias("minutes_after"),
    ).dropna(subset="problem")


def audit_snapshot_delivery(
    engagement: DataFrame, seasons: DataFrame, params: Params
) -> DataFrame:
    """Report the delivery ``status`` of every window due by the run date, as a pre-refresh check.

    Expected windows come from the catalogue, so seasons with no delivered data are also reported.
    A window is 'missing' if it has no rows in the lookback range, 'short' if it has fewer rows than an
    earlier window (invalid for a cumulative snapshot), and 'delivered' otherwise. Rows for seasons
    absent from the catalogue are reported per window as 'unknown_season' and have no due date.
    """
    catalogue_seasons = seasons.groupBy(*SEASON_KEY).agg(
        F.min(PREMIERE).alias(PREMIERE)
    )
    due_windows = (
        filter_to_lookback(catalogue_seasons, params)
        .withColumn(DAYS_SINCE_PREMIERE, F.explode(F.lit(list(WINDOW_DAYS))))
        .select(
            *SEASON_KEY,
            F.col(DAYS_SINCE_PREMIERE).cast("long"),
            F.date_add(PREMIERE, DAYS_SINCE_PREMIERE).alias("due_on"),
        )
        .filter(F.col("due_on") <= F.lit(params.run_date))
    )
    delivered_counts = (
        filter_to_lookback(engagement, params)
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
        .agg(F.count("*").alias("source_rows"))
    )
    delivered_counts = materialize(delivered_counts, "deliveries")

    rows_short = F.max("source_rows").over(
        Window.partitionBy(*SEASON_KEY).orderBy(DAYS_SINCE_PREMIERE)
    ) - F.col("source_rows")
    status = (
        F.when(F.col("source_rows") == 0, "missing")
        .when(F.col("rows_short") > 0, "short")
        .otherwise("delivered")
    )
    expected_windows = join_null_safe(
        due_windows, delivered_counts, [*SEASON_KEY, DAYS_SINCE_PREMIERE], "left"
    ).fillna(0, ["source_rows"])
    unmatched_windows = join_null_safe(
        delivered_counts, catalogue_seasons, SEASON_KEY, "left_anti"
    ).withColumn("status", F.lit("unknown_season"))
    return (
        expected_windows.withColumn("rows_short", rows_short)
        .withColumn("status", status)
        .unionByName(unmatched_windows, True)
    )
