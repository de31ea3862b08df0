"""Join plays to subscription events for plan attribution and per-season sign-up and churn metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.running import with_earlier
from watchthrough.functions.skew import salted_join
from watchthrough.functions.times import DAY, period_index, seconds_interval
from watchthrough.operators.plays import (
    get_distinct_plays,
    get_season_starters,
    seconds_to_engage,
)
from watchthrough.params import Params
from watchthrough.sources.workspace import materialize

START = "start"
CANCEL = "cancel"
PLAN_EVENTS = (START, "switch", CANCEL)
# Maximum number of subscription events per user to collect into a single array.
MAX_SHORT_LOG_EVENTS = 256


def attribute_plans(
    plays_df: DataFrame,
    subscription_events_df: DataFrame,
    short_log_events: int = MAX_SHORT_LOG_EVENTS,
) -> DataFrame:
    """Add the ``subscription_event_id`` and ``plan_tier`` in effect when each play started.

    Timestamp ties go to the higher event id, and a cancellation yields a null plan. Plays are
    independent, so a single salted join looks up each play's event in its user's event array.
    Users with more than ``short_log_events`` events fall back to an ordered union of plays and events.
    """
    plan_tier = F.when(F.col("event_kind") != CANCEL, F.col("plan_tier")).alias(
        "plan_tier"
    )
    events_df = subscription_events_df.filter(
        F.col("event_kind").isin(*PLAN_EVENTS)
    ).select(
        "user_id",
        F.struct("event_at", "subscription_event_id", plan_tier).alias("event"),
    )
    long_log_counts_df = (
        events_df.groupBy("user_id").count().filter(F.col("count") > short_log_events)
    )
    if long_log_counts_df.isEmpty():
        attributed_df = _asof_join_via_logs(plays_df, events_df)
    else:
        long_log_users_df = materialize(long_log_counts_df, "overlong-logs")
        inputs = (plays_df, "play_id"), (events_df, "event")
        short_log_dfs, long_log_dfs = (
            [
                salted_join(df, long_log_users_df, "user_id", salt_col, how)
                for df, salt_col in inputs
            ]
            for how in ("left_anti", "left_semi")
        )
        attributed_df = _asof_join_via_logs(*short_log_dfs).unionByName(
            _asof_join_via_timelines(*long_log_dfs)
        )
    return attributed_df.select(
        *plays_df.columns, "latest.subscription_event_id", "latest.plan_tier"
    )


def play_plan_attribution(
    plays_df: DataFrame, subscription_events_df: DataFrame
) -> DataFrame:
    """Return every play, including invalid ones, with the user's plan at the time it started."""
    play_starts_df = plays_df.select("play_id", "user_id", "started_at").distinct()
    return attribute_plans(play_starts_df, subscription_events_df).drop("started_at")


def cancellation_by_completion(
    plays_df: DataFrame,
    episodes_df: DataFrame,
    subscription_events_df: DataFrame,
    params: Params,
    days: int = 30,
) -> DataFrame:
    """Compute how often completers and other starters cancel within ``days`` of their last play of a season.

    Only starters whose observation window ended before the run date are included.
    """
    horizon_seconds = days * DAY
    # Bucket cancellations into periods as long as the horizon. The window after a play spans the end of
    # one period and the start of the next, so it contains a cancellation if and only if it contains some
    # period's first or last cancellation. Keeping only those two bounds the array size per user.
    period_bounds_df = (
        subscription_events_df.filter(F.col("event_kind") == CANCEL)
        .groupBy("user_id", period_index("event_at", horizon_seconds))
        .agg(F.array(F.min("event_at"), F.max("event_at")).alias("times"))
    )
    cancellations_df = period_bounds_df.groupBy("user_id").agg(
        F.flatten(F.collect_list("times")).alias("cancels")
    )
    last_play = F.col("last_play")
    is_window_closed = last_play.cast("date") < F.lit(
        params.run_date - timedelta(days=days)
    )
    has_cancelled = F.exists(
        "cancels",
        lambda ts: (ts > last_play)
        & (ts <= last_play + seconds_interval(horizon_seconds)),
    )
    return (
        get_season_starters(plays_df, episodes_df, params)
        .filter(is_window_closed)
        .join(cancellations_df, "user_id", "left")
        .groupBy("season_id", "completed")
        .agg(
            F.count("*").alias("users"),
            F.count_if(has_cancelled).alias("cancelled_users"),
        )
        .withColumn("cancel_rate", F.col("cancelled_users") / F.col("users"))
    )


def signups_by_season(
    plays_df: DataFrame,
    episodes_df: DataFrame,
    subscription_events_df: DataFrame,
    params: Params,
    days: int = 7,
) -> DataFrame:
    """Count the sign-ups attributed to each season, their distinct users, and the completers among them.

    Uses first-touch attribution: a sign-up is credited to the season of the first engaged play that starts
    within ``days`` of it and before the user's next plan event. Start time ties go to the lowest season id.
    """
    engaged_plays_df = plays_df.filter(
        F.col("watch_seconds") >= seconds_to_engage(params)
    )
    distinct_plays_df = get_distinct_plays(
        engaged_plays_df, episodes_df.select("episode_id", "season_id"), "started_at"
    )
    first_plays_df = (
        attribute_plans(distinct_plays_df, subscription_events_df)
        .groupBy("subscription_event_id")
        .agg(F.min(F.struct("started_at", "season_id")).alias("play"))
    )
    attributed_signups_df = (
        subscription_events_df.filter(F.col("event_kind") == START)
        .join(first_plays_df, "subscription_event_id")
        .filter(
            F.col("play.started_at") <= F.col("event_at") + seconds_interval(days * DAY)
        )
        .groupBy("user_id", "play.season_id")
        .agg(F.count("*").alias("signups"))
    )
    return (
        attributed_signups_df.join(
            get_season_starters(plays_df, episodes_df, params), ["user_id", "season_id"]
        )
        .groupBy("season_id")
        .agg(
            F.sum("signups").alias("signups"),
            F.count("*").alias("users"),
            F.count_if("completed").alias("completers"),
        )
        .withColumn("completion_rate", F.col("completers") / F.col("users"))
    )


def _asof_join_via_logs(plays_df: DataFrame, events_df: DataFrame) -> DataFrame:
    logs_df = events_df.groupBy("user_id").agg(F.collect_list("event").alias("log"))
    latest_event = F.array_max(
        F.filter("log", lambda event: event["event_at"] <= F.col("started_at"))
    )
    # The logs grow with the number of users, so force a sort-merge join instead of a broadcast.
    return (
        salted_join(plays_df, logs_df, "user_id", "play_id", "left", hint="merge")
        .withColumn("latest", latest_event)
        .drop("log")
    )


def _asof_join_via_timelines(plays_df: DataFrame, events_df: DataFrame) -> DataFrame:
    is_play = F.col("event").isNull()
    timeline_df = with_earlier(
        plays_df.unionByName(
            events_df.withColumn("started_at", F.col("event.event_at")),
            allowMissingColumns=True,
        ),
        keys=["user_id"],
        order=[
            F.asc_nulls_first("started_at"),
            is_play,
            "play_id",
            "event.subscription_event_id",
        ],
        latest=(F.max, F.col("event")),
    )
    return timeline_df.filter(is_play).drop("event")
