"""Viewing order and pace metrics. These require play timestamps, which snapshots don't retain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import collapse_identical_viewers, sum_if
from watchthrough.functions.release import release_date
from watchthrough.functions.running import with_earlier
from watchthrough.functions.times import DAY, HOUR, seconds_between
from watchthrough.operators.plays import (
    compute_engagement_times,
    aggregate_episode_viewing,
    count_listed_episodes,
    filter_numbered_episodes,
    get_season_starters,
)
from watchthrough.params import Params


def in_order_completion(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Count starters and completers per season, and those who first played their engaged episodes in episode order."""
    numbered = filter_numbered_episodes(episodes)
    engaged = aggregate_episode_viewing(plays, numbered, params, "episode").filter(
        "engaged"
    )
    start_times = F.sort_array(
        F.collect_list(F.struct("episode", "first_start"))
    ).first_start
    user_progress = engaged.groupBy("user_id", "season_id").agg(
        F.count("*").alias("depth"), start_times.alias("times")
    )
    patterns = collapse_identical_viewers(
        user_progress.withColumn(
            "in_order", F.col("times") == F.sort_array("times")
        ).drop("times")
    )
    is_in_order = F.col("in_order")
    is_complete = F.col("depth") == F.col("listed")
    return (
        patterns.join(
            numbered.groupBy("season_id").agg(
                F.count_distinct("episode").alias("listed")
            ),
            "season_id",
        )
        .groupBy("season_id")
        .agg(
            F.sum("viewers").alias("starters"),
            sum_if(is_in_order, "viewers").alias("in_order_users"),
            sum_if(is_complete, "viewers").alias("completers"),
            sum_if(is_in_order & is_complete, "viewers").alias("in_order_completers"),
        )
    )


def time_to_complete(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Compute the exact median and 90th percentile of hours from a completer's first episode to their last.

    Durations are ranked in range buckets, so a popular season's completers are spread across tasks.
    """
    completers = get_season_starters(plays, episodes, params).filter("completed")
    duration_counts = completers.groupBy("season_id", "duration").agg(
        F.count("*").alias("users")
    )
    ranked = with_earlier(
        duration_counts,
        keys=["season_id"],
        order=["duration"],
        faster=(F.sum, F.col("users")),
    )
    totals = ranked.groupBy("season_id").agg(F.sum("users").alias("completers"))

    def percentile_hours(percentile: int) -> Column:
        reaches_percentile = (F.zeroifnull("faster") + F.col("users")) * 100 >= F.col(
            "completers"
        ) * percentile
        return (
            F.min(F.when(reaches_percentile, F.col("duration"))).cast("double") / HOUR
        )

    return (
        ranked.join(totals, "season_id")
        .groupBy("season_id", "completers")
        .agg(
            percentile_hours(50).alias("median_hours"),
            percentile_hours(90).alias("p90_hours"),
            sum_if(F.col("duration") <= DAY, "users").alias("within_day"),
        )
    )


def compute_completion_by_day(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Estimate the cumulative share of starters who complete a season, by whole days since their first play.

    A naive rate treats recent starters as drop-offs. This Kaplan-Meier estimate instead observes each
    starter only until the run date, and counts them as ``censored`` if they have not completed. There is
    one row per day with a completion or censoring event. A season is completed by the play that meets
    the engagement threshold for the user's last remaining episode.
    """
    run_start = F.lit(params.run_date).cast("timestamp_ntz")
    observed_plays = plays.filter(F.col("started_at") < run_start)
    engagement_times = compute_engagement_times(
        observed_plays, episodes.select("episode_id", "season_id"), params
    )
    user_progress = engagement_times.groupBy("user_id", "season_id").agg(
        F.count("engaged_at").alias("depth"),
        seconds_between(F.min("first_start"), F.max("engaged_at")).alias("duration"),
        seconds_between(F.min("first_start"), run_start).alias("observed"),
    )
    daily_counts = (
        user_progress.filter("depth > 0")
        .join(count_listed_episodes(episodes), "season_id")
        .withColumn("completed", F.col("depth") == F.col("listed"))
        .groupBy(
            "season_id",
            F.expr(f"if(completed, duration, observed) DIV {DAY}").alias(
                "days_after_start"
            ),
        )
        .agg(
            F.count_if("completed").alias("completers"),
            F.count_if(~F.col("completed")).alias("censored"),
        )
    )
    season_window = Window.partitionBy("season_id")
    at_risk = F.sum(F.col("completers") + F.col("censored")).over(
        season_window.orderBy(F.desc("days_after_start"))
    )
    survival_probability = F.product(1 - F.col("completers") / F.col("followed")).over(
        season_window.orderBy("days_after_start")
    )
    return daily_counts.withColumn("followed", at_risk).withColumn(
        "completed_share", 1 - survival_probability
    )


def compute_release_lag_audience(
    plays: DataFrame,
    episodes: DataFrame,
    seasons: DataFrame,
    params: Params,
    lags: Sequence[int] = (0, 3, 7, 28),
) -> DataFrame:
    """Count each episode's engaged users, in total and as of each number of days after release in ``lags``.

    A lag count is null until its last day has ended, and later plays do not change it. Episodes without
    a release date are excluded.
    """
    with_release_dates = episodes.join(seasons, "season_id").withColumn(
        "released_on", release_date(params)
    )
    releases = with_release_dates.select(
        "episode_id", "season_id", "released_on"
    ).dropna(subset="released_on")
    days_to_engage = F.datediff(F.col("engaged_at").cast("date"), "released_on")
    days_since_release = F.datediff(F.lit(params.run_date), "released_on")
    return (
        compute_engagement_times(plays, releases, params)
        .dropna(subset="engaged_at")
        .groupBy("episode_id", "season_id", "released_on")
        .agg(
            F.count("*").alias("users"),
            *(
                F.when(
                    days_since_release > days, F.count_if(days_to_engage <= days)
                ).alias(f"users_by_day_{days}")
                for days in lags
            ),
        )
    )
