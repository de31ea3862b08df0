"""Play-level analyses that use timestamps and playback offsets not available in snapshots."""

from pyspark.sql import DataFrame, SparkSession

from watchthrough.operators import households, journeys, pacing, playback, subscriptions
from watchthrough.params import Params
from watchthrough.plans.inputs import AS_OF, read, load_params_with_rules
from watchthrough.sources.parquet import write_once
from watchthrough.sources.workspace import new_temp_path


def play_plan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each play to the user's plan tier as of the play's start time."""
    return subscriptions.play_plan_attribution(
        *read(spark, data_dir, "plays", "subscription_events")
    )


def in_order_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Measure whether each season's starters and completers watched the episodes in order."""
    return pacing.in_order_completion(
        *read(spark, data_dir, "plays", "episodes"), params
    )


def time_to_complete(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute how many hours completers take to finish each season."""
    return pacing.time_to_complete(*read(spark, data_dir, "plays", "episodes"), params)


def completion_by_day(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the cumulative completion rate by days since starting, treating recent starters as right-censored."""
    return pacing.compute_completion_by_day(
        *read(spark, data_dir, "plays", "episodes"), params
    )


def release_lag_audience(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute each episode's audience on its release day and 3, 7 and 28 days later."""
    input_dfs = read(spark, data_dir, "plays", "episodes", "seasons")
    return pacing.compute_release_lag_audience(
        *input_dfs, load_params_with_rules(spark, data_dir, params)
    )


def signups_by_season(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Attribute new subscribers to the first season they watch, and count how many complete it."""
    return subscriptions.signups_by_season(
        *read(spark, data_dir, "plays", "episodes", "subscription_events"), params
    )


def cancellation_by_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compare how often each season's completers and non-completers cancel soon after their last play."""
    input_dfs = read(spark, data_dir, "plays", "episodes", "subscription_events")
    return subscriptions.cancellation_by_completion(*input_dfs, params)


def within_episode_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute audience retention for each episode."""
    return playback.within_episode_retention(
        *read(spark, data_dir, "plays", "episodes")
    )


def unique_coverage_finish(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compare finishers by total watch time with finishers by distinct seconds watched."""
    return playback.compare_finishers_by_coverage(
        *read(spark, data_dir, "plays", "episodes"), params
    )


def household_survivorship(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Persist household assignments based on shared devices, then compute household-level survivorship."""
    plays_df, episodes_df = read(spark, data_dir, "plays", "episodes")
    members_df = write_once(
        households.assign_households(plays_df), new_temp_path(spark, "households")
    )
    return households.household_survivorship(plays_df, episodes_df, members_df, params)


def season_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seasons by PageRank over viewer transitions between titles."""
    return journeys.season_flow_rank(*read(spark, data_dir, "plays", "episodes"))


def finale_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the finale from each episode, to show where viewers commit to a season."""
    return journeys.finale_reach_probability(
        *read(spark, data_dir, "plays", "episodes")
    )
