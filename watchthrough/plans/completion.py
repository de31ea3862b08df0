"""Queries for completion curves and for comparing completion across thresholds, seasons and release models."""

from pyspark.sql import DataFrame, SparkSession

from watchthrough.operators import benchmarks, curves, progress, tuning
from watchthrough.params import Params
from watchthrough.plans.inputs import (
    AS_OF,
    read_recent_engagement,
    load_params_with_rules,
)


def any_episode_reach(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count viewers and starters per segment for series and movies."""
    return curves.any_episode_reach(
        read_recent_engagement(spark, data_dir, params), params
    )


def survivorship(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count the starters of each season who reached x episodes."""
    return curves.compute_survivorship(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def episodic_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count each episode's engaged viewers and finishers, relative to the season's starters."""
    return curves.episodic_completion(
        read_recent_engagement(spark, data_dir, params), params
    )


def sequential_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count the starters who engaged with all of the first x episodes."""
    return curves.compute_sequential_completion(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def intended_season_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count completers and near completers of the intended season among viewers who reached each position."""
    return curves.compute_intended_season_completion(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def available_season_completion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count viewers who are caught up or one episode behind among those who reached each position."""
    return curves.compute_available_season_completion(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def finale_conversion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count finishers of episode x who also finished the last two episodes of the intended and available seasons."""
    return curves.compute_finale_conversion(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Measure how starter, completer and finisher counts vary with the minute and percent thresholds."""
    return tuning.threshold_sensitivity(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def binge_cap_impact(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compare completion of split binge releases with and without the cap."""
    return tuning.binge_cap_impact(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def approx_watch_share_quantiles(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Estimate watch share quantiles per episode to help tune the finish threshold."""
    return tuning.approx_watch_share_quantiles(
        read_recent_engagement(spark, data_dir, params)
    )


def user_season_progress(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return one progress record per user and season, aggregated across plans and platforms."""
    return progress.user_season_progress(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def stalled_viewers(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find reminder candidates: users with unwatched released episodes and no progress in the season's latest window."""
    return progress.find_stalled_viewers(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def split_viewer_impact(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Measure the starter overcount and completer undercount caused by plan and platform changes."""
    return progress.split_viewer_impact(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def repeated_row_impact(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count false and missed completers caused by duplicate and unnumbered rows, to decide whether to deduplicate first."""
    return progress.repeated_row_impact(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def episode_dropoff(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find the episode after which each season has its highest drop-off rate among remaining viewers."""
    return progress.episode_dropoff(
        read_recent_engagement(spark, data_dir, params), params
    )


def episode_viewing_patterns(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return the ten most common sets of episodes watched in each season."""
    return progress.episode_viewing_patterns(
        read_recent_engagement(spark, data_dir, params), params
    )


def episode_pair_conversion(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count the finishers of each episode who also finished each later episode."""
    return progress.episode_pair_conversion(
        read_recent_engagement(spark, data_dir, params), params
    )


def completion_growth(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the window-over-window change in each season's starters and completion rate."""
    return benchmarks.completion_growth(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def release_model_comparison(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compare completion by release model and original vs. licensed titles at the same number of days since premiere."""
    return benchmarks.release_model_comparison(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def genre_benchmark(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Benchmark each season's completion rate against others in its genre at the same number of days since premiere."""
    return benchmarks.genre_benchmark(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )
