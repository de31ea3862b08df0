"""Exact and approximate queries for audience reach, overlap and retention across titles."""

from pyspark.sql import DataFrame, SparkSession

from watchthrough.operators import audience, estimates
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.params import Params
from watchthrough.plans.inputs import AS_OF, read, read_recent_engagement, source
from watchthrough.sources.parquet import write_once
from watchthrough.sources.workspace import new_temp_path


def segment_reach_subtotals(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count distinct starters by title, platform and plan with all subtotals, since segment counts are not additive."""
    return audience.segment_reach_subtotals(
        read_recent_engagement(spark, data_dir, params), params
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count the starters shared by each pair of titles."""
    return audience.compute_audience_overlap(source(spark, data_dir), params)


def co_completed_seasons(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Find sets of titles that are frequently completed by the same users."""
    return audience.co_completed_seasons(source(spark, data_dir), params)


def next_season_return(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the return rate for a series' next season, grouped by progress in the previous season."""
    return audience.next_season_return(source(spark, data_dir), params)


def franchise_retention(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute user retention from a franchise's first season to each sequel and spin-off."""
    return audience.franchise_retention(
        *read(spark, data_dir, "episode_engagement", "seasons"), params
    )


def approx_segment_reach(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write audience sketches per title and segment, then use them to estimate reach by genre, platform and plan."""
    sketches_df = estimates.build_segment_sketches(
        read_recent_engagement(spark, data_dir, params), params
    )
    return estimates.approx_segment_reach(
        write_once(sketches_df, new_temp_path(spark, "segment-sketches"))
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Estimate distinct users per season and day over a trailing 28-day window."""
    return estimates.approx_rolling_reach(
        *read(spark, data_dir, "plays", "episodes"), params
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write audience sketches per title, then use them to estimate the overlap of every title pair."""
    sketches_df = estimates.build_title_sketches(source(spark, data_dir), params)
    return estimates.approx_audience_overlap(
        write_once(sketches_df, new_temp_path(spark, "title-sketches"))
    )


def panel_survivorship(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write the rows for a deterministic 10% user sample, then use them to estimate survivorship curves."""
    panel_df = write_once(
        estimates.sample_user_panel(source(spark, data_dir)),
        new_temp_path(spark, "panel"),
    )
    return estimates.panel_survivorship(filter_to_lookback(panel_df, params), params)
