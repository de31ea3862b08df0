"""Intermediate stages of the rollup, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from watchthrough.jobs.source_tables import store_by_premiere
from watchthrough.operators import (
    availability,
    engagement,
    metrics,
    profiles,
    rollup,
    spine,
    titles,
)
from watchthrough.params import Params
from watchthrough.plans.inputs import (
    AS_OF,
    read_recent_engagement,
    load_params_with_rules,
    source,
)
from watchthrough.schema import (
    POSITION,
    PREMIERE,
    SEASON_KEY,
    VIEWER_COLUMNS,
    WINDOW_KEY,
)
from watchthrough.sources.workspace import materialize, new_temp_path

_GRID_KEY = (*profiles.VIEWER_KEY, POSITION, "episode_number")


def lookback_scan(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Write the source partitioned by premiere date and read the lookback range with partition pruning."""
    partitioned_df = store_by_premiere(
        source(spark, data_dir), new_temp_path(spark, "engagement")
    )
    return engagement.filter_to_lookback(partitioned_df, params)


def episode_title_audience(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Count users per episode title variant on the title platform."""
    return titles.count_title_variant_users(
        read_recent_engagement(spark, data_dir, params), params
    )


def canonical_episode_title(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return each episode's most watched title and its dense rank."""
    return titles.build_episode_catalogue(
        read_recent_engagement(spark, data_dir, params), params
    )


def episode_sequence_rank(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return only each episode's dense rank, which avoids counting users."""
    return titles.compute_episode_ranks(
        read_recent_engagement(spark, data_dir, params), params
    )


def normalized_episode_date(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the effective release date for each distinct set of episode dates in the source."""
    season_cols = [*SEASON_KEY, "release_model", "episodes_initial_drop", PREMIERE]
    episode_cols = ["episode_number", "episode_air_dt", "episode_available_dt"]
    episodes_df = (
        read_recent_engagement(spark, data_dir, params)
        .select(*season_cols, *episode_cols)
        .distinct()
    )
    return engagement.with_normalized_episode_date(
        episodes_df, load_params_with_rules(spark, data_dir, params)
    )


def engagement_flags(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Flag each engagement row as engaged (by minutes watched) and finished (by share of the runtime)."""
    flagged_df = engagement.with_finished_flag(
        engagement.with_engaged_flag(
            read_recent_engagement(spark, data_dir, params), params
        ),
        params,
    )
    return flagged_df.select(
        *SEASON_KEY,
        *WINDOW_KEY,
        *VIEWER_COLUMNS,
        "episode_number",
        "ep_threshold_met",
        "ep_pct_threshold_met"
    )


def viewer_episode_arrays(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Aggregate each viewer's episode activity into one readable list per season and window."""
    return profiles.viewer_episode_arrays(
        read_recent_engagement(spark, data_dir, params), params
    )


def episode_availability(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the episode bounds, episodes released to date and binge-capped total for each window."""
    return availability.compute_episode_availability(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def series_thresholds(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Build the spine of threshold positions for each series and window."""
    return spine.build_series_spine(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def movie_thresholds(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Build the spine with a single threshold position for each movie and window."""
    return spine.build_movie_spine(read_recent_engagement(spark, data_dir, params))


def threshold_spine(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Build the combined spine of threshold positions for series and movies."""
    return spine.build_threshold_spine(
        read_recent_engagement(spark, data_dir, params),
        load_params_with_rules(spark, data_dir, params),
    )


def threshold_episode_lookup(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Look up the episode at each threshold position."""
    engagement_df = read_recent_engagement(spark, data_dir, params)
    params = load_params_with_rules(spark, data_dir, params)
    return spine.join_episodes_to_spine(
        spine.build_threshold_spine(engagement_df, params),
        titles.build_episode_catalogue(engagement_df, params),
    )


def viewer_threshold_grid(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return the inputs to the completion flags for each viewer and threshold position."""
    return _build_grid(spark, data_dir, params).select(
        *_GRID_KEY, "engaged_rows", *availability.MEASURES
    )


def viewer_flags(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute the twelve completion flags for each viewer and threshold position."""
    return metrics.viewer_flags(_build_grid(spark, data_dir, params), _GRID_KEY)


def _build_grid(spark: SparkSession, data_dir: str, params: Params) -> DataFrame:
    engagement_df = read_recent_engagement(spark, data_dir, params)
    params = load_params_with_rules(spark, data_dir, params)
    positions_df = rollup.build_measured_positions(
        spine.build_threshold_spine(engagement_df, params),
        titles.build_episode_catalogue(engagement_df, params),
    )
    return rollup.build_viewer_threshold_grid(
        materialize(positions_df, "positions"),
        profiles.build_viewer_profiles(engagement_df, params),
    )
