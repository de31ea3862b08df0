"""Season lengths and episode availability per window.

Availability is inferred from engagement rows, so episodes with no views are not included.
All results in this module scale with catalogue size, not audience size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.relational import join_null_safe, repartition_across_cores
from watchthrough.functions.release import (
    adjusted_total,
    parse_episode_number,
    is_series,
    release_date,
)
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    PREMIERE,
    RELEASE_COLUMNS,
    SEASON_KEY,
    WINDOW_KEY,
    WINDOW_END,
)

ADJUSTED_TOTAL = "episodes_total_adjusted"
AVAILABLE = "episodes_total_available"
AVAILABLE_RAW = "episodes_available_raw"
FIRST_EPISODE = "batch_first_episode_number"
FINAL_EPISODE = "batch_final_episode_number"
PENULTIMATE_EPISODE = "batch_penultimate_episode_number"
MEASURES = (
    ADJUSTED_TOTAL,
    AVAILABLE,
    AVAILABLE_RAW,
    FIRST_EPISODE,
    FINAL_EPISODE,
    PENULTIMATE_EPISODE,
)
AVAILABILITY_KEY = (*SEASON_KEY, *WINDOW_KEY, *RELEASE_COLUMNS)
EPISODE_DATES = (
    PREMIERE,
    WINDOW_END,
    "episode_number",
    "episode_air_dt",
    "episode_available_dt",
)


def episode_bounds() -> list[Column]:
    """Return the min and max observed ``episode``, released or not, so a leak can change the final episode."""
    return [
        F.min("episode").alias(FIRST_EPISODE),
        F.max("episode").alias(FINAL_EPISODE),
    ]


def penultimate_available_episode() -> Column:
    """Return the second-highest released ``episode``, or null if fewer than two are released."""
    return F.get(F.sort_array(_collect_released_values("episode"), asc=False), 1).alias(
        PENULTIMATE_EPISODE
    )


def available_episode_count() -> Column:
    """Count distinct released ``episode_number`` strings; '1' and '01' count separately."""
    return (
        F.size(_collect_released_values("episode_number"))
        .cast("long")
        .alias(AVAILABLE_RAW)
    )


def capped_available_episodes() -> Column:
    """Return the released episode count capped at the adjusted total, or null if the total is unknown."""
    return F.when(
        F.col(ADJUSTED_TOTAL).isNotNull(), F.least(AVAILABLE_RAW, ADJUSTED_TOTAL)
    )


def compute_episode_availability(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the six availability measures per season, window and release metadata, across all platforms and plans."""
    return compute_availability_with_labels(engagement, params, ()).drop("labels")


def compute_availability_with_labels(
    engagement: DataFrame, params: Params, label_cols: tuple[str, ...]
) -> DataFrame:
    """Compute episode availability plus a ``labels`` column holding the distinct combinations of ``label_cols``."""
    # Deduplicate across users first, so string parsing and release date logic run once per episode and window.
    episodes = repartition_across_cores(
        engagement.select(*AVAILABILITY_KEY, *EPISODE_DATES, *label_cols).distinct(),
        *SEASON_KEY,
        DAYS_SINCE_PREMIERE,
    )
    parsed_episodes = episodes.withColumns(
        {
            "episode": parse_episode_number(),
            "released": F.col(WINDOW_END) >= release_date(params),
        }
    )
    season_windows = parsed_episodes.groupBy(*AVAILABILITY_KEY).agg(
        *episode_bounds(),
        penultimate_available_episode(),
        available_episode_count(),
        F.collect_set(F.struct(*label_cols)).alias("labels"),
    )
    availability = season_windows.withColumn(
        ADJUSTED_TOTAL, adjusted_total(params)
    ).withColumn(AVAILABLE, capped_available_episodes())
    return availability.select(*AVAILABILITY_KEY, *MEASURES, "labels")


def get_series_windows(engagement: DataFrame, params: Params) -> DataFrame:
    """Return one availability row per series season and window, resolving metadata conflicts to the widest range."""
    grouped = (
        compute_episode_availability(engagement, params)
        .filter(is_series())
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
    )
    max_aggs = [
        F.max(name).alias(name)
        for name in (ADJUSTED_TOTAL, AVAILABLE, FINAL_EPISODE, PENULTIMATE_EPISODE)
    ]
    return grouped.agg(F.min(FIRST_EPISODE).alias(FIRST_EPISODE), *max_aggs)


def get_season_lengths(engagement: DataFrame, params: Params) -> DataFrame:
    """Return the maximum adjusted total for each season with more than one episode."""
    releases = engagement.select(*SEASON_KEY, *RELEASE_COLUMNS).distinct()
    return (
        releases.groupBy(*SEASON_KEY)
        .agg(F.max(adjusted_total(params)).alias(ADJUSTED_TOTAL))
        .filter(F.col(ADJUSTED_TOTAL) > 1)
    )


def with_season_length(
    df: DataFrame, engagement: DataFrame, params: Params
) -> DataFrame:
    """Add the season's adjusted total to ``df``, dropping movies and seasons of unknown length."""
    return join_null_safe(df, get_season_lengths(engagement, params), SEASON_KEY)


def _collect_released_values(col_name: str) -> Column:
    return F.collect_set(F.when(F.col("released"), F.col(col_name)))
