"""Build the spine: the episode positions at which each season is measured in each window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import explode_sequence
from watchthrough.functions.release import is_movie, is_series
from watchthrough.operators.availability import (
    AVAILABILITY_KEY,
    EPISODE_DATES,
    FIRST_EPISODE,
    MEASURES,
    ADJUSTED_TOTAL,
    compute_availability_with_labels,
)
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, POSITION, SEASON_KEY, WINDOW_KEY

_VARIANT_KEY = (
    *SEASON_KEY,
    "genre",
    "release_model",
    "is_original",
    "episodes_initial_drop",
    "episodes_intended_total",
    *WINDOW_KEY,
)
SPINE_INPUTS = (*_VARIANT_KEY, *EPISODE_DATES)
SPINE_COLUMNS = (*_VARIANT_KEY, *MEASURES, POSITION)
SEASON_JOIN_KEY = ("season_display_title", "series_display_title", "season_key")

# Availability measures for movies: the first episode is 1 and all other measures are 0.
_MOVIE_MEASURES = [
    f"{1 if name == FIRST_EPISODE else 0}L AS {name}" for name in MEASURES
]


def season_key() -> Column:
    """Return the season number with nulls replaced by '0', so movies can be joined and published."""
    return F.coalesce("season_number", F.lit("0"))


def build_threshold_spine(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Generate positions 1 through the adjusted total for series, and position 1 for movies.

    If a window has conflicting metadata, each variant is paired with every distinct set of availability
    measures in that window. Series require non-null values for all three season key columns and the window.
    Titles that are neither series nor movies are dropped. Series and movies share a single scan.
    """
    variants_df = compute_availability_with_labels(
        engagement_df, params, ("genre", "is_original")
    )
    window_measures = F.collect_set(F.struct(*MEASURES)).over(
        Window.partitionBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
    )

    has_required_keys = F.concat(
        *SEASON_KEY, F.col(DAYS_SINCE_PREMIERE).cast("string")
    ).isNotNull()
    is_movie_row = is_movie()
    movie_measures = F.expr(f"array(struct({', '.join(_MOVIE_MEASURES)}))")
    measures = F.when(is_movie_row, movie_measures).when(
        is_series() & has_required_keys, F.col("readings")
    )
    last_position = F.when(is_movie_row, 1).otherwise(F.col(ADJUSTED_TOTAL))
    return (
        variants_df.select(
            *AVAILABILITY_KEY, "labels", window_measures.alias("readings")
        )
        .select("*", F.inline(measures))
        .select("*", F.inline("labels"))
        .withColumn(POSITION, explode_sequence(last_position))
        .select(*SPINE_COLUMNS)
    )


def build_series_spine(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Build the spine for series only."""
    return build_threshold_spine(engagement_df, params).filter(is_series())


def build_movie_spine(engagement_df: DataFrame) -> DataFrame:
    """Build the spine for movies only, without computing episode dates or counts."""
    variants_df = engagement_df.filter(is_movie()).select(*_VARIANT_KEY).distinct()
    return variants_df.selectExpr("*", *_MOVIE_MEASURES, f"1L AS {POSITION}")


def join_episodes_to_spine(spine_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Add the episode number and title by left joining spine position to episode rank.

    Unmatched positions are kept. Episode number variants that share a rank each produce a row.
    """
    ranked_df = catalogue_df.withColumn("season_key", season_key()).select(
        *SEASON_JOIN_KEY,
        F.col("episode_seq_rank").alias(POSITION),
        "episode_number",
        "episode_title",
    )
    joined_df = spine_df.withColumn("season_key", season_key()).join(
        ranked_df, [*SEASON_JOIN_KEY, POSITION], "left"
    )
    return joined_df.select(*spine_df.columns, "episode_number", "episode_title")
