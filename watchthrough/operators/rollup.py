"""Build the completion rollup: sixteen counts per season, window, platform, plan and episode position.

The query joins two inputs. Episode positions, with their availability and titles, scale only with
the catalogue. Engagement rows are partitioned by viewer, so a popular season is distributed across
the cluster, and identical viewer profiles are collapsed before the join. There is no broadcast hint:
adaptive query execution chooses a broadcast from runtime statistics, or otherwise splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from watchthrough.functions.relational import repartition_across_cores
from watchthrough.functions.release import parse_episode_number
from watchthrough.operators.availability import (
    AVAILABLE,
    AVAILABLE_RAW,
    FINAL_EPISODE,
    FIRST_EPISODE,
    PENULTIMATE_EPISODE,
    ADJUSTED_TOTAL,
)
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.operators.metrics import COUNT_SPECS, count_viewers
from watchthrough.operators.profiles import count_viewing_patterns
from watchthrough.operators.spine import (
    SEASON_JOIN_KEY,
    build_movie_spine,
    season_key,
    join_episodes_to_spine,
    build_threshold_spine,
)
from watchthrough.operators.titles import build_episode_catalogue
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    ENGAGEMENT,
    POSITION,
    PREMIERE,
    SEASON_KEY,
    SEGMENT_KEY,
    WINDOW_END,
    enforce_schema,
)
from watchthrough.sources.workspace import materialize

PREMIERE_DATE = "premiere_date"
TITLE_KEY = ("season_display_title", "series_display_title")

# Output key columns. A cohort is a season at a given number of days since premiere,
# and a cell is one segment and episode position within a cohort.
COHORT_KEY = (
    "season_label",
    "series_name",
    "season_number",
    "cohort_days_since_premiere",
)
CELL_KEY = (*COHORT_KEY, *SEGMENT_KEY, POSITION)

# Maps each output dimension to its source column, in output column order.
DIMENSIONS = {
    "season_label": "season_display_title",
    PREMIERE_DATE: PREMIERE,
    "series_name": "series_display_title",
    "season_number": "season_number",
    "genre": "genre",
    "release_model": "release_model",
    "is_original_flag": "is_original",
    "episodes_released_at_launch": "episodes_initial_drop",
    "episodes_total_intended": "episodes_intended_total",
    ADJUSTED_TOTAL: ADJUSTED_TOTAL,
    AVAILABLE: AVAILABLE,
    AVAILABLE_RAW: AVAILABLE_RAW,
    "cohort_days_since_premiere": DAYS_SINCE_PREMIERE,
    "cohort_week_number": "cohort_week",
    "platform_group": "platform_group",
    "plan_tier": "plan_tier",
    POSITION: POSITION,
    "episode_number": "episode_number",
    FIRST_EPISODE: FIRST_EPISODE,
    FINAL_EPISODE: FINAL_EPISODE,
    PENULTIMATE_EPISODE: PENULTIMATE_EPISODE,
    "episode_title": "episode_title",
}
_COLUMN_SOURCES = {
    **DIMENSIONS,
    "cohort_window_end_date": WINDOW_END,
    **{name: name for name in COUNT_SPECS},
}
_SOURCE_TYPES = {field.name: field.dataType for field in ENGAGEMENT} | {
    "episode_title": StringType()
}
ROLLUP_SCHEMA = StructType(
    [
        StructField(name, _SOURCE_TYPES.get(source, LongType()))
        for name, source in _COLUMN_SOURCES.items()
    ]
)


def build_measured_positions(spine: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join episodes to the spine, drop ``cohort_week`` (supplied by the viewer profiles) and deduplicate."""
    enriched_spine = join_episodes_to_spine(spine, catalogue)
    return repartition_across_cores(
        enriched_spine.drop("cohort_week"), *SEASON_KEY, DAYS_SINCE_PREMIERE
    ).distinct()


def build_viewer_threshold_grid(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each profile to the episode positions of its season and window."""
    positions = positions.withColumns(
        {"season_key": season_key(), "episode": parse_episode_number()}
    ).drop("season_number")
    return profiles.withColumn("season_key", season_key()).join(
        positions, [*SEASON_JOIN_KEY, DAYS_SINCE_PREMIERE]
    )


def aggregate_completion_counts(positions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compute all sixteen counts and the latest window end per position and audience in a single pass.

    Each side packs its dimensions into a struct before the join, so the aggregation has two grouping keys instead of 22.
    """
    grid = build_viewer_threshold_grid(
        positions.withColumn("position", F.struct("*")),
        patterns.withColumn(
            "audience", F.struct(PREMIERE, "cohort_week", *SEGMENT_KEY)
        ),
    )
    counts = count_viewers(
        grid, ["position", "audience"], COUNT_SPECS, F.max(WINDOW_END).alias(WINDOW_END)
    )
    return counts.selectExpr("position.*", "audience.*", WINDOW_END, *COUNT_SPECS)


def completion_rollup(engagement: DataFrame, params: Params) -> DataFrame:
    """Build the 39-column rollup for every series and movie in the lookback range."""
    recent_engagement = filter_to_lookback(
        enforce_schema(engagement, ENGAGEMENT, "engagement"), params
    )
    return _build_rollup_from_spine(
        build_threshold_spine(recent_engagement, params), recent_engagement, params
    )


def build_rollup_for_titles(
    engagement: DataFrame, titles: DataFrame, params: Params
) -> DataFrame:
    """Build the rollup for the given season and series titles, filtering out other titles before any shuffle.

    A title's rollup rows depend only on its own engagement rows. The season number is excluded from
    the join key because a missing number and '0' are aggregated together.
    """
    return completion_rollup(
        engagement.join(titles, list(TITLE_KEY), "left_semi"), params
    )


def build_movie_rollup(engagement: DataFrame, params: Params) -> DataFrame:
    """Build the rollup for movies only, counting starters and finishers without aggregating any series."""
    recent_engagement = filter_to_lookback(
        enforce_schema(engagement, ENGAGEMENT, "engagement"), params
    )
    spine = materialize(build_movie_spine(recent_engagement), "movies")
    # Semi-join on title to include a movie's rows even when their own metadata doesn't mark it as a movie.
    return _build_rollup_from_spine(
        spine,
        recent_engagement.join(spine.select(*TITLE_KEY), list(TITLE_KEY), "left_semi"),
        params,
    )


def assemble_rollup(
    spine: DataFrame, catalogue: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Combine the spine, episode catalogue and viewing patterns into the rollup's output schema."""
    counts = aggregate_completion_counts(
        build_measured_positions(spine, catalogue), patterns
    )
    output_exprs = (f"{source} AS {name}" for name, source in _COLUMN_SOURCES.items())
    return counts.withColumn("season_number", season_key()).selectExpr(*output_exprs)


def _build_rollup_from_spine(
    spine: DataFrame, engagement: DataFrame, params: Params
) -> DataFrame:
    return assemble_rollup(
        spine,
        build_episode_catalogue(engagement, params),
        count_viewing_patterns(engagement, params),
    )
