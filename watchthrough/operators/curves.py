"""Standalone completion curves per season, window, platform and plan.

The curves use the rollup's flag definitions, but return exactly one row per segment and position even
when a season has conflicting metadata, and compute only the profile fields that their flags need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import (
    build_episode_bitsets,
    has_episode,
    decode_bitset_word,
)
from watchthrough.functions.measures import is_engaged, is_finished
from watchthrough.functions.relational import (
    explode_sequence,
    join_null_safe,
    collapse_identical_viewers,
    sum_if,
)
from watchthrough.functions.release import parse_episode_number
from watchthrough.operators import metrics
from watchthrough.operators.availability import (
    AVAILABLE,
    ADJUSTED_TOTAL,
    get_series_windows,
)
from watchthrough.operators.profiles import (
    ENGAGED_FIELDS,
    FINISHED_FIELDS,
    count_depth_patterns,
    count_viewing_patterns,
)
from watchthrough.operators.titles import compute_episode_ranks
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, POSITION, SEASON_KEY, SEGMENT_KEY

CURVE_KEY = (*SEASON_KEY, DAYS_SINCE_PREMIERE, *SEGMENT_KEY)
INTENDED_FINALES = (metrics.FINISHED_PENULTIMATE, metrics.FINISHED_FINAL)
AVAILABLE_FINALES = (
    metrics.FINISHED_AVAILABLE_PENULTIMATE,
    metrics.FINISHED_AVAILABLE_FINAL,
)


def any_episode_reach(engagement: DataFrame, params: Params) -> DataFrame:
    """Count viewers and starters (viewers engaged with any episode) per segment, including movies."""
    starters = sum_if(F.col("engaged_rows") > 0, "viewers").alias(metrics.STARTERS)
    by_segment = count_depth_patterns(engagement, params, CURVE_KEY).groupBy(*CURVE_KEY)
    return by_segment.agg(F.sum("viewers").alias("viewers"), starters)


def compute_survivorship(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the count and share of starters who engaged with any x or more episodes."""
    patterns = count_depth_patterns(engagement, params, CURVE_KEY)
    counts = _count_viewers_by_position(
        patterns,
        _explode_positions(engagement, params),
        (metrics.STARTED, metrics.SURVIVED),
    )
    return metrics.completion_rates(counts)


def compute_sequential_completion(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the count and share of starters who engaged with all of the first x episodes, in any order."""
    patterns = count_viewing_patterns(engagement, params, CURVE_KEY, ENGAGED_FIELDS)
    counts = _count_viewers_by_position(
        patterns,
        _explode_positions(engagement, params),
        (metrics.STARTED, metrics.SEQUENTIAL),
    )
    return metrics.completion_rates(counts)


def compute_intended_season_completion(
    engagement: DataFrame, params: Params
) -> DataFrame:
    """Count viewers who reached each position and completed the planned season or all but one episode."""
    flags = (
        metrics.SURVIVED,
        metrics.SEQUENTIAL,
        metrics.NEARLY_COMPLETE,
        metrics.COMPLETE,
    )
    patterns = count_viewing_patterns(engagement, params, CURVE_KEY, ENGAGED_FIELDS)
    return _count_viewers_by_position(
        patterns, _explode_positions(engagement, params), flags, ADJUSTED_TOTAL
    )


def compute_available_season_completion(
    engagement: DataFrame, params: Params
) -> DataFrame:
    """Count viewers who reached each position and are caught up with the released episodes or one behind."""
    flags = (
        metrics.SURVIVED,
        metrics.SEQUENTIAL,
        metrics.NEARLY_CAUGHT_UP,
        metrics.CAUGHT_UP,
    )
    patterns = count_viewing_patterns(engagement, params, CURVE_KEY, ENGAGED_FIELDS)
    return _count_viewers_by_position(
        patterns, _explode_positions(engagement, params), flags, AVAILABLE
    )


def compute_finale_conversion(
    engagement: DataFrame,
    params: Params,
    finale_flags: Sequence[str] = INTENDED_FINALES + AVAILABLE_FINALES,
) -> DataFrame:
    """Count finishers of the episode ranked x, and those who also finished each finale in ``finale_flags``."""
    episode_ranks = compute_episode_ranks(engagement, params).select(
        *SEASON_KEY,
        F.col("episode_seq_rank").alias(POSITION),
        parse_episode_number().alias("episode"),
    )
    positions = _explode_positions(engagement, params).join(
        episode_ranks.distinct(), [*SEASON_KEY, POSITION], "left"
    )
    patterns = count_viewing_patterns(engagement, params, CURVE_KEY, FINISHED_FIELDS)
    return _count_viewers_by_position(
        patterns, positions, (metrics.FINISHED_THIS, *finale_flags)
    )


def episodic_completion(engagement: DataFrame, params: Params) -> DataFrame:
    """Count engaged viewers and finishers per numbered episode, with the ratio of finishers to segment starters."""
    bitsets = build_episode_bitsets(
        engagement.withColumn("episode", parse_episode_number()),
        ["user_id", *CURVE_KEY],
        engaged=is_engaged(params.min_threshold_mins),
        finished=is_finished(params.finish_pct_threshold),
    )
    episode_counts = (
        collapse_identical_viewers(bitsets)
        .withColumn("episode", F.explode(decode_bitset_word()))
        .groupBy(*CURVE_KEY, "episode")
        .agg(
            sum_if(has_episode("engaged"), "viewers").alias("engaged_viewers"),
            sum_if(has_episode("finished"), "viewers").alias("finishers"),
        )
    )
    return join_null_safe(
        episode_counts, any_episode_reach(engagement, params), CURVE_KEY
    ).select(
        *CURVE_KEY,
        "episode",
        F.col(metrics.STARTERS).alias("starters"),
        "engaged_viewers",
        "finishers",
        F.try_divide("finishers", metrics.STARTERS).alias("episodic_completion_rate"),
    )


def _explode_positions(engagement: DataFrame, params: Params) -> DataFrame:
    return get_series_windows(engagement, params).withColumn(
        POSITION, explode_sequence(F.col(ADJUSTED_TOTAL))
    )


def _count_viewers_by_position(
    patterns: DataFrame, positions: DataFrame, flags: Sequence[str], *extra_keys: str
) -> DataFrame:
    grid = patterns.join(positions, [*SEASON_KEY, DAYS_SINCE_PREMIERE])
    return metrics.count_viewers(
        grid, [*CURVE_KEY, POSITION, *extra_keys], metrics.get_counts_for_flags(*flags)
    )
