"""Forecast day 70 survivorship for new seasons from their first two weeks of viewing.

The curve is modelled as a sequence of transitions. The first goes from day 14 starters to day 70
starters, and each subsequent one from one episode depth to the next. Ratios for each transition type
are estimated from historical seasons. A season with above-average drop-off in its first two weeks is
expected to have higher drop-off at later transitions too. The forecast is the starter count times the
cumulative product of the ratios. Only the first ratio can exceed 1, so it never increases with depth.

Engagement is first aggregated to one row per season and position, so the cost of the model itself
is independent of audience size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import count_distinct_episodes
from watchthrough.functions.relational import (
    explode_sequence,
    join_null_safe,
    collapse_identical_viewers,
    sum_if,
)
from watchthrough.functions.release import initial_drop, intended_total
from watchthrough.operators.engagement import filter_engaged_episodes
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    POSITION,
    PREMIERE,
    RELEASE_COLUMNS,
    SEASON_KEY,
)

KNOWN_DAYS = 14
FORECAST_DAYS = 70

# Prior weights, as user pseudo-counts, for smoothing the per-transition-type and per-season estimates.
_STEP_PRIOR_WEIGHT = 10
_SEASON_PRIOR_WEIGHT = 20

# Transitions at or beyond this depth share one stage, except for the season's last.
_STABLE_DEPTH = 5

_SEASON_KEY = (*SEASON_KEY, "is_new")


def forecast_survivorship(engagement: DataFrame, params: Params) -> DataFrame:
    """Return forecasts with day 14 and any observed day 70 counts for premieres on or after the cutoff."""
    transitions = _steps(_build_survivorship_curves(engagement, params)).withColumns(
        {"usual": _smoothed_step_ratio(), "loss": _relative_early_dropoff()}
    )
    # Early drop-off only partly predicts later episodes, so the square root halves its effect on a log scale.
    ratio = F.when(F.col("is_first"), F.col("usual")).otherwise(
        F.pow("usual", F.sqrt("loss"))
    )
    forecast = F.col("starters") * F.product(ratio).over(
        Window.partitionBy(*_SEASON_KEY).orderBy(POSITION)
    )
    return transitions.filter("is_new AND starters > 0").select(
        *SEASON_KEY,
        POSITION,
        "day14_users",
        "day70_users",
        forecast.alias("forecast_users")
    )


def _steps(curves: DataFrame) -> DataFrame:
    """Add transition features per position, plus ``entered`` and ``kept`` user counts for training rows (``teaches``)."""
    position_window = Window.partitionBy(*_SEASON_KEY).orderBy(POSITION)
    position = F.col(POSITION)
    # On a weekly cadence, the last episodes are released just before day 70 or after it. Whether a
    # release model follows that cadence is learned from the data, not assumed.
    overdue_weeks = position - F.greatest("drop", F.lit(0)) - FORECAST_DAYS // 7
    is_training_row = ~F.col("is_new") & F.col("day70_users").isNotNull()
    return curves.withColumns(
        {
            "is_first": position == 1,
            # Rows with a null in the season key are grouped as a separate season with very low depth.
            "is_stray": F.concat(*SEASON_KEY).isNull(),
            "stage": F.when(position == F.col("total"), 0).otherwise(
                F.least(position, F.lit(_STABLE_DEPTH))
            ),
            "timing": F.when(
                overdue_weeks > -3, F.struct("model", F.least(overdue_weeks, F.lit(0)))
            ),
            "starters": F.first("day14_users").over(position_window),
            "teaches": is_training_row,
            "entered": F.when(
                is_training_row,
                F.coalesce(F.lag("day70_users").over(position_window), "day14_users"),
            ).otherwise(0),
            "kept": F.when(is_training_row, F.col("day70_users")).otherwise(0),
        }
    )


def _smoothed_step_ratio() -> Column:
    """Return the ratio for the row's transition type, shrinking sparse groups towards their parent group."""
    feature_cols = ["is_first", "is_stray", "stage", "timing"]
    ratio = F.lit(1.0)
    for level in range(1, len(feature_cols) + 1):
        retained, entered = (
            F.sum(name).over(Window.partitionBy(*feature_cols[:level]))
            for name in ("kept", "entered")
        )
        ratio = (retained + ratio * _STEP_PRIOR_WEIGHT) / (entered + _STEP_PRIOR_WEIGHT)
    return ratio


def _relative_early_dropoff() -> Column:
    """Return the smoothed share of starters with no second episode by day 14, relative to the historical baseline."""
    dropoff_users = F.col("starters") - F.col("day14_users")
    is_second_position = F.col(POSITION) == 2

    def sum_over_training_seasons(user_count: Column) -> Column:
        return F.sum(
            F.when(F.col("teaches") & is_second_position, user_count).otherwise(0)
        ).over(Window.partitionBy("is_stray"))

    baseline_rate = (sum_over_training_seasons(dropoff_users) + 1) / (
        sum_over_training_seasons(F.col("starters")) + 2
    )
    season_dropoff = F.max(F.when(is_second_position, dropoff_users)).over(
        Window.partitionBy(*_SEASON_KEY)
    )
    return (
        (season_dropoff + baseline_rate * _SEASON_PRIOR_WEIGHT)
        / (F.col("starters") + _SEASON_PRIOR_WEIGHT)
        / baseline_rate
    )


def _build_survivorship_curves(engagement: DataFrame, params: Params) -> DataFrame:
    """Count users reaching at least each depth by day 14 and day 70, with season metadata as of day 14."""
    is_known_day = F.col(DAYS_SINCE_PREMIERE) == KNOWN_DAYS
    is_forecast_day = F.col(DAYS_SINCE_PREMIERE) == FORECAST_DAYS
    snapshots = engagement.filter(is_known_day | is_forecast_day).withColumn(
        "is_new", F.col(PREMIERE) >= F.lit(params.cutoff)
    )
    # Without the repartition, Spark would optimise away the distinct and sort every engagement row for the string max.
    releases = (
        snapshots.select(*_SEASON_KEY, DAYS_SINCE_PREMIERE, *RELEASE_COLUMNS)
        .distinct()
        .repartition(*_SEASON_KEY)
    )
    seasons = releases.groupBy(*_SEASON_KEY).agg(
        F.max(F.when(is_known_day, intended_total())).alias("total"),
        F.max(F.when(is_known_day, initial_drop())).alias("drop"),
        F.max(F.when(is_known_day, F.lower(F.trim("release_model")))).alias("model"),
        F.bool_or(is_forecast_day).alias("has_outcome"),
    )
    depths = collapse_identical_viewers(
        count_distinct_episodes(
            filter_engaged_episodes(snapshots, params),
            ["user_id", *_SEASON_KEY, DAYS_SINCE_PREMIERE],
        )
    )
    reached_position = F.col("depth") >= F.col(POSITION)
    return (
        join_null_safe(depths, seasons.filter("total > 1"), _SEASON_KEY)
        .withColumn(POSITION, explode_sequence(F.col("total")))
        .groupBy(*_SEASON_KEY, "total", "drop", "model", "has_outcome", POSITION)
        .agg(
            sum_if(is_known_day & reached_position, "viewers").alias("day14_users"),
            F.when(
                F.col("has_outcome"),
                sum_if(is_forecast_day & reached_position, "viewers"),
            ).alias("day70_users"),
        )
    )
