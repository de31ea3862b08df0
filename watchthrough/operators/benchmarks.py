"""Season completion rates compared over time, between release models and within genres.

Starters are distinct users across all plans and platforms. A completer is a starter whose distinct
episode count is at least the season's adjusted total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import count_distinct_episodes
from watchthrough.functions.relational import collapse_identical_viewers, sum_if
from watchthrough.operators.availability import ADJUSTED_TOTAL, with_season_length
from watchthrough.operators.engagement import filter_engaged_episodes
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, SEASON_KEY


def compute_season_completion(
    engagement: DataFrame, params: Params, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute starters, completers and completion rate per season, window and any ``extra_group_cols``."""
    group_cols = [*SEASON_KEY, DAYS_SINCE_PREMIERE, *extra_group_cols]
    depths = collapse_identical_viewers(
        count_distinct_episodes(
            filter_engaged_episodes(engagement, params), ["user_id", *group_cols]
        )
    )
    return (
        with_season_length(depths, engagement, params)
        .groupBy(*group_cols)
        .agg(
            F.sum("viewers").alias("starters"),
            sum_if(F.col("depth") >= F.col(ADJUSTED_TOTAL), "viewers").alias(
                "completers"
            ),
        )
        .withColumn("completion_rate", F.col("completers") / F.col("starters"))
    )


def completion_growth(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the change in each season's starters and completers between consecutive windows."""
    age_window = Window.partitionBy(*SEASON_KEY).orderBy(DAYS_SINCE_PREMIERE)
    latest_completers = F.last("completers").over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return compute_season_completion(engagement, params).withColumns(
        {
            "previous_days": F.lag(DAYS_SINCE_PREMIERE).over(age_window),
            "added_starters": F.col("starters") - F.lag("starters").over(age_window),
            "added_completers": F.col("completers")
            - F.lag("completers").over(age_window),
            "share_of_latest": F.try_divide("completers", latest_completers),
        }
    )


def release_model_comparison(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute pooled and median completion rates by release model, ownership and days since premiere."""
    group_cols = ["release_model", "is_original"]
    return (
        compute_season_completion(engagement, params, group_cols)
        .groupBy(*group_cols, DAYS_SINCE_PREMIERE)
        .agg(
            F.count("*").alias("season_count"),
            F.sum("starters").alias("starters"),
            F.sum("completers").alias("completers"),
            (F.sum("completers") / F.sum("starters")).alias("pooled_rate"),
            F.median("completion_rate").alias("median_rate"),
        )
    )


def genre_benchmark(engagement: DataFrame, params: Params) -> DataFrame:
    """Rank each season by completion rate within its genre and age, and add the pooled rate of the other seasons."""
    genre_window = Window.partitionBy("genre", DAYS_SINCE_PREMIERE)
    peer_completers, peer_starters = (
        F.sum(name).over(genre_window) - F.col(name)
        for name in ("completers", "starters")
    )
    return compute_season_completion(engagement, params, ["genre"]).select(
        "genre",
        DAYS_SINCE_PREMIERE,
        *SEASON_KEY,
        "starters",
        "completion_rate",
        F.rank()
        .over(genre_window.orderBy(F.desc("completion_rate")))
        .cast("long")
        .alias("genre_rank"),
        (F.count("*").over(genre_window) - 1).alias("peer_count"),
        F.try_divide(peer_completers, peer_starters).alias("peer_rate"),
    )
