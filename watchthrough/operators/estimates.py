"""Low-cost audience estimates from mergeable, bounded-size sketches and a deterministic user sample."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import count_distinct_episodes
from watchthrough.functions.relational import (
    explode_sequence,
    collapse_identical_viewers,
    repartition_across_cores,
)
from watchthrough.operators.audience import TITLE
from watchthrough.operators.engagement import (
    filter_engaged_episodes,
    filter_engaged_users,
)
from watchthrough.operators.plays import get_distinct_plays, seconds_to_engage
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, POSITION, SEASON_KEY, SEGMENT_KEY

PANEL_SAMPLING_MODULUS = 10

# Base-2 logarithms of the sketch sizes, for standard errors of about 0.8%, 1.2% and 1.6%.
_SEGMENT_SKETCH_BITS = 14
_DAILY_SKETCH_BITS = 13
_TITLE_SKETCH_BITS = 12


def build_segment_sketches(engagement: DataFrame, params: Params) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of starters per title, genre, platform and plan."""
    keys = [TITLE, "genre", *SEGMENT_KEY]
    # Spark uses sort-based aggregation for many sketches; a leading hash key avoids most string comparisons.
    by_segment = filter_engaged_users(engagement, params).groupBy(
        F.xxhash64(*keys), *keys
    )
    return by_segment.agg(
        F.hll_sketch_agg("user_id", _SEGMENT_SKETCH_BITS).alias("sketch")
    ).select(*keys, "sketch")


def approx_segment_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct starters over a cube of genre, platform and plan from ``build_segment_sketches`` output."""
    dimensions = ["genre", *SEGMENT_KEY]
    merged_sketches = sketches.groupBy(*dimensions).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    subtotals = merged_sketches.cube(*dimensions).agg(
        F.grouping_id().alias("subtotal_level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
    )
    return subtotals.select("subtotal_level", *dimensions, "approx_users")


def approx_rolling_reach(
    plays: DataFrame, episodes: DataFrame, params: Params, window_days: int = 28
) -> DataFrame:
    """Count engaged plays and estimate their distinct users per season and date over the trailing ``window_days``.

    Each play is aggregated into one daily sketch; only the sketches are exploded across the window's dates.
    """
    engaged_plays = plays.filter(F.col("watch_seconds") >= seconds_to_engage(params))
    daily_sketches = (
        get_distinct_plays(engaged_plays, episodes, "started_at")
        .groupBy("season_id", F.col("started_at").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", _DAILY_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        repartition_across_cores(daily_sketches, "season_id")
        .withColumn(
            "reach_date",
            F.explode(
                F.sequence("play_date", F.date_add("play_date", window_days - 1))
            ),
        )
        .groupBy("season_id", "reach_date")
        .agg(
            F.sum("plays").alias("play_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
        )
    )


def build_title_sketches(engagement: DataFrame, params: Params) -> DataFrame:
    """Build a theta ``sketch`` of starters per title. Unlike HyperLogLog, theta sketches support intersection."""
    by_title = (
        filter_engaged_users(engagement, params).dropna(subset=TITLE).groupBy(TITLE)
    )
    return by_title.agg(
        F.theta_sketch_agg("user_id", _TITLE_SKETCH_BITS).alias("sketch")
    )


def approx_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of titles from ``build_title_sketches`` output.

    The output requires all pairs. The pair matrix is partitioned into about one tile per core, so each
    sketch is replicated to one row and one column of tiles instead of once per pair.
    """
    tiles_per_side = isqrt(sketches.sparkSession.sparkContext.defaultParallelism) + 1
    title_bucket = F.pmod(F.xxhash64(TITLE), F.lit(tiles_per_side))
    all_buckets = explode_sequence(F.lit(tiles_per_side - 1), first=0)
    audiences = sketches.select(
        TITLE, "sketch", F.theta_sketch_estimate("sketch").alias("users")
    )
    tile_keys = ["tile_row", "tile_column"]
    left = audiences.select("*", title_bucket, all_buckets).toDF(
        "title_a", "sketch_a", "users_a", *tile_keys
    )
    right = audiences.select("*", all_buckets, title_bucket).toDF(
        "title_b", "sketch_b", "users_b", *tile_keys
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        repartition_across_cores(left, *tile_keys)
        .join(repartition_across_cores(right, *tile_keys), tile_keys)
        .filter("title_a < title_b")
        .withColumn("shared", F.least(intersection_size, "users_a", "users_b"))
        .selectExpr(
            "title_a",
            "title_b",
            "shared / (users_a + users_b - shared) AS approx_jaccard",
        )
    )


def sample_user_panel(
    engagement: DataFrame, one_in: int = PANEL_SAMPLING_MODULUS
) -> DataFrame:
    """Sample one in ``one_in`` users, keeping all their rows. Hashing the user ID makes the sample deterministic."""
    return engagement.filter(
        F.col("user_id").isNotNull()
        & (F.pmod(F.xxhash64("user_id"), F.lit(one_in)) == 0)
    )


def panel_survivorship(
    panel: DataFrame, params: Params, one_in: int = PANEL_SAMPLING_MODULUS
) -> DataFrame:
    """Count panel users with at least x distinct engaged episodes and scale up to the full audience."""
    depth_counts = collapse_identical_viewers(
        count_distinct_episodes(
            filter_engaged_episodes(panel, params),
            ["user_id", *SEASON_KEY, DAYS_SINCE_PREMIERE],
        )
    )
    return (
        depth_counts.withColumn(POSITION, explode_sequence(F.col("depth")))
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE, POSITION)
        .agg(F.sum("viewers").alias("panel_users"))
        .withColumn("estimated_users", F.col("panel_users") * one_in)
    )
