"""Derive the episode catalogue from engagement data, with one canonical title and rank per episode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.release import parse_episode_number
from watchthrough.params import Params
from watchthrough.schema import SEASON_KEY

TITLE_VARIANT_KEY = (*SEASON_KEY, "episode_number", "episode_display_title")


def count_title_variant_users(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Count distinct users per episode title variant on the title platform.

    User ids are shuffled with a hash of the variant, so its potentially long text is shuffled only once per task.
    """
    # xxhash64 skips nulls, so include null indicators to avoid collisions.
    variant_id = F.xxhash64(
        *TITLE_VARIANT_KEY, *(F.isnull(name) for name in TITLE_VARIANT_KEY)
    ).alias("spelling_id")
    return (
        filter_to_title_platform(engagement_df, params)
        .select(variant_id, F.struct(*TITLE_VARIANT_KEY).alias("spelling"), "user_id")
        .selectExpr(
            "spelling_id",
            "stack(2, spelling, NULL, NULL, user_id) AS (spelling, user_id)",
        )
        .distinct()
        .groupBy("spelling_id")
        .agg(
            F.any_value("spelling", ignoreNulls=True).alias("spelling"),
            F.count("user_id").alias("users_cnt"),
        )
        .select("spelling.*", "users_cnt")
    )


def select_canonical_titles(variant_counts_df: DataFrame) -> DataFrame:
    """Select each episode's most watched variant as ``episode_title``, breaking ties by ascending title, nulls last."""
    popularity_window = Window.partitionBy(*SEASON_KEY, "episode_number").orderBy(
        F.desc("users_cnt"), F.asc_nulls_last("episode_display_title")
    )
    canonical_df = variant_counts_df.withColumn(
        "place", F.row_number().over(popularity_window)
    ).filter(F.col("place") == 1)
    return canonical_df.select(
        *SEASON_KEY,
        "episode_number",
        F.col("episode_display_title").alias("episode_title"),
        "users_cnt"
    )


def with_episode_sequence_rank(episodes_df: DataFrame) -> DataFrame:
    """Add ``episode_seq_rank``, the dense rank by episode number within a season: 9, 10, 12 become 1, 2, 3.

    Strings that parse to the same number share a rank, and unnumbered episodes all rank first.
    """
    season_window = Window.partitionBy(*SEASON_KEY).orderBy(
        parse_episode_number().asc_nulls_first()
    )
    return episodes_df.withColumn(
        "episode_seq_rank", F.dense_rank().over(season_window).cast("long")
    )


def compute_episode_ranks(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Return one row per season and raw episode number on the title platform, with its rank."""
    return with_episode_sequence_rank(
        filter_to_title_platform(engagement_df, params)
        .select(*SEASON_KEY, "episode_number")
        .distinct()
    )


def build_episode_catalogue(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Return one row per season and raw episode number, with its canonical title and rank."""
    return build_catalogue_from_audience(
        count_title_variant_users(engagement_df, params)
    )


def build_catalogue_from_audience(variant_counts_df: DataFrame) -> DataFrame:
    """Build the episode catalogue from precomputed user counts per title variant."""
    return with_episode_sequence_rank(
        select_canonical_titles(variant_counts_df.repartition(*SEASON_KEY))
    )


def filter_to_title_platform(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Filter to the platform used to derive episode titles and ranks."""
    return engagement_df.filter(F.col("platform_group") == params.title_platform)
