"""Data quality audits for source assumptions that the rollup cannot enforce."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.measures import is_engaged
from watchthrough.functions.relational import join_null_safe, sum_if
from watchthrough.functions.release import (
    adjusted_total,
    parse_episode_number,
    is_movie,
    is_series,
    is_split_binge,
    release_date,
)
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    NO_BINGE_CAP,
    PREMIERE,
    RELEASE_COLUMNS,
    SEASON_KEY,
    USE_AIR_DATE,
    WINDOW_END,
)

SEASON_ATTRIBUTES = ("genre", "is_original", *RELEASE_COLUMNS, PREMIERE)
WINDOW_ATTRIBUTES = ("cohort_week", WINDOW_END)


def season_metadata_conflicts(engagement: DataFrame) -> DataFrame:
    """Return all conflicting values of attributes that should be constant per season or per window."""
    variants = engagement.groupBy(
        *SEASON_KEY, DAYS_SINCE_PREMIERE, *SEASON_ATTRIBUTES, *WINDOW_ATTRIBUTES
    ).agg(F.count("*").alias("rows"))
    string_cols = [
        F.col(name).cast("string").alias(name)
        for name in SEASON_ATTRIBUTES + WINDOW_ATTRIBUTES
    ]
    value_counts = (
        variants.unpivot(
            [*SEASON_KEY, DAYS_SINCE_PREMIERE, "rows"],
            string_cols,
            "attribute",
            "attribute_value",
        )
        .withColumn(
            DAYS_SINCE_PREMIERE,
            F.when(
                F.col("attribute").isin(*WINDOW_ATTRIBUTES), F.col(DAYS_SINCE_PREMIERE)
            ),
        )
        .repartition(*SEASON_KEY)
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE, "attribute", "attribute_value")
        .agg(F.sum("rows").alias("source_rows"))
    )
    num_distinct_values = F.count("*").over(
        Window.partitionBy(*SEASON_KEY, DAYS_SINCE_PREMIERE, "attribute")
    )
    return (
        value_counts.withColumn("rivals", num_distinct_values)
        .filter(F.col("rivals") > 1)
        .drop("rivals")
    )


def dropped_season_audit(engagement: DataFrame, params: Params) -> DataFrame:
    """Report seasons whose metadata excludes rows from the rollup, with the reason and affected row and user counts."""
    reason = (
        F.when(
            F.col("season_display_title").isNull()
            | F.col("series_display_title").isNull(),
            "missing_title",
        )
        .when(is_movie(), None)
        .when(~is_series().eqNullSafe(True), "unusable_total")
        .when(F.col("season_number").isNull(), "missing_season_number")
        .when(adjusted_total(params) < 1, "empty_drop")
    )
    dropped_rows = engagement.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return dropped_rows.groupBy(*SEASON_KEY, "reason").agg(
        F.count("*").alias("source_rows"), F.count_distinct("user_id").alias("users")
    )


def episode_numbering_audit(engagement: DataFrame, params: Params) -> DataFrame:
    """Report why episode ranks and numbers differ per season: gaps, aliases, and episodes not on the title platform."""
    raw_numbers = engagement.groupBy(*SEASON_KEY, "episode_number").agg(
        F.count("*").alias("rows"),
        F.bool_or(F.col("platform_group").eqNullSafe(params.title_platform)).alias(
            "ranked"
        ),
    )
    parsed_numbers = (
        raw_numbers.repartition(*SEASON_KEY)
        .groupBy(*SEASON_KEY, parse_episode_number().alias("number"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("spellings"),
            F.bool_or("ranked").alias("ranked"),
        )
    )
    has_number = F.col("number").isNotNull()
    highest_without_gaps = F.min("number") + (F.count("number") - 1)
    missing_count = F.when(F.count("number") == 0, 0).otherwise(
        F.try_subtract(F.max("number"), highest_without_gaps)
    )
    return parsed_numbers.groupBy(*SEASON_KEY).agg(
        F.count("number").alias("distinct_numbers"),
        F.min("number").alias("lowest_number"),
        F.max("number").alias("highest_number"),
        missing_count.alias("missing_numbers"),
        F.count_if(has_number & (F.col("spellings") > 1)).alias("aliased_numbers"),
        F.count_if(has_number & ~F.col("ranked")).alias("off_platform_numbers"),
        sum_if(~has_number, "rows").alias("unnumbered_rows"),
    )


def leaked_episode_viewing(engagement: DataFrame, params: Params) -> DataFrame:
    """Return episodes with engaged viewers in a window that ended before their release date."""
    engaged = engagement.filter(is_engaged(params.min_threshold_mins))
    pre_release_rows = engaged.withColumn(
        "days_early", F.datediff(release_date(params), WINDOW_END)
    ).filter("days_early > 0")
    return pre_release_rows.groupBy(
        *SEASON_KEY, "episode_number", DAYS_SINCE_PREMIERE
    ).agg(
        F.count("*").alias("early_rows"),
        F.count_distinct("user_id").alias("early_users"),
        F.max("days_early").cast("long").alias("max_days_early"),
    )


def catalog_availability_gap(
    engagement: DataFrame, seasons: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Count released catalogue episodes that the rollup misses because they have no views, per season and window."""
    windowed_rows = engagement.filter(F.col(DAYS_SINCE_PREMIERE).isNotNull())
    watched_episodes = windowed_rows.groupBy(
        *SEASON_KEY, DAYS_SINCE_PREMIERE, "episode_number"
    ).agg(F.max(WINDOW_END).alias(WINDOW_END))
    # Wrap in a struct so collect_set keeps a null episode number, which can then match a null in the catalogue.
    episode_key = F.struct("episode_number")
    season_windows = watched_episodes.groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE).agg(
        F.max(WINDOW_END).alias(WINDOW_END), F.collect_set(episode_key).alias("seen")
    )
    catalog_episodes = join_null_safe(season_windows, seasons, SEASON_KEY).join(
        episodes, "season_id", "left"
    )
    is_released = F.col("episode_id").isNotNull() & (
        release_date(params) <= F.col(WINDOW_END)
    )
    return (
        catalog_episodes.withColumn("released", is_released)
        .groupBy("season_id", DAYS_SINCE_PREMIERE)
        .agg(
            F.count("episode_id").alias("catalog_episodes"),
            F.count_if("released").alias("released_episodes"),
            F.count_if(
                F.col("released") & ~F.array_contains("seen", episode_key)
            ).alias("unseen_episodes"),
        )
    )


def audit_title_rules(
    engagement: DataFrame, rules: DataFrame, params: Params
) -> DataFrame:
    """Count the rows each manually maintained rule applies to, since a misspelt or stale rule fails silently.

    A binge cap exemption applies to rows of a split binge release, and an air date rule to rows with
    an air date. ``lookback_rows`` counts the applicable rows that a refresh still reads; a rule with none
    is stale. ``similar_title`` is a watched title that differs only in case or leading and trailing spaces.
    """
    title_col = "season_display_title"
    normalized_title = F.lower(F.trim(title_col)).alias("loose_title")
    title_counts = engagement.groupBy(
        title_col, (F.col(PREMIERE) >= F.lit(params.cutoff)).alias("is_recent")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_split_binge()).alias(NO_BINGE_CAP),
        F.count("episode_air_dt").alias(USE_AIR_DATE),
    )
    rule_counts = rules.groupBy(title_col, "rule_name", normalized_title).agg(
        F.count("*").alias("listings")
    )
    is_exact_match = F.col("watched_title") == F.col(title_col)
    applicable_count = F.coalesce(
        *(
            F.when(F.col("rule_name") == rule, F.col(rule))
            for rule in (NO_BINGE_CAP, USE_AIR_DATE)
        )
    )
    return (
        rule_counts.join(
            title_counts.select("*", normalized_title).withColumnRenamed(
                title_col, "watched_title"
            ),
            "loose_title",
            "left",
        )
        .withColumn("applicable", F.zeroifnull(applicable_count))
        .groupBy(title_col, "rule_name", "listings")
        .agg(
            sum_if(is_exact_match, "rows").alias("source_rows"),
            sum_if(is_exact_match, "applicable").alias("applicable_rows"),
            sum_if(is_exact_match & F.col("is_recent"), "applicable").alias(
                "lookback_rows"
            ),
            F.min(F.when(~is_exact_match, F.col("watched_title"))).alias(
                "similar_title"
            ),
        )
    )
