"""Cross-title audience metrics: reach, overlap, and series and franchise retention."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import build_episode_bitsets
from watchthrough.functions.cooccurrence import count_co_occurrences
from watchthrough.functions.graphs import find_paths_to_root
from watchthrough.functions.measures import is_finished
from watchthrough.functions.relational import (
    explode_sequence,
    join_null_safe,
    create_empty_df,
)
from watchthrough.functions.release import parse_episode_number
from watchthrough.functions.text import try_parse_long
from watchthrough.operators.engagement import filter_engaged_users
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, SEASON_KEY, SEGMENT_KEY
from watchthrough.session import compute_task_count
from watchthrough.sources.workspace import materialize

TITLE = "season_display_title"


def collect_user_titles(engagement: DataFrame, params: Params) -> DataFrame:
    """Return the sorted, distinct ``titles`` that each user engaged with."""
    user_titles = (
        filter_engaged_users(engagement, params)
        .select("user_id", TITLE)
        .dropna()
        .distinct()
    )
    return user_titles.groupBy("user_id").agg(
        F.sort_array(F.collect_list(TITLE)).alias("titles")
    )


def segment_reach_subtotals(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute exact distinct starter counts per window over the cube of title, platform and plan.

    ``subtotal_level`` is a bitmask of rolled-up dimensions: 4 for title, 2 for platform and 1 for plan.
    Rows are partitioned by user and window before exploding into the eight levels, so deduplication
    needs no further shuffle. The partition count is based on the exploded row count, not the input size.
    """
    dimension_bits = {TITLE: 4, "platform_group": 2, "plan_tier": 1}
    engaged = filter_engaged_users(engagement, params)
    num_partitions = compute_task_count(
        engagement.sparkSession, engaged.count() * 2 ** len(dimension_bits)
    )
    starts = engaged.select("user_id", DAYS_SINCE_PREMIERE, *dimension_bits).distinct()
    rolled_up_cols = {
        name: F.expr(f"if(subtotal_level & {bit} = 0, {name}, NULL)")
        for name, bit in dimension_bits.items()
    }
    cube_rows = (
        starts.repartition(num_partitions, "user_id", DAYS_SINCE_PREMIERE)
        .withColumn("subtotal_level", explode_sequence(F.lit(7), first=0))
        .withColumns(rolled_up_cols)
    )
    return (
        cube_rows.distinct()
        .groupBy(DAYS_SINCE_PREMIERE, "subtotal_level", TITLE, *SEGMENT_KEY)
        .agg(F.count("*").alias("users"))
    )


def compute_audience_overlap(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute shared starters, Jaccard similarity and lift for each pair of titles with a user in common."""
    histories = materialize(
        collect_user_titles(engagement, params).selectExpr("titles", "1L AS viewers"),
        "histories",
    )
    total_users = histories.count()
    # A title's self-pair has its highest co-occurrence count, so the max gives its audience size.
    pair_counts = (
        count_co_occurrences(histories, "titles")
        .filter("item <= other")
        .select(
            F.col("item").alias("title_a"),
            F.col("other").alias("title_b"),
            F.max("viewers").over(Window.partitionBy("item")).alias("users_a"),
            F.max("viewers").over(Window.partitionBy("other")).alias("users_b"),
            F.col("viewers").alias("shared_users"),
        )
    )
    users_a, users_b, shared_users = (
        F.col(name).cast("double") for name in ("users_a", "users_b", "shared_users")
    )
    return pair_counts.filter("title_a != title_b").withColumns(
        {
            "jaccard": shared_users / (users_a + users_b - shared_users),
            "lift": shared_users * total_users / (users_a * users_b),
        }
    )


def co_completed_seasons(
    engagement: DataFrame,
    params: Params,
    min_users: int = 3,
    support_denominator: int = 500,
) -> DataFrame:
    """Find frequent itemsets of titles whose finales were finished by the same users.

    An itemset needs at least ``min_users`` users and ``1 / support_denominator`` support among completers.
    """
    numbered_rows = engagement.withColumn("episode", parse_episode_number()).dropna(
        subset=[TITLE, "episode"]
    )
    finales = materialize(
        numbered_rows.groupBy(TITLE).agg(F.max("episode").alias("episode")), "finales"
    )
    finished_episodes = numbered_rows.filter(
        F.col("user_id").isNotNull() & is_finished(params.finish_pct_threshold)
    )
    finished_finales = finished_episodes.join(finales, [TITLE, "episode"], "left_semi")
    baskets = materialize(
        finished_finales.groupBy("user_id").agg(F.collect_set(TITLE).alias("items")),
        "completions",
    )
    num_completers = max(baskets.count(), 1)
    min_support_count = max(min_users, -(-num_completers // support_denominator))
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    fp_growth = FPGrowth(
        minSupport=min((min_support_count - 0.5) / num_completers, 1.0)
    )
    fp_growth.setNumPartitions(engagement.sparkSession.sparkContext.defaultParallelism)
    itemsets = fp_growth.fit(baskets).freqItemsets
    # Model DataFrames are bound to the active SparkSession; the union rebinds them to the caller's session.
    frequent_itemsets = (
        create_empty_df(engagement.sparkSession, itemsets.schema)
        .union(itemsets)
        .filter(F.col("freq") >= min_support_count)
    )
    return frequent_itemsets.select(
        F.array_join(F.sort_array("items"), " | ").alias("titles"),
        F.size("items").cast("long").alias("title_count"),
        F.col("freq").alias("users"),
        (F.col("freq") / num_completers).alias("support"),
    )


def next_season_return(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the return rate for a series' next season, by the number of episodes watched in the previous one."""
    series_col = "series_display_title"
    user_episodes = filter_engaged_users(engagement, params).select(
        "user_id",
        series_col,
        try_parse_long("season_number").alias("from_season"),
        parse_episode_number().alias("episode"),
    )
    depths = (
        build_episode_bitsets(
            user_episodes.dropna(), ["user_id", series_col, "from_season"]
        )
        .repartition("user_id", series_col)
        .groupBy("user_id", series_col, "from_season")
        .agg(F.sum(F.bit_count("bits")).alias("depth"))
    )
    next_season = F.try_add("from_season", F.lit(1))
    has_returned = (
        F.lead("from_season").over(
            Window.partitionBy("user_id", series_col).orderBy("from_season")
        )
        == next_season
    )
    counts = (
        depths.withColumn("returned", has_returned)
        .groupBy(series_col, "from_season", "depth")
        .agg(
            F.count("*").alias("users"), F.count_if("returned").alias("returned_users")
        )
    )
    return (
        counts.withColumn(
            "watched", F.collect_set("from_season").over(Window.partitionBy(series_col))
        )
        .filter(F.array_contains("watched", next_season))
        .drop("watched")
        .withColumn("return_rate", F.col("returned_users") / F.col("users"))
    )


def franchise_retention(
    engagement: DataFrame, seasons: DataFrame, params: Params
) -> DataFrame:
    """For each season, compute the share of the root season's starters who started it and all of its ancestors."""
    lineage = find_paths_to_root(
        seasons.selectExpr("season_id AS node", "follows_season_id AS parent")
    ).selectExpr(
        "node AS season_id",
        "chain",
        "element_at(chain, -1) AS root_season_id",
        "size(chain) - 1L AS generation",
    )
    starts = join_null_safe(
        filter_engaged_users(engagement, params),
        seasons.select("season_id", *SEASON_KEY),
        SEASON_KEY,
    )
    started_season_ids = F.collect_list("season_id").over(
        Window.partitionBy("user_id", "root_season_id")
    )
    counts = (
        starts.select("user_id", "season_id")
        .distinct()
        .join(lineage, "season_id")
        .withColumn("loyal", F.size(F.array_except("chain", started_season_ids)) == 0)
        .groupBy("season_id")
        .agg(F.count("*").alias("starters"), F.count_if("loyal").alias("loyal_users"))
    )
    # The root's loyal_users equals its starter count, and no descendant season can exceed it.
    root_starters = F.max("loyal_users").over(Window.partitionBy("root_season_id"))
    return (
        lineage.drop("chain")
        .join(counts, "season_id", "left")
        .fillna(0, ["starters", "loyal_users"])
        .withColumn("chain_retention", F.try_divide("loyal_users", root_starters))
    )
