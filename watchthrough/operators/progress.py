"""Measure user progress through a season's episodes across plans and platforms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import (
    episode_bit_mask,
    count_viewers_by_episode_set,
    episode_word_index,
    build_episode_bitsets,
    union_cardinality,
    decode_bitset_word,
)
from watchthrough.functions.cooccurrence import count_co_occurrences
from watchthrough.functions.measures import is_engaged, is_finished
from watchthrough.functions.relational import (
    join_null_safe,
    collapse_identical_viewers,
    sum_if,
)
from watchthrough.functions.release import parse_episode_number
from watchthrough.operators.availability import (
    AVAILABLE,
    ADJUSTED_TOTAL,
    get_season_lengths,
    get_series_windows,
    with_season_length,
)
from watchthrough.operators.engagement import filter_engaged_episodes
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    SEASON_KEY,
    SEGMENT_KEY,
    VIEWER_COLUMNS,
)
from watchthrough.sources.workspace import materialize


def user_season_progress(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute engaged episode count, longest consecutive run, and days to start and complete, per user and season."""
    user_key = ["user_id", *SEASON_KEY]
    bitsets = build_episode_bitsets(
        filter_engaged_episodes(engagement, params), [*user_key, DAYS_SINCE_PREMIERE]
    )
    bitsets_with_length = join_null_safe(
        bitsets,
        materialize(get_season_lengths(engagement, params), "season-lengths"),
        SEASON_KEY,
    )
    depth = F.sum(F.bit_count("bits")).over(
        Window.partitionBy(*user_key).orderBy(DAYS_SINCE_PREMIERE).rangeBetween(0, 0)
    )
    merged_bitsets = (
        bitsets_with_length.withColumn(
            "completed_days",
            F.when(depth >= F.col(ADJUSTED_TOTAL), F.col(DAYS_SINCE_PREMIERE)),
        )
        .groupBy(*user_key, "word")
        .agg(
            F.bit_or("bits").alias("bits"),
            F.min(DAYS_SINCE_PREMIERE).alias(DAYS_SINCE_PREMIERE),
            F.min("completed_days").alias("completed_days"),
        )
    )
    user_progress = merged_bitsets.groupBy(*user_key).agg(
        F.sort_array(F.flatten(F.collect_list(decode_bitset_word()))).alias("episodes"),
        F.min(DAYS_SINCE_PREMIERE).alias("started_days"),
        F.min("completed_days").alias("completed_days"),
    )
    # Gaps and islands: pair the n-th start of a run of consecutive episodes with the n-th end.
    longest_run = """array_max(zip_with(
        filter(episodes, (number, index) -> index = 0 OR episodes[index - 1] + 1 < number),
        filter(episodes, (number, index) -> index = size(episodes) - 1 OR number + 1 < episodes[index + 1]),
        (opening, closing) -> closing - opening + 1))"""
    return user_progress.select(
        *SEASON_KEY,
        "user_id",
        F.size("episodes").cast("long").alias("episodes_engaged"),
        F.array_max("episodes").alias("highest_episode"),
        F.expr(longest_run).alias("longest_run"),
        "started_days",
        "completed_days",
    )


def find_stalled_viewers(engagement: DataFrame, params: Params) -> DataFrame:
    """Find users who have available episodes left but engaged with no new ones between the season's last two windows."""
    season_window = Window.partitionBy(*SEASON_KEY).orderBy(DAYS_SINCE_PREMIERE)
    last_two_windows = (
        get_series_windows(
            engagement.filter(F.col(DAYS_SINCE_PREMIERE).isNotNull()), params
        )
        .withColumns(
            {
                "previous_days": F.lag(DAYS_SINCE_PREMIERE).over(season_window),
                "next_days": F.lead(DAYS_SINCE_PREMIERE).over(season_window),
            }
        )
        .filter("previous_days IS NOT NULL AND next_days IS NULL")
        .select(
            *SEASON_KEY,
            AVAILABLE,
            "previous_days",
            F.col(DAYS_SINCE_PREMIERE).alias("latest_days"),
        )
    )
    engaged_episodes = join_null_safe(
        filter_engaged_episodes(engagement, params),
        materialize(last_two_windows, "last-windows"),
        SEASON_KEY,
    )
    user_key = ["user_id", *SEASON_KEY, "latest_days", AVAILABLE]
    is_previous = F.col(DAYS_SINCE_PREMIERE) == F.col("previous_days")
    is_latest = F.col(DAYS_SINCE_PREMIERE) == F.col("latest_days")
    return (
        build_episode_bitsets(
            engaged_episodes.filter(is_previous | is_latest),
            user_key,
            previous_bits=is_previous,
        )
        .groupBy(*user_key)
        .agg(
            F.expr("sum(bit_count(bits)) AS depth"),
            F.expr("bool_and(bits = previous_bits) AS stalled"),
        )
        .filter(f"stalled AND depth < {AVAILABLE}")
        .select(
            *SEASON_KEY,
            "user_id",
            F.col("latest_days").alias(DAYS_SINCE_PREMIERE),
            F.col("depth").alias("episodes_engaged"),
            (F.col(AVAILABLE) - F.col("depth")).alias("episodes_behind"),
        )
    )


def split_viewer_impact(engagement: DataFrame, params: Params) -> DataFrame:
    """Count users split into multiple viewers by a mid-season plan or platform change, and the completions missed as a result."""
    user_key = ["user_id", *SEASON_KEY, DAYS_SINCE_PREMIERE]
    bitsets = build_episode_bitsets(
        filter_engaged_episodes(engagement, params), [*user_key, *SEGMENT_KEY]
    )
    # Each user has few bitset words, so collect them with one sort. Chained aggregations would each build a hash table.
    user_bitsets = (
        bitsets.select(
            *user_key,
            F.struct(F.struct(*SEGMENT_KEY).alias("segment"), "word", "bits").alias(
                "own"
            ),
        )
        .withColumn("words", F.collect_list("own").over(Window.partitionBy(*user_key)))
        .filter("own <=> words[0]")
    )
    max_segment_depth = F.expr(
        """array_max(transform(array_distinct(words.segment), segment ->
        aggregate(words, 0, (depth, item) -> depth + if(item.segment <=> segment, bit_count(item.bits), 0))))"""
    )
    is_single_word = F.size("words") == 1
    word_depth = F.bit_count("own.bits")
    user_depths = user_bitsets.select(
        *user_key,
        F.when(is_single_word, word_depth)
        .otherwise(union_cardinality("words"))
        .alias("together"),
        F.when(is_single_word, word_depth).otherwise(max_segment_depth).alias("alone"),
        F.when(is_single_word, 1)
        .otherwise(F.size(F.array_distinct("words.segment")))
        .alias("parts"),
    )
    is_complete = F.col("together") >= F.col(ADJUSTED_TOTAL)
    return (
        with_season_length(
            collapse_identical_viewers(user_depths).withColumnRenamed(
                "viewers", "alike"
            ),
            engagement,
            params,
        )
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
        .agg(
            F.sum("alike").alias("users"),
            F.sum(F.col("alike") * F.col("parts")).alias("viewers"),
            sum_if(F.col("parts") > 1, "alike").alias("split_users"),
            sum_if(is_complete, "alike").alias("user_completers"),
            sum_if(
                is_complete & (F.col("alone") < F.col(ADJUSTED_TOTAL)), "alike"
            ).alias("hidden_completers"),
        )
    )


def repeated_row_impact(engagement: DataFrame, params: Params) -> DataFrame:
    """Measure how duplicate and unnumbered rows distort completer counts, since the rollup counts rows rather than episodes.

    Inflated viewers have more engaged rows than distinct episodes. False completers match the season
    length only by row count, and missed completers only by distinct episode count.
    """
    viewer_key = [*VIEWER_COLUMNS, *SEASON_KEY, DAYS_SINCE_PREMIERE]
    counts_per_word = (
        engagement.filter(is_engaged(params.min_threshold_mins))
        .withColumn("episode", parse_episode_number())
        .groupBy(*viewer_key, episode_word_index())
        .agg(
            F.count("*").alias("rows"),
            F.zeroifnull(F.bit_count(F.bit_or(episode_bit_mask()))).alias("depth"),
        )
    )
    counts_per_viewer = counts_per_word.groupBy(*viewer_key).agg(
        F.sum("rows").alias("rows"), F.sum("depth").alias("depth")
    )
    complete_by_rows = F.col("rows") == F.col(ADJUSTED_TOTAL)
    complete_by_episodes = F.col("depth") == F.col(ADJUSTED_TOTAL)
    return (
        with_season_length(
            collapse_identical_viewers(counts_per_viewer.drop(*SEGMENT_KEY)),
            engagement,
            params,
        )
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE)
        .agg(
            F.sum("viewers").alias("starters"),
            sum_if(F.col("rows") > F.col("depth"), "viewers").alias("inflated_viewers"),
            sum_if(complete_by_rows, "viewers").alias("counted_completers"),
            sum_if(complete_by_rows & ~complete_by_episodes, "viewers").alias(
                "false_completers"
            ),
            sum_if(complete_by_episodes & ~complete_by_rows, "viewers").alias(
                "missed_completers"
            ),
        )
    )


def episode_dropoff(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the share of remaining users who drop off at each episode, in each season's latest window.

    ``is_worst`` flags the highest drop-off rate, excluding the last watched episode, where the rate is always 100%.
    """
    engaged_episodes = filter_engaged_episodes(engagement, params)
    latest_windows = materialize(
        engaged_episodes.groupBy(*SEASON_KEY).agg(
            F.max(DAYS_SINCE_PREMIERE).alias(DAYS_SINCE_PREMIERE)
        ),
        "latest-windows",
    )
    cohort_key = [*SEASON_KEY, DAYS_SINCE_PREMIERE]
    bitsets = build_episode_bitsets(
        join_null_safe(engaged_episodes, latest_windows, cohort_key, "left_semi"),
        ["user_id", *cohort_key],
    )
    dropoff_counts = (
        count_viewers_by_episode_set(bitsets, cohort_key)
        .select(
            *cohort_key,
            "viewers",
            F.array_max("episodes").alias("stop"),
            F.explode("episodes").alias("episode"),
        )
        .groupBy(*cohort_key, "episode")
        .agg(sum_if(F.col("episode") == F.col("stop"), "viewers").alias("stopped"))
    )
    season_window = Window.partitionBy(*SEASON_KEY)
    dropoff_rates = dropoff_counts.withColumn(
        "reached", F.sum("stopped").over(season_window.orderBy(F.desc("episode")))
    ).select(
        *SEASON_KEY,
        "episode",
        DAYS_SINCE_PREMIERE,
        "reached",
        "stopped",
        (F.col("stopped") / F.col("reached")).alias("stop_rate"),
    )
    is_last_episode = F.col("stopped") == F.col("reached")
    is_max_dropoff = (
        F.row_number().over(
            season_window.orderBy(is_last_episode, F.desc("stop_rate"), "episode")
        )
        == 1
    )
    return dropoff_rates.withColumn("is_worst", is_max_dropoff & ~is_last_episode)


def episode_viewing_patterns(
    engagement: DataFrame, params: Params, top_n: int = 10
) -> DataFrame:
    """Return each season's ``top_n`` most common sets of engaged episodes, flagging those that skip one others watched."""
    bitsets = build_episode_bitsets(
        filter_engaged_episodes(engagement, params), ["user_id", *SEASON_KEY]
    )
    patterns = materialize(
        count_viewers_by_episode_set(bitsets, SEASON_KEY), "patterns"
    )
    season_stats = (
        patterns.select(
            *SEASON_KEY, "viewers", F.posexplode("episodes").alias("index", "episode")
        )
        .groupBy(*SEASON_KEY)
        .agg(
            sum_if(F.col("index") == 0, "viewers").alias("audience"),
            F.sort_array(F.collect_set("episode")).alias("seen"),
        )
    )
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(F.desc("viewers"), "pattern")
    top_patterns = (
        patterns.withColumn(
            "pattern", F.array_join(F.col("episodes").cast("array<string>"), ",")
        )
        .withColumn("pattern_rank", F.row_number().over(rank_window))
        .filter(F.col("pattern_rank") <= top_n)
    )
    return join_null_safe(top_patterns, season_stats, SEASON_KEY).select(
        *SEASON_KEY,
        F.col("pattern_rank").cast("long"),
        "pattern",
        F.col("viewers").alias("users"),
        (F.col("viewers") / F.col("audience")).alias("user_share"),
        (F.array_position("seen", F.array_max("episodes")) > F.size("episodes")).alias(
            "has_skip"
        ),
    )


def episode_pair_conversion(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute the share of each episode's finishers who also finished each later episode."""
    finished_episodes = engagement.filter(
        F.col("user_id").isNotNull() & is_finished(params.finish_pct_threshold)
    )
    bitsets = build_episode_bitsets(
        finished_episodes.withColumn("episode", parse_episode_number()),
        ["user_id", *SEASON_KEY],
    )
    pair_counts = count_co_occurrences(
        count_viewers_by_episode_set(bitsets, SEASON_KEY), "episodes", SEASON_KEY
    ).filter("item <= other")
    counts_per_episode = (
        pair_counts.repartition(*SEASON_KEY)
        .groupBy(*SEASON_KEY, F.col("item").alias("from_episode"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("other", "viewers"))).alias(
                "shared"
            )
        )
    )
    later_episodes_window = (
        Window.partitionBy(*SEASON_KEY)
        .orderBy(F.desc("from_episode"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_later_episodes = counts_per_episode.withColumn(
        "later_episodes", F.collect_list("from_episode").over(later_episodes_window)
    )
    return with_later_episodes.withColumn(
        "to_episode", F.explode("later_episodes")
    ).selectExpr(
        *SEASON_KEY,
        "from_episode",
        "to_episode",
        "shared[from_episode] AS from_finishers",
        "coalesce(shared[to_episode], 0) AS both_finishers",
        "both_finishers / from_finishers AS conversion_rate",
    )
