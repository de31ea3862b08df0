"""Streaming audience metrics computed from the play stream.

Each job derives monotonic facts from plays, such as "this user reached three episodes". Spark's
keyed state deduplicates and counts these facts, so the counts are exact regardless of arrival
order, and each micro-batch processes only the keys that it affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import explode_sequence
from watchthrough.functions.times import (
    DAY,
    MINUTE,
    hour_start,
    period_index,
    seconds_interval,
    week_start,
)
from watchthrough.operators.plays import (
    count_listed_episodes,
    filter_numbered_episodes,
    seconds_to_engage,
    get_usable_plays,
)
from watchthrough.params import Params
from watchthrough.schema import POSITION
from watchthrough.sources.store import StoredTable
from watchthrough.sources.workspace import materialize
from watchthrough.streaming.revisions import MergeOnReadTable
from watchthrough.streaming.runner import StreamJob, deduplicate_stream, start_job


def keep_hourly_audience(
    plays: DataFrame, episodes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain hourly plays, distinct users and watch minutes per season in ``folder/hours``, partitioned by week."""
    group_keys = ["season_id", "hour_start"]
    # Unpivot each play into a play row and a user row, so that one deduplication covers both.
    fact = F.expr("stack(2, true, play_id, watch_seconds, false, user_id, 0)").alias(
        "is_play", "id", "seconds"
    )
    facts = get_usable_plays(plays, episodes).select(
        "season_id", hour_start("started_at").alias("hour_start"), fact
    )
    hourly_audience = (
        deduplicate_stream(facts)
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_play").alias("play_count"),
            F.count_if(~F.col("is_play")).alias("users"),
            (F.sum("seconds") / MINUTE).alias("watch_minutes"),
        )
        .withColumn("week", week_start("hour_start"))
    )
    table = MergeOnReadTable(
        plays.sparkSession,
        f"{folder}/hours",
        hourly_audience.schema,
        group_keys,
        "week",
    )
    return start_job(hourly_audience, folder, [table], table.revise, every)


def keep_survivorship(
    plays: DataFrame,
    episodes: DataFrame,
    folder: str,
    params: Params,
    every: str | None = None,
) -> StreamJob:
    """Maintain each season's survivorship curve, covering all its listed episodes, in ``folder/curves``."""
    viewing_keys = ["user_id", "season_id", "episode_id"]
    engaged = (
        deduplicate_stream(
            get_usable_plays(plays, episodes).select(
                "play_id", *viewing_keys, "watch_seconds"
            )
        )
        .groupBy(*viewing_keys)
        .agg(F.sum("watch_seconds").alias("seconds"))
        .filter(F.col("seconds") >= seconds_to_engage(params))
    )
    depths = engaged.groupBy("user_id", "season_id").agg(
        F.size(F.collect_set("episode_id")).alias("depth")
    )
    reached_positions = depths.select(
        "user_id", "season_id", explode_sequence(F.col("depth")).alias(POSITION)
    ).dropDuplicates()
    survivor_counts = reached_positions.groupBy("season_id", POSITION).agg(
        F.count("*").alias("survivors")
    )

    episode_counts = count_listed_episodes(episodes)
    zero_counts = episode_counts.select(
        "season_id",
        explode_sequence(F.col("listed")).alias(POSITION),
        F.expr("0L AS survivors"),
    )
    table = StoredTable(plays.sparkSession, f"{folder}/curves").create(
        _build_survivorship_curves(zero_counts).schema
    )

    def write_curves(batch_df: DataFrame, _: int) -> None:
        table.replace(
            _build_survivorship_curves(
                batch_df.unionByName(table.read().select(batch_df.columns)).unionByName(
                    zero_counts
                )
            )
        )

    return start_job(survivor_counts, folder, [table], write_curves, every)


def keep_next_episode(
    plays: DataFrame, episodes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain per-episode counts of users who started a next episode within 24 hours in ``folder/continuation``.

    Avoids a self-join on plays by tracking four timestamps per user, episode and day: the episode's first
    and last start, a successor's last start on the same day, and a successor's first start on the next day.
    """
    # A play of a successor counts toward both its own day and the previous day.
    days_later = F.explode(
        F.when(F.col("is_successor"), F.lit([0, 1])).otherwise(F.lit([0]))
    )
    daily_starts = (
        get_usable_plays(
            plays, materialize(_map_episodes_to_subjects(episodes), "episode-roles")
        )
        .withColumn("days_later", days_later)
        .groupBy(
            "user_id",
            "subject_id",
            (period_index("started_at", DAY) - F.col("days_later")).alias("day"),
        )
        .agg(
            F.expr("min(if(is_successor, NULL, started_at)) AS first_start"),
            F.expr("max(if(is_successor, NULL, started_at)) AS last_start"),
            F.expr(
                "max(if(is_successor AND days_later = 0, started_at, NULL)) AS same_day"
            ),
            F.expr("min(if(days_later = 1, started_at, NULL)) AS next_day"),
        )
    )
    has_continued = (F.col("same_day") > F.col("first_start")) | (
        F.col("next_day") <= F.col("last_start") + seconds_interval(DAY)
    )
    fact = F.explode(
        F.when(has_continued, F.lit(["played", "continued"])).otherwise(
            F.lit(["played"])
        )
    )
    counts = (
        daily_starts.filter("first_start IS NOT NULL")
        .select("user_id", F.col("subject_id").alias("episode_id"), fact.alias("fact"))
        .dropDuplicates()
        .groupBy("episode_id")
        .agg(
            F.expr("count_if(fact = 'played') AS users"),
            F.expr("count_if(fact = 'continued') AS continued_users"),
        )
        .withColumn("continuation_rate", F.col("continued_users") / F.col("users"))
    )
    table = MergeOnReadTable(
        plays.sparkSession, f"{folder}/continuation", counts.schema, ["episode_id"]
    )
    return start_job(counts, folder, [table], table.revise, every)


def _build_survivorship_curves(survivor_counts: DataFrame) -> DataFrame:
    """Build curves for seasons with at least one starter. Survivor counts never decrease, so the maximum is the latest."""
    return (
        survivor_counts.repartition("season_id")
        .groupBy("season_id", POSITION)
        .agg(F.max("survivors").alias("survivors"))
        .withColumn(
            "starters", F.max("survivors").over(Window.partitionBy("season_id"))
        )
        .filter("starters > 0")
        .selectExpr(
            "season_id",
            POSITION,
            "starters",
            "survivors",
            "survivors / starters AS survivorship",
        )
    )


def _map_episodes_to_subjects(episodes: DataFrame) -> DataFrame:
    """Map each ``episode_id`` to every ``subject_id`` whose counts its plays affect: itself and its direct predecessors."""
    episode_rank = F.dense_rank().over(
        Window.partitionBy("season_id").orderBy("episode")
    )
    ranked_episodes = filter_numbered_episodes(episodes).withColumn(
        "step", episode_rank
    )
    subjects = ranked_episodes.selectExpr(
        "season_id", "step + 1 AS step", "episode_id AS subject_id"
    )
    role = F.expr("stack(2, subject_id, false, episode_id, true)").alias(
        "episode_id", "is_successor"
    )
    return (
        subjects.join(ranked_episodes, ["season_id", "step"])
        .select("subject_id", role)
        .distinct()
    )
