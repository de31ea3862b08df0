"""Validate play events and aggregate them by episode and season."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.measures import RUNTIME_COL, has_runtime
from watchthrough.functions.release import parse_episode_number
from watchthrough.functions.times import DAY, MINUTE, seconds_interval, seconds_between
from watchthrough.params import Params

UNUSABLE_STATUSES = ("incomplete", "unknown_episode")


def is_valid_play() -> Column:
    """Return whether a play has a user ID, a start time and a positive duration. Never null."""
    return F.expr(
        "user_id IS NOT NULL AND started_at IS NOT NULL AND watch_seconds IS NOT NULL AND watch_seconds > 0"
    )


def seconds_to_engage(params: Params) -> int:
    """Return the minimum watch time, in seconds, for a user to count as engaged with an episode."""
    return params.min_threshold_mins * MINUTE


def seconds_to_finish(percent: int) -> Column:
    """Return the minimum watch time, in seconds, to finish an episode, or null if it has no runtime."""
    return F.when(has_runtime(), F.col(RUNTIME_COL) * (percent * MINUTE / 100))


def filter_numbered_episodes(episodes: DataFrame) -> DataFrame:
    """Return catalogue episodes that have an integer episode number, parsed into ``episode``."""
    return episodes.select(
        "episode_id", "season_id", parse_episode_number().alias("episode")
    ).dropna(subset="episode")


def count_listed_episodes(episodes: DataFrame) -> DataFrame:
    """Count each season's catalogue episodes as ``listed``, including unreleased ones."""
    return episodes.groupBy("season_id").agg(F.count("*").alias("listed"))


def get_usable_plays(plays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Join valid plays to ``episodes``, dropping plays of unknown episodes. Duplicates are not removed."""
    return plays.filter(is_valid_play()).join(episodes, "episode_id")


def get_distinct_plays(
    plays: DataFrame, episodes: DataFrame, *columns: str
) -> DataFrame:
    """Like ``get_usable_plays``, but deduplicated, with plays pruned to the IDs and ``columns`` to reduce shuffle size."""
    projected_plays = plays.filter(is_valid_play()).select(
        "play_id", "user_id", "episode_id", *columns
    )
    return projected_plays.distinct().join(episodes, "episode_id")


def aggregate_episode_viewing(
    plays: DataFrame, episodes: DataFrame, params: Params, *episode_key: str
) -> DataFrame:
    """Aggregate plays by user, season and episode into an ``engaged`` flag and the first and last start times."""
    return (
        get_distinct_plays(plays, episodes, "started_at", "watch_seconds")
        .groupBy("user_id", "season_id", *episode_key)
        .agg(
            (F.sum("watch_seconds") >= seconds_to_engage(params)).alias("engaged"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )


def compute_engagement_times(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Compute ``first_start`` and ``engaged_at`` per user and episode, keeping the columns of ``episodes``.

    ``engaged_at`` is the start time of the play that brings cumulative watch time to the engagement
    threshold. It is null until the threshold is reached, and later plays do not change it.
    """
    play_order_window = Window.partitionBy("user_id", "episode_id").orderBy(
        "started_at", "play_id"
    )
    # Each play lasts at least one second, so only the first N plays matter for an N-second threshold.
    # Spark applies this limit before the shuffle.
    first_plays = (
        get_distinct_plays(plays, episodes, "started_at", "watch_seconds")
        .withColumn("place", F.row_number().over(play_order_window))
        .filter(F.col("place") <= max(seconds_to_engage(params), 1))
    )
    threshold_reached = F.sum("watch_seconds").over(
        play_order_window
    ) >= seconds_to_engage(params)
    return (
        first_plays.withColumn(
            "engaged_at", F.when(threshold_reached, F.col("started_at"))
        )
        .groupBy("user_id", *episodes.columns)
        .agg(
            F.min("started_at").alias("first_start"),
            F.min("engaged_at").alias("engaged_at"),
        )
    )


def get_season_starters(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Return each season's engaged users, flagged as ``completed`` if they engaged with every listed episode.

    ``duration`` is the number of seconds between the user's earliest and latest per-episode ``first_start``.
    """
    user_seasons = (
        aggregate_episode_viewing(plays, episodes, params, "episode_id")
        .groupBy("user_id", "season_id")
        .agg(
            F.count_if("engaged").alias("depth"),
            seconds_between(F.min("first_start"), F.max("first_start")).alias(
                "duration"
            ),
            F.min("first_start").alias("first_play"),
            F.max("last_start").alias("last_play"),
        )
    )
    starters = user_seasons.filter("depth > 0").join(
        count_listed_episodes(episodes), "season_id"
    )
    return starters.withColumn("completed", F.col("depth") == F.col("listed"))


def with_play_status(plays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Add ``season_id``, ``play_date`` and a ``status`` that classifies each play by validity and arrival time."""
    started_at = F.col("started_at")
    received_at = F.col("received_at")
    incomplete, unknown_episode = UNUSABLE_STATUSES
    status = (
        F.when(~is_valid_play(), incomplete)
        .when(F.col("season_id").isNull(), unknown_episode)
        .when(started_at > received_at, "clock_ahead")
        .when(received_at > started_at + seconds_interval(DAY), "late")
        .otherwise("on_time")
    )
    enriched_plays = plays.join(
        episodes.select("episode_id", "season_id"), "episode_id", "left"
    )
    return enriched_plays.select(
        *plays.columns,
        "season_id",
        status.alias("status"),
        started_at.cast("date").alias("play_date")
    )
