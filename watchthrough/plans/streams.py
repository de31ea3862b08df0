"""Plans that run the streaming jobs over all available input and return their persisted output."""

from pyspark.sql import DataFrame, SparkSession

from watchthrough.params import Params
from watchthrough.plans.inputs import AS_OF, load_params_with_rules
from watchthrough.schema import PLAYS
from watchthrough.sources.tables import Tables
from watchthrough.sources.workspace import new_temp_path
from watchthrough.streaming.audiences import (
    keep_hourly_audience,
    keep_next_episode,
    keep_survivorship,
)
from watchthrough.streaming.ingest import ingest_plays
from watchthrough.streaming.milestones import keep_episode_milestones
from watchthrough.streaming.rollup import keep_rollup
from watchthrough.streaming.sessions import keep_binge_sessions


def stream_rollup_refresh(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Refresh the rollup from the stream of engagement snapshots."""
    engagement_stream = Tables(spark, data_dir).stream("episode_engagement")
    return keep_rollup(
        engagement_stream,
        new_temp_path(spark, "stream"),
        load_params_with_rules(spark, data_dir, params),
    ).wait()


def stream_play_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated plays, both accepted and quarantined, with their status, date and season."""
    job = ingest_plays(*_prepare_play_stream_inputs(spark, data_dir))
    job.query.awaitTermination()
    accepted_df, quarantined_df = (
        table.read().select("play_id", "status", "play_date", "season_id")
        for table in job.tables
    )
    return accepted_df.union(quarantined_df)


def stream_survivorship(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Compute each season's survivorship curve from the play stream."""
    return keep_survivorship(
        *_prepare_play_stream_inputs(spark, data_dir), params
    ).wait()


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly audience and watch time per season, including updates from late-arriving plays."""
    return (
        keep_hourly_audience(*_prepare_play_stream_inputs(spark, data_dir))
        .wait()
        .drop("week")
    )


def stream_episode_milestones(
    spark: SparkSession, data_dir: str, params: Params = AS_OF
) -> DataFrame:
    """Return the plays in which each user first reached an episode's engaged and finished thresholds."""
    backlog_count = (
        spark.read.schema(PLAYS).parquet(Tables(spark, data_dir).path("plays")).count()
    )
    return (
        keep_episode_milestones(
            *_prepare_play_stream_inputs(spark, data_dir), params, backlog=backlog_count
        )
        .wait()
        .drop("day")
    )


def stream_binge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays by user and season, and report the episodes watched per session."""
    return (
        keep_binge_sessions(*_prepare_play_stream_inputs(spark, data_dir))
        .wait()
        .drop("episode_ids", "day")
    )


def stream_next_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who continue from each episode to the next within a day."""
    return keep_next_episode(*_prepare_play_stream_inputs(spark, data_dir)).wait()


def _prepare_play_stream_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    tables = Tables(spark, data_dir)
    return (
        tables.stream("plays"),
        tables.read("episodes"),
        new_temp_path(spark, "stream"),
    )
