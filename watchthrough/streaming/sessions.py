"""Binge sessions: plays sessionized by user and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import create_empty_df
from watchthrough.functions.times import DAY, MINUTE, period_index, seconds_interval
from watchthrough.operators.plays import get_usable_plays
from watchthrough.sources.parquet import NULL_PARTITION
from watchthrough.sources.workspace import cached
from watchthrough.streaming.revisions import MergeOnReadTable
from watchthrough.streaming.runner import StreamJob, deduplicate_stream, start_job

SESSION_GAP = 30 * MINUTE

_SESSION_KEYS = ["user_id", "season_id"]


def keep_binge_sessions(
    plays: DataFrame, episodes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain all sessions, including open ones, in ``folder/sessions``, partitioned by start date.

    Spark's session windows are finalized at the watermark, but here a late play must still be able
    to merge two sessions. The stored sessions therefore act as the state: each batch reads the partitions
    around its plays, merges its users' sessions with those plays, and appends the result. The rare
    sessions longer than a day are stored in the null ``day`` partition, which every batch reads.
    """
    usable_plays = get_usable_plays(plays, episodes).select(
        "play_id", *_SESSION_KEYS, "episode_id", "started_at", "watch_seconds"
    )
    fragments = deduplicate_stream(usable_plays).select(
        *_SESSION_KEYS,
        F.col("started_at").alias("session_start"),
        (F.col("started_at") + seconds_interval(F.col("watch_seconds"))).alias(
            "session_end"
        ),
        F.expr("1L AS play_count"),
        F.col("watch_seconds").cast("long").alias("total_seconds"),
        F.array("episode_id").alias("episode_ids"),
    )
    session_schema = merge_fragments(
        create_empty_df(plays.sparkSession, fragments.schema)
    ).schema
    table = MergeOnReadTable(
        plays.sparkSession,
        f"{folder}/sessions",
        session_schema,
        [*_SESSION_KEYS, "session_start"],
        "day",
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        time_bounds = batch_df.groupBy(*_SESSION_KEYS).agg(
            (F.min("session_start") - seconds_interval(SESSION_GAP)).alias("after"),
            (F.max("session_end") + seconds_interval(SESSION_GAP)).alias("before"),
        )
        stored_sessions = table.read_before(
            batch_id,
            _find_candidate_partitions(batch_df, table.log.partitions()),
            time_bounds.select(_SESSION_KEYS),
        )
        candidate_sessions = stored_sessions.join(time_bounds, _SESSION_KEYS).filter(
            "session_end > after AND session_start < before"
        )
        with cached(
            merge_fragments(
                batch_df.unionByName(candidate_sessions.select(batch_df.columns))
            )
        ) as merged_sessions:
            table.revise(merged_sessions, batch_id, replacing=candidate_sessions)

    return start_job(fragments, folder, [table], upsert_sessions, every)


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge plays and partial sessions that are less than ``SESSION_GAP`` apart.

    Fragments that start in the same ``SESSION_GAP``-wide time bucket always belong to the same session.
    Pre-aggregating them leaves at most 48 rows per session key per day to sort, even for the most active account.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("play_count").alias("play_count"),
        F.sum("total_seconds").alias("total_seconds"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("episode_ids")))).alias(
            "episode_ids"
        ),
    ]
    time_buckets = fragments.groupBy(
        *_SESSION_KEYS, period_index("session_start", SESSION_GAP).alias("slot")
    ).agg(*agg_exprs)
    bucket_window = Window.partitionBy(*_SESSION_KEYS).orderBy("slot")
    max_prior_end = F.max("session_end").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        time_buckets.withColumn(
            "opens",
            F.col("session_start") >= max_prior_end + seconds_interval(SESSION_GAP),
        )
        .withColumn("session", F.count_if("opens").over(bucket_window))
        .groupBy(*_SESSION_KEYS, "session")
        .agg(*agg_exprs)
    )
    is_short = F.col("session_end") <= F.col("session_start") + seconds_interval(DAY)
    return sessions.select(
        *_SESSION_KEYS,
        "session_start",
        "session_end",
        "play_count",
        F.size("episode_ids").cast("long").alias("episode_count"),
        "total_seconds",
        "episode_ids",
        F.when(is_short, F.col("session_start").cast("date")).alias("day"),
    )


def _find_candidate_partitions(
    fragments: DataFrame, partitions: list[str]
) -> list[str]:
    """Return the ``partitions`` that may contain a session within ``SESSION_GAP`` of any fragment."""
    start_date = (
        (F.col("session_start") - seconds_interval(DAY + SESSION_GAP))
        .cast("date")
        .cast("string")
    )
    end_date = (
        (F.col("session_end") + seconds_interval(SESSION_GAP))
        .cast("date")
        .cast("string")
    )
    date_ranges = (
        fragments.groupBy(start_date).agg(F.max(end_date)).collect()
        if partitions
        else []
    )
    return [
        day
        for day in partitions
        if day == NULL_PARTITION
        or any(start <= day <= end for start, end in date_ranges)
    ]
