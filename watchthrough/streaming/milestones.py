"""Episode milestones: the plays at which a user's watch time reaches the engaged and finished thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import create_empty_df
from watchthrough.functions.running import STRETCH_ROWS, with_earlier
from watchthrough.operators.plays import (
    seconds_to_engage,
    seconds_to_finish,
    get_usable_plays,
)
from watchthrough.params import Params
from watchthrough.sources.parquet import collect_partition_values
from watchthrough.sources.workspace import cached, materialize
from watchthrough.streaming.revisions import MergeOnReadTable
from watchthrough.streaming.runner import StreamJob, deduplicate_stream, start_job

_VIEWING_KEY = ["user_id", "episode_id"]
_PLAY_COLUMNS = [*_VIEWING_KEY, "play_id", "received_at"]
_SUMMARY_COLUMNS = ("plays", "last_day", "day_bits")
_DAY_BIT = "shiftleft(1L, unix_date(day) & 63)"
# One for deduplication, one for the play's aggregate and at most one for its viewing's aggregate.
_STATE_ROWS_PER_PLAY = 3


def keep_episode_milestones(
    plays: DataFrame,
    episodes: DataFrame,
    folder: str,
    params: Params,
    every: str | None = None,
    backlog: int = 0,
) -> StreamJob:
    """Maintain one row per user, episode and milestone in ``folder/milestones``, partitioned by received date.

    Watch time accumulates in ``received_at`` order, which may differ from file arrival order, so a later
    batch can move a milestone to an earlier play. To support this, ``folder/decisive_plays`` stores the
    plays up to a viewing's last milestone; rewatches after it are never stored. The streaming state tracks
    each viewing's total and active days, so a batch reads only the days on which its viewings have plays,
    starting from their earliest new play. Active days are encoded as the last day plus a bitmask over a
    64-day cycle. This encoding is fixed-width, so Spark can aggregate it without sorting the plays.

    ``backlog`` is the number of plays waiting to be processed, used to size the state of a new stream.
    """
    spark = plays.sparkSession
    received_date = F.col("received_at").cast("date")
    # Each new play appears in two output rows: its own, and its viewing's subtotal, which has a null play_id.
    updates = (
        deduplicate_stream(
            get_usable_plays(plays, episodes).select(*_PLAY_COLUMNS, "watch_seconds")
        )
        .withColumn("day", received_date)
        .groupingSets([_PLAY_COLUMNS, _VIEWING_KEY], *_PLAY_COLUMNS)
        .agg(
            F.sum("watch_seconds").alias("seconds"),
            F.count("*").alias("plays"),
            F.max("day").alias("last_day"),
            F.bit_or(F.expr(_DAY_BIT)).alias("day_bits"),
        )
        .withColumn("day", received_date)
    )
    thresholds = episodes.select(
        "episode_id", _milestone_thresholds(params).alias("goals")
    )
    empty_plays = create_empty_df(
        spark,
        updates.drop(*_SUMMARY_COLUMNS)
        .selectExpr("*", "seconds AS seconds_before")
        .schema,
    )
    decisive_table = MergeOnReadTable(
        spark, f"{folder}/decisive_plays", empty_plays.schema, _PLAY_COLUMNS, "day"
    )
    milestone_schema = _find_threshold_crossings(
        empty_plays.join(thresholds, "episode_id")
    ).schema
    milestones_table = MergeOnReadTable(
        spark,
        f"{folder}/milestones",
        milestone_schema,
        [*_VIEWING_KEY, "milestone"],
        "day",
    )

    def update_milestones(batch_df: DataFrame, batch_id: int) -> None:
        viewings = batch_df.groupBy(_VIEWING_KEY).agg(F.min("day").alias("since"))
        days_to_read = (
            _get_days_to_read(batch_df) if decisive_table.log.partitions() else set()
        )

        def read_affected_rows(table: MergeOnReadTable) -> DataFrame:
            stored_rows = table.read_before(
                batch_id, days_to_read, viewings.select(_VIEWING_KEY)
            )
            return (
                stored_rows.join(viewings, _VIEWING_KEY)
                .filter("day >= since")
                .drop("since")
            )

        stored_plays = read_affected_rows(decisive_table)
        running_totals = _with_prior_watch_seconds(batch_df, stored_plays).join(
            thresholds, "episode_id"
        )
        with cached(
            running_totals.filter(
                _starts_below_threshold("array_max(map_values(goals))")
            )
        ) as decisive_plays:
            milestones_table.revise(
                _find_threshold_crossings(decisive_plays),
                batch_id,
                replacing=read_affected_rows(milestones_table),
            )
            decisive_table.revise(
                decisive_plays.drop("goals"), batch_id, replacing=stored_plays
            )

    return start_job(
        updates,
        folder,
        [milestones_table, decisive_table],
        update_milestones,
        every,
        state_rows=backlog * _STATE_ROWS_PER_PLAY,
    )


def _milestone_thresholds(params: Params) -> Column:
    """Map each milestone to the watch seconds it requires for the row's episode, or null if it is unreachable."""
    threshold_seconds = F.array(
        F.lit(float(seconds_to_engage(params))),
        seconds_to_finish(params.finish_pct_threshold),
    )
    return F.map_from_arrays(F.lit(["engaged", "finished"]), threshold_seconds)


def _get_days_to_read(batch_df: DataFrame) -> set[str]:
    """Return the days on which the batch's viewings may have plays, starting from each one's earliest new play."""
    date_ranges = batch_df.groupBy(_VIEWING_KEY).agg(
        F.min("day").alias("since"),
        F.max("last_day").alias("last_day"),
        F.bit_or("day_bits").alias("day_bits"),
    )
    candidate_days = date_ranges.select(
        "day_bits", F.explode(F.sequence("since", "last_day")).alias("day")
    )
    return collect_partition_values(
        candidate_days.filter(f"day_bits & {_DAY_BIT} != 0"), "day"
    )


def _with_prior_watch_seconds(
    batch_df: DataFrame, stored_plays: DataFrame
) -> DataFrame:
    """Union the batch's plays with their viewings' recent ``stored_plays`` and compute the seconds watched before each.

    Earlier days contribute a starting offset: the seconds watched before the viewing's first play in
    ``stored_plays`` or, if there is none, its total as of the previous batch. Only skewed viewings are chunked.
    """
    batch_rows = batch_df.drop(*_SUMMARY_COLUMNS)
    skewed_keys = batch_df.filter(F.col("plays") > STRETCH_ROWS).select(_VIEWING_KEY)
    if skewed_keys.isEmpty():
        return _running_total_single_pass(batch_rows, stored_plays)
    skewed_viewings = materialize(skewed_keys, "overlong-viewings")
    regular_dfs, skewed_dfs = (
        [
            df.join(skewed_viewings, _VIEWING_KEY, how)
            for df in (batch_rows, stored_plays)
        ]
        for how in ("left_anti", "left_semi")
    )
    return _running_total_single_pass(*regular_dfs).unionByName(
        _running_total_chunked(*skewed_dfs)
    )


def _running_total_single_pass(
    batch_df: DataFrame, stored_plays: DataFrame
) -> DataFrame:
    """Compute ``_with_prior_watch_seconds`` with one shuffle and one sort, processing each viewing in a single task."""
    viewing_window = Window.partitionBy(_VIEWING_KEY).orderBy("received_at", "play_id")
    full_window = viewing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = viewing_window.rowsBetween(Window.unboundedPreceding, -1)
    total_before_batch = F.expr(
        "sum(CASE WHEN play_id IS NULL THEN seconds WHEN seconds_before IS NULL THEN -seconds END)"
    )
    offset = F.least(
        total_before_batch.over(full_window), F.min("seconds_before").over(full_window)
    )
    preceding_seconds = F.zeroifnull(
        F.expr("sum(if(play_id IS NULL, 0, seconds))").over(preceding_window)
    )
    timeline = batch_df.unionByName(stored_plays, allowMissingColumns=True).withColumn(
        "seconds_before", offset + preceding_seconds
    )
    return timeline.filter("play_id IS NOT NULL")


def _running_total_chunked(batch_df: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Compute ``_with_prior_watch_seconds`` with each viewing split across tasks and a leading offset row for earlier days."""
    totals_before_batch = batch_df.groupBy(_VIEWING_KEY).agg(
        F.expr("sum(if(play_id IS NULL, seconds, -seconds)) AS seconds_before")
    )
    offsets = (
        totals_before_batch.unionByName(
            stored_plays.select(totals_before_batch.columns)
        )
        .groupBy(_VIEWING_KEY)
        .agg(F.min("seconds_before").alias("seconds"))
    )
    timeline = with_earlier(
        batch_df.filter("play_id IS NOT NULL")
        .unionByName(stored_plays.drop("seconds_before"))
        .unionByName(offsets.filter("seconds > 0"), allowMissingColumns=True),
        keys=_VIEWING_KEY,
        order=[F.asc_nulls_first("received_at"), "play_id"],
        seconds_before=(F.sum, F.col("seconds")),
    )
    return timeline.filter("play_id IS NOT NULL").fillna(0, ["seconds_before"])


def _starts_below_threshold(threshold_expr: str) -> Column:
    """Check whether the play starts before the threshold is reached. True for the first play even if the threshold is zero."""
    return F.expr(f"seconds_before < {threshold_expr} OR seconds_before = 0")


def _find_threshold_crossings(decisive_plays: DataFrame) -> DataFrame:
    """Return one row per viewing and milestone, identifying the first play to reach its threshold."""
    return (
        decisive_plays.selectExpr(
            "*",
            "explode(goals) AS (milestone, goal)",
            "seconds_before + seconds AS total_seconds",
        )
        .filter(
            _starts_below_threshold("goal") & (F.col("total_seconds") >= F.col("goal"))
        )
        .selectExpr(
            *_VIEWING_KEY,
            "milestone",
            "play_id",
            "received_at AS reached_at",
            "total_seconds",
            "day",
        )
    )
