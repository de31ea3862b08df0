"""Within-episode retention and coverage metrics derived from playback intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.measures import RUNTIME_COL, has_finite_runtime
from watchthrough.functions.relational import explode_sequence
from watchthrough.functions.times import MINUTE
from watchthrough.operators.plays import get_distinct_plays, get_usable_plays
from watchthrough.params import Params


def within_episode_retention(plays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute the share of an episode's users who watched the start of each minute.

    Each interval emits +1 at its first minute mark and -1 after its last, so it produces two rows
    regardless of length. A running sum of these deltas per episode gives the retention curve.
    """
    intervals = _build_disjoint_intervals(
        get_usable_plays(plays, _get_episode_runtimes(episodes))
    )
    boundary_events = F.expr(
        f"""inline(array(
            named_struct('mark', ceil(new_from / {MINUTE}), 'step', 1, 'arrival', is_first),
            named_struct('mark', ceil(new_to / {MINUTE}), 'step', -1, 'arrival', false)))"""
    )
    by_minute = intervals.select("episode_id", RUNTIME_COL, boundary_events).groupBy(
        "episode_id", RUNTIME_COL, "mark"
    )
    deltas = by_minute.agg(
        F.sum("step").alias("step"), F.count_if("arrival").alias("arrivals")
    )

    episode_window = Window.partitionBy("episode_id")
    ordered_window = episode_window.orderBy("mark")
    running_totals = deltas.withColumns(
        {
            "level": F.sum("step").over(ordered_window),
            "episode_users": F.sum("arrivals").over(episode_window),
            "first_mark": F.when(F.row_number().over(ordered_window) == 1, 0).otherwise(
                F.col("mark")
            ),
            "last_mark": F.least(
                F.lead("mark").over(ordered_window), F.ceil(RUNTIME_COL)
            )
            - 1,
        }
    )
    watching_users = F.when(
        F.col("minute_mark") >= F.col("mark"), F.col("level")
    ).otherwise(0)
    return running_totals.withColumn(
        "minute_mark", explode_sequence(F.col("last_mark"), F.col("first_mark"))
    ).select(
        "episode_id",
        "minute_mark",
        watching_users.alias("watching_users"),
        "episode_users",
        (watching_users / F.col("episode_users")).alias("retention"),
    )


def compare_finishers_by_coverage(
    plays: DataFrame, episodes: DataFrame, params: Params
) -> DataFrame:
    """Compare finishers by total watch time and by distinct seconds watched, to measure the effect of rewatching."""
    intervals = _build_disjoint_intervals(
        get_distinct_plays(
            plays,
            _get_episode_runtimes(episodes),
            "start_offset_seconds",
            "watch_seconds",
        )
    )
    runtime_seconds = F.col(RUNTIME_COL) * MINUTE
    covered_seconds = F.least("new_to", runtime_seconds) - F.least(
        "new_from", runtime_seconds
    )
    user_totals = intervals.groupBy("user_id", "episode_id", RUNTIME_COL).agg(
        F.sum("watch_seconds").alias("summed"), F.sum(covered_seconds).alias("covered")
    )
    threshold_seconds = runtime_seconds * (params.finish_pct_threshold / 100)
    return user_totals.groupBy("episode_id").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("summed") >= threshold_seconds).alias("finishers_by_time"),
        F.count_if(F.col("covered") >= threshold_seconds).alias(
            "finishers_by_coverage"
        ),
        F.avg(F.col("covered") / runtime_seconds).alias("mean_coverage"),
    )


def _get_episode_runtimes(episodes: DataFrame) -> DataFrame:
    return episodes.filter(has_finite_runtime()).select("episode_id", RUNTIME_COL)


def _build_disjoint_intervals(plays: DataFrame) -> DataFrame:
    """Build disjoint, possibly empty watched intervals [``new_from``, ``new_to``) per user and episode.

    Plays with the same offset are merged first, so a user has at most one row per second of the
    episode when the rows are sorted. ``is_first`` marks one row per user and episode.
    """
    offset = F.least(
        F.greatest("start_offset_seconds", F.lit(0)),
        F.ceil(F.col(RUNTIME_COL) * MINUTE),
    )
    intervals = plays.groupBy(
        "user_id", "episode_id", RUNTIME_COL, offset.alias("offset")
    ).agg(
        F.sum("watch_seconds").alias("watch_seconds"),
        F.max(offset + F.col("watch_seconds")).alias("reach"),
    )
    preceding_window = (
        Window.partitionBy("user_id", "episode_id")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "seen_to", F.max("reach").over(preceding_window)
    ).withColumns(
        {
            "new_from": F.greatest("offset", "seen_to"),
            "new_to": F.greatest("reach", "seen_to"),
            "is_first": F.col("seen_to").isNull(),
        }
    )
