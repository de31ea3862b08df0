"""Reconcile delivered snapshots with snapshots built from the play log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.codebook import Codebook
from watchthrough.functions.measures import watch_minutes_or_null
from watchthrough.schema import DAYS_SINCE_PREMIERE, SEASON_KEY, SEGMENT_KEY
from watchthrough.sources.workspace import materialize

AGREEING, DIFFERING, DELIVERED_ONLY, LOGGED_ONLY = KINDS = (
    "agreeing",
    "differing",
    "delivered_only",
    "logged_only",
)

_COMPARISON_KEY = (*SEASON_KEY, DAYS_SINCE_PREMIERE, "user_id", "episode_number")
_MINUTES_COLUMNS = ("delivered_minutes", "logged_minutes")


def compare_feeds(
    delivered: DataFrame, logged: DataFrame, tolerance_minutes: float = 1.0
) -> DataFrame:
    """Compare both feeds' watch minutes per user, episode and window, and classify each result in ``kind``.

    Minutes are null where a feed has no matching record. The feeds may disagree on plan and platform,
    so minutes are summed across them. Delivered rows are deduplicated by taking the maximum minutes,
    and invalid values count as 0. Episode, plan and platform keys are encoded to reduce shuffle size.
    """

    def select_minutes(feed: DataFrame, minutes_col: str) -> DataFrame:
        minutes = F.greatest(watch_minutes_or_null(), F.lit(0.0))
        return feed.dropna(subset=["user_id", DAYS_SINCE_PREMIERE]).select(
            *_COMPARISON_KEY, *SEGMENT_KEY, minutes.alias(minutes_col)
        )

    delivered_minutes, logged_minutes = map(F.col, _MINUTES_COLUMNS)
    # Materialize the logged feed because it is read twice and may be expensive to compute.
    delivered = select_minutes(delivered, _MINUTES_COLUMNS[0])
    logged = materialize(select_minutes(logged, _MINUTES_COLUMNS[1]), "logged")
    episode_key = [*SEASON_KEY, "episode_number"]
    episode_codebook = Codebook(
        delivered.select(episode_key).union(logged.select(episode_key)),
        episode_key,
        "episode",
    )
    segment_codebook = Codebook(delivered, SEGMENT_KEY, "segment")
    encoded_key = ["user_id", episode_codebook.code, DAYS_SINCE_PREMIERE]
    deduplicated = (
        delivered.groupBy(*encoded_key, segment_codebook.code)
        .agg(F.max(_MINUTES_COLUMNS[0]).alias(_MINUTES_COLUMNS[0]))
        .drop("segment")
    )
    combined_feeds = deduplicated.unionByName(
        logged.select(*encoded_key, _MINUTES_COLUMNS[1]), allowMissingColumns=True
    )
    # Rows for the same user and episode are similar across windows, so co-locating them improves shuffle compression.
    totals = (
        combined_feeds.repartition("user_id", "episode")
        .groupBy("user_id", "episode", DAYS_SINCE_PREMIERE)
        .agg(
            *(F.sum(minutes_col).alias(minutes_col) for minutes_col in _MINUTES_COLUMNS)
        )
    )
    match_status = (
        F.when(logged_minutes.isNull(), DELIVERED_ONLY)
        .when(delivered_minutes.isNull(), LOGGED_ONLY)
        .when(
            F.round(F.abs(delivered_minutes - logged_minutes), 6) > tolerance_minutes,
            DIFFERING,
        )
        .otherwise(AGREEING)
    )
    return (
        episode_codebook.decode(totals)
        .select(*_COMPARISON_KEY, *_MINUTES_COLUMNS)
        .withColumn("kind", match_status)
    )


def summarize_feed_comparison(comparison: DataFrame) -> DataFrame:
    """Count records of each ``kind`` and sum each feed's minutes, per season and window."""
    return comparison.groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE).agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS),
        *(
            F.zeroifnull(F.sum(minutes_col)).alias(minutes_col)
            for minutes_col in _MINUTES_COLUMNS
        ),
    )
