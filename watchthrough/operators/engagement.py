"""Row-level transformations of the engagement table: lookback filtering, release dates and viewing flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.measures import as_flag, is_engaged, is_finished
from watchthrough.functions.release import parse_episode_number, release_date
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, PREMIERE


def filter_to_lookback(engagement: DataFrame, params: Params) -> DataFrame:
    """Keep seasons that premiered on or after the cutoff. Comparing to a literal enables predicate pushdown."""
    return engagement.filter(F.col(PREMIERE) >= F.lit(params.cutoff))


def with_normalized_episode_date(engagement: DataFrame, params: Params) -> DataFrame:
    """Add ``normalized_episode_dt``, the episode's effective release date."""
    return engagement.withColumn("normalized_episode_dt", release_date(params))


def with_engaged_flag(engagement: DataFrame, params: Params) -> DataFrame:
    """Add ``ep_threshold_met``: 1 if the row meets the minutes threshold."""
    return engagement.withColumn(
        "ep_threshold_met", as_flag(is_engaged(params.min_threshold_mins))
    )


def with_finished_flag(engagement: DataFrame, params: Params) -> DataFrame:
    """Add ``ep_pct_threshold_met``: 1 if the percentage of runtime watched meets the finish threshold."""
    return engagement.withColumn(
        "ep_pct_threshold_met", as_flag(is_finished(params.finish_pct_threshold))
    )


def filter_engaged_users(engagement: DataFrame, params: Params) -> DataFrame:
    """Keep engaged rows with a non-null ``user_id``."""
    return engagement.filter(
        F.col("user_id").isNotNull() & is_engaged(params.min_threshold_mins)
    )


def filter_engaged_episodes(engagement: DataFrame, params: Params) -> DataFrame:
    """Keep engaged rows with a non-null user, window and episode number, adding the parsed number as ``episode``."""
    numbered = filter_engaged_users(engagement, params).withColumn(
        "episode", parse_episode_number()
    )
    return numbered.filter(
        F.col(DAYS_SINCE_PREMIERE).isNotNull() & F.col("episode").isNotNull()
    )
