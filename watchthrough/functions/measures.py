"""Engagement measures and predicates derived from watch minutes and runtime.

NaN is treated as unknown, like null. Spark orders NaN above every number, so each predicate excludes
it explicitly. Predicates return null when the result is unknown, which filters and conditional
counts treat as false; ``as_flag`` converts a predicate to 0 or 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_MINUTES_COL = "episode_watch_minutes"
RUNTIME_COL = "episode_runtime_minutes"
PLATFORM_FLAG_COL = "episode_watch_75pct_flag"
PLATFORM_FLAG_PERCENT = 75

_WATCH_SHARE_SQL = f"try_divide({WATCH_MINUTES_COL}, {RUNTIME_COL})"


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("long")


def watch_minutes_or_null() -> Column:
    """Return minutes watched, replacing NaN with null."""
    return F.expr(f"nanvl({WATCH_MINUTES_COL}, NULL)")


def has_runtime() -> Column:
    """Check whether the runtime is a positive number. Never returns null."""
    return F.expr(
        f"{RUNTIME_COL} IS NOT NULL AND {RUNTIME_COL} > 0 AND NOT isnan({RUNTIME_COL})"
    )


def has_finite_runtime() -> Column:
    """Check whether the runtime is positive and finite."""
    return F.expr(f"{RUNTIME_COL} > 0 AND {RUNTIME_COL} < double('inf')")


def watch_share() -> Column:
    """Return the ratio of minutes watched to runtime, which can exceed 1 for rewatches."""
    return F.expr(_WATCH_SHARE_SQL)


def is_engaged(min_minutes: int) -> Column:
    """Check whether the viewer watched the episode for at least ``min_minutes``."""
    return F.expr(
        f"{WATCH_MINUTES_COL} >= {min_minutes:d} AND NOT isnan({WATCH_MINUTES_COL})"
    )


def is_finished(min_percent: int) -> Column:
    """Check whether the viewer watched at least ``min_percent`` of the episode.

    Without a valid runtime, fall back to the platform's flag, but only if its threshold equals ``min_percent``.
    """
    meets_threshold = F.expr(
        f"{_WATCH_SHARE_SQL} >= {min_percent:d} / 100 AND NOT isnan({_WATCH_SHARE_SQL})"
    )
    fallback = (
        F.expr(f"{PLATFORM_FLAG_COL} = 1")
        if min_percent == PLATFORM_FLAG_PERCENT
        else F.lit(False)
    )
    return F.when(has_runtime(), meets_threshold).otherwise(fallback)
