"""Time bucketing and interval helpers for UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def period_index(timestamp_col: str, period_seconds: int) -> Column:
    """Return the index of the time bucket of length ``period_seconds`` that contains the timestamp."""
    return F.expr(f"CAST({timestamp_col} - {_ORIGIN} AS BIGINT) DIV {period_seconds}")


def hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(_ORIGIN) + F.make_dt_interval(
        hours=period_index(timestamp_col, HOUR).cast("int")
    )


def week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.col(timestamp_col).cast("date"), "week")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to a day-time interval."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")
