"""Build the ordered funnel report and run data quality checks on the rollup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.running import with_earlier
from watchthrough.operators.metrics import (
    FINISHERS,
    SEQUENTIAL_VIEWERS,
    STARTERS,
    SURVIVORS,
    completion_rates,
)
from watchthrough.operators.rollup import CELL_KEY, COHORT_KEY, PREMIERE_DATE
from watchthrough.schema import POSITION, SEGMENT_KEY

REPORT_POSITION = "report_position"
REPORT_SORT_ORDER = (
    PREMIERE_DATE,
    *COHORT_KEY,
    "cohort_week_number",
    *SEGMENT_KEY,
    POSITION,
    "episode_number",
    "episode_title",
    FINISHERS,
    STARTERS,
    SURVIVORS,
)


def ordered_report(rollup: DataFrame) -> DataFrame:
    """Return funnel counts and rates with a 1-based row number in report order, avoiding a single-partition sort."""
    funnel = with_earlier(
        rollup.select(*REPORT_SORT_ORDER),
        keys=[],
        order=REPORT_SORT_ORDER,
        rows_before=(F.sum, F.lit(1)),
    )
    return completion_rates(
        funnel.select(
            (F.zeroifnull("rows_before") + 1).alias(REPORT_POSITION), *REPORT_SORT_ORDER
        )
    )


def audit_rollup_cells(rollup: DataFrame) -> DataFrame:
    """Count the cells (platform, plan and position) that fail each data quality check, per season and window.

    The checks cover issues that would distort a dashboard:

    * ``repeated``: multiple rows, caused by conflicting metadata or episode spellings, which a sum would double-count;
    * ``unnamed``: no episode number, and therefore no finishers;
    * ``overfinished``: more finishers than starters;
    * ``rising``: more sequential viewers than at the previous position.
    """
    cells = rollup.groupBy(*CELL_KEY).agg(
        (F.count("*") > 1).alias("repeated"),
        (F.count("episode_number") == 0).alias("unnamed"),
        F.bool_or(F.col(FINISHERS) > F.col(STARTERS)).alias("overfinished"),
        F.max(SEQUENTIAL_VIEWERS).alias("sequential"),
    )
    funnel_window = Window.partitionBy(*COHORT_KEY, *SEGMENT_KEY).orderBy(POSITION)
    checks = ("repeated", "unnamed", "overfinished", "rising")
    return (
        cells.withColumn(
            "rising", F.col("sequential") > F.lag("sequential").over(funnel_window)
        )
        .groupBy(*COHORT_KEY)
        .agg(
            F.count("*").alias("cells"),
            *(F.count_if(check).alias(f"{check}_cells") for check in checks),
        )
    )
