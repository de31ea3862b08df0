"""Validate and deduplicate source rows before the rollup."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.codebook import Codebook
from watchthrough.functions.measures import (
    WATCH_MINUTES_COL,
    PLATFORM_FLAG_COL,
    has_runtime,
    watch_minutes_or_null,
)
from watchthrough.functions.release import parse_episode_number, intended_total
from watchthrough.functions.text import is_blank
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    ENGAGEMENT,
    GRAIN,
    PREMIERE,
    SEASON_KEY,
    VIEWER_COLUMNS,
    WINDOW_END,
)

VALIDATION_CHECKS = (
    "missing_key",
    "bad_episode_number",
    "bad_total",
    "bad_minutes",
    "no_finish_basis",
)

_REQUIRED_COLUMNS = (
    "season_display_title",
    "series_display_title",
    PREMIERE,
    DAYS_SINCE_PREMIERE,
    WINDOW_END,
    "user_id",
)


def split_valid_and_invalid(engagement: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid, listing each invalid row's failed checks in ``faults``.

    A check that evaluates to null counts as failed.
    """
    checks = {
        "missing_key": F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
        ),
        "bad_episode_number": parse_episode_number().isNotNull(),
        "bad_total": intended_total().isNotNull() | is_blank("episodes_intended_total"),
        "bad_minutes": watch_minutes_or_null() >= 0,
        "no_finish_basis": has_runtime() | F.col(PLATFORM_FLAG_COL).isin(0, 1),
    }
    is_valid = reduce(and_, checks.values())
    failed_checks = F.array_remove(
        F.array(
            *(F.when(checks[name], "").otherwise(name) for name in VALIDATION_CHECKS)
        ),
        "",
    )
    return engagement.filter(is_valid), engagement.filter(
        ~is_valid.eqNullSafe(True)
    ).withColumn("faults", failed_checks)


def build_validation_report(valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count total rows, rejected rows and failures of each check per season."""
    rows = valid.select(*SEASON_KEY).unionByName(
        quarantined.select(*SEASON_KEY, "faults"), allowMissingColumns=True
    )
    return rows.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("total_rows"),
        F.count("faults").alias("rejected_rows"),
        *(
            F.count_if(F.array_contains("faults", name)).alias(name)
            for name in VALIDATION_CHECKS
        ),
    )


def dedupe_engagement(engagement: DataFrame) -> DataFrame:
    """Keep the row with the most minutes per grain key, adding ``source_rows`` and ``distinct_minutes``.

    Missing minutes rank last. Ties are broken by a hash of the other columns, so task retries are deterministic.

    Rows are pre-aggregated by grain key and minutes before the shuffle, so a task receives a key's
    distinct minutes values rather than all its duplicates. Rows are shuffled as the user, the minutes
    and two dictionary codes, and only the retained rows are decoded.
    """
    # Grouping by normalized minutes would lose NaN and signed zero, so encode those with the detail columns.
    rows = engagement.withColumn(
        "odd_minutes",
        F.expr(
            f"if(nanvl({WATCH_MINUTES_COL}, 0) = 0, string({WATCH_MINUTES_COL}), NULL)"
        ),
    )
    detail_columns = [
        name for name in ENGAGEMENT.names if name not in (*GRAIN, WATCH_MINUTES_COL)
    ]
    cell_codebook = Codebook(
        rows, [name for name in GRAIN if name != "user_id"], "cell"
    )
    detail_codebook = Codebook(rows, [*detail_columns, "odd_minutes"], "details")
    candidates = rows.groupBy(
        "user_id", cell_codebook.code, watch_minutes_or_null().alias("minutes")
    ).agg(F.max(detail_codebook.code).alias("details"), F.count("*").alias("rows"))
    # Sorting by cell first clusters identical strings, so the stored rows compress much better.
    rank_window = Window.partitionBy("cell", "user_id").orderBy(
        F.desc_nulls_last("minutes")
    )
    grain_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduped = candidates.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "source_rows": F.sum("rows").over(grain_window),
            "distinct_minutes": F.count("minutes").over(grain_window),
        }
    ).filter("place = 1")
    decoded = detail_codebook.decode(cell_codebook.decode(deduped))
    restored = decoded.withColumn(
        WATCH_MINUTES_COL, F.coalesce(F.col("odd_minutes").cast("double"), "minutes")
    )
    return restored.select(*ENGAGEMENT.names, "source_rows", "distinct_minutes")


def build_dedupe_report(deduped: DataFrame) -> DataFrame:
    """Report the retained minutes, source row count and number of distinct minutes values per grain key."""
    return deduped.select(
        *SEASON_KEY,
        DAYS_SINCE_PREMIERE,
        *VIEWER_COLUMNS,
        "episode_number",
        watch_minutes_or_null().alias(WATCH_MINUTES_COL),
        "source_rows",
        "distinct_minutes",
    )
