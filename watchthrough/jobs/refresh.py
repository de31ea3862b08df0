"""Jobs that rebuild, incrementally refresh and publish the rollup table."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchthrough.operators.changes import merge_changes, get_affected_titles
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.operators.metrics import COUNT_SPECS, build_rate_expressions
from watchthrough.operators.rollup import PREMIERE_DATE, TITLE_KEY, completion_rollup
from watchthrough.params import Params
from watchthrough.schema import PREMIERE, WINDOW_END
from watchthrough.session import tune_parallelism
from watchthrough.sources.parquet import collect_partition_values
from watchthrough.sources.store import StoredTable
from watchthrough.sources.workspace import materialize

log = logging.getLogger(__name__)

REFRESHED_ON = "refreshed_on"

_PUBLISHED_TITLE_KEYS = ["season_label", "series_name"]


def get_rollup_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the rollup table, partitioned by premiere date so that a refresh never rewrites older history."""
    return StoredTable(spark, target, partition_by=PREMIERE_DATE)


def filter_closed_windows(engagement: DataFrame, run_date: date) -> DataFrame:
    """Return the rows available as of ``run_date``: those whose window ended before that date."""
    return engagement.filter(F.col(WINDOW_END) < F.lit(run_date))


def rebuild_rollup(engagement: DataFrame, target: str, params: Params) -> StoredTable:
    """Overwrite the table with the rollup of the lookback range, discarding older premieres and the run history."""
    table = get_rollup_table(engagement.sparkSession, target)
    rollup = _add_refresh_date(
        table, _build_auto_sized_rollup(engagement, params), params
    )
    table.replace(rollup, progress=[params.run_date.isoformat()])
    return table


def refresh_rollup(
    engagement: DataFrame, target: str, params: Params, stamp: bool = False
) -> StoredTable:
    """Overwrite all partitions on or after the cutoff, removing premieres that are no longer in the source.

    The run date is committed atomically with the rows. With ``stamp``, a new table also gets a
    ``refreshed_on`` column, which every later job fills with its run date.
    """
    table = get_rollup_table(engagement.sparkSession, target)
    log.info(
        "run of %s: refreshing premieres from %s on", params.run_date, params.cutoff
    )
    rollup = _add_refresh_date(
        table, _build_auto_sized_rollup(engagement, params), params, stamp
    )
    completed_runs = sorted({*table.progress(default=[]), params.run_date.isoformat()})
    table.replace(
        rollup, lambda premiere: premiere >= params.cutoff.isoformat(), completed_runs
    )
    return table


def publish_rollup(
    spark: SparkSession,
    source: str,
    target: str,
    params: Params,
    rates: bool = False,
    location: str | None = None,
) -> None:
    """Refresh the rollup from the catalog table ``source``, and publish it as the view ``target``.

    The view exposes exactly the current rows, with the 39 rollup columns and, with ``rates``, the
    fifteen completion rates. It is replaced atomically after the new rows are written. Data files are
    stored in ``location``, which defaults to a subdirectory of the target database's location.
    """
    database, _, view_name = target.replace("`", "").lower().rpartition(".")
    if (
        spark.catalog.tableExists(target)
        and spark.catalog.getTable(target).tableType != "VIEW"
    ):
        raise FileExistsError(f"{target} is taken by a table or a temporary view")
    if location is None:
        location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{view_name}_files"
    refresh_rollup(spark.table(source), location, params).publish(
        target, build_rate_expressions(COUNT_SPECS) if rates else ()
    )


def catch_up(
    engagement: DataFrame, target: str, run_dates: Iterable[date], params: Params
) -> StoredTable:
    """Backfill ``run_dates`` in chronological order, refreshing from the rows available as of each date.

    Runs already recorded in the table are skipped, so a restart resumes from the interrupted run.
    """
    table = get_rollup_table(engagement.sparkSession, target)
    completed_dates = {date.fromisoformat(day) for day in table.progress(default=[])}
    pending_dates = sorted(set(run_dates) - completed_dates)
    if pending_dates and completed_dates and pending_dates[0] < max(completed_dates):
        raise ValueError(
            f"a run for {pending_dates[0]} would overwrite the newer rows of {max(completed_dates)}"
        )
    for run_date in pending_dates:
        refresh_rollup(
            filter_closed_windows(engagement, run_date),
            target,
            replace(params, run_date=run_date),
            stamp=True,
        )
    return table


def apply_changes(
    engagement: DataFrame, changes: DataFrame, target: str, params: Params
) -> StoredTable:
    """Apply ``changes`` to the stored rollup of ``engagement``, recomputing only the affected titles.

    Titles are recomputed from the source, so ``changes`` must include all of their corrections not yet in the source.
    """
    table = get_rollup_table(engagement.sparkSession, target)
    if not table.exists():
        raise FileNotFoundError(f"no stored rollup at {target}; refresh it first")
    titles = materialize(get_affected_titles(changes), "titles")
    corrected = corrected_rows(engagement, changes, titles, params)
    stored = table.read().filter(F.col(PREMIERE_DATE) >= F.lit(params.cutoff))
    stale = stored.join(
        titles.toDF(*_PUBLISHED_TITLE_KEYS), _PUBLISHED_TITLE_KEYS, "left_semi"
    )
    premieres = collect_partition_values(
        stale.select(PREMIERE_DATE).union(corrected.select(PREMIERE)), PREMIERE_DATE
    )
    replace_titles(
        table, titles, premieres, _build_auto_sized_rollup(corrected, params), params
    )
    return table


def corrected_rows(
    engagement: DataFrame, changes: DataFrame, titles: DataFrame, params: Params
) -> DataFrame:
    """Merge ``changes`` into the rows of ``titles``, and materialize the lookback range for repeated rollup scans."""
    merged = merge_changes(
        engagement.join(titles, list(TITLE_KEY), "left_semi"), changes
    )
    tune_parallelism(filter_to_lookback(engagement, params))
    return materialize(filter_to_lookback(merged, params), "corrected")


def apply_changes_to_lookback(
    engagement: DataFrame, changes: DataFrame, params: Params
) -> DataFrame:
    """Return the rollup input with ``changes`` applied. Only the affected titles are merged and materialized."""
    titles = materialize(get_affected_titles(changes), "titles")
    unaffected = filter_to_lookback(engagement, params).join(
        titles, list(TITLE_KEY), "left_anti"
    )
    return unaffected.unionByName(corrected_rows(engagement, changes, titles, params))


def replace_titles(
    table: StoredTable,
    titles: DataFrame,
    premieres: Collection[str],
    rollup: DataFrame,
    params: Params,
) -> None:
    """Replace the stored rows of ``titles`` with ``rollup``, rewriting only the partitions in ``premieres``."""
    partition_rows = table.read().filter(
        F.col(PREMIERE_DATE).cast("string").isin(*premieres)
    )
    unaffected = partition_rows.join(
        titles.toDF(*_PUBLISHED_TITLE_KEYS), _PUBLISHED_TITLE_KEYS, "left_anti"
    )
    table.replace(
        _add_refresh_date(table, rollup, params).unionByName(unaffected),
        lambda premiere: premiere in premieres,
    )


def _build_auto_sized_rollup(engagement: DataFrame, params: Params) -> DataFrame:
    """Build the rollup and tune the session's parallelism to the size of its input."""
    # Build the plan first so that schema errors are raised before any rows are counted.
    rollup = completion_rollup(engagement, params)
    tune_parallelism(filter_to_lookback(engagement, params))
    return rollup


def _add_refresh_date(
    table: StoredTable,
    rollup: DataFrame,
    params: Params,
    add_to_new_table: bool = False,
) -> DataFrame:
    has_column = REFRESHED_ON in table.columns() if table.exists() else add_to_new_table
    return (
        rollup.withColumn(REFRESHED_ON, F.lit(params.run_date))
        if has_column
        else rollup
    )
