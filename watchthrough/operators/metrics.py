"""Completion flags per viewer and position, and the counts and rates derived from them."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.operators.availability import (
    AVAILABLE,
    FINAL_EPISODE,
    FIRST_EPISODE,
    PENULTIMATE_EPISODE,
    ADJUSTED_TOTAL,
)
from watchthrough.operators.profiles import engaged_up_to_sql, finished_sql
from watchthrough.schema import POSITION

_MAX_LONG = 2**63 - 1

# Output column names of the twelve flags.
FINISHED_THIS = "watched_pct_threshold_of_this_ep"
STARTED = "watched_any_one_ep_time_threshold"
SURVIVED = "watched_at_least_x_eps_time_threshold"
SEQUENTIAL = "watched_all_eps_1_to_x_time_threshold"
NEARLY_COMPLETE = "watched_n_minus_1_eps_time_threshold"
NEARLY_CAUGHT_UP = "watched_n_minus_1_avail_eps_time_threshold"
COMPLETE = "watched_n_eps_time_threshold"
CAUGHT_UP = "watched_n_avail_eps_time_threshold"
FINISHED_PENULTIMATE = "watched_pct_threshold_penultimate"
FINISHED_AVAILABLE_PENULTIMATE = "watched_pct_threshold_avail_penultimate"
FINISHED_FINAL = "watched_pct_threshold_final"
FINISHED_AVAILABLE_FINAL = "watched_pct_threshold_avail_final"

# SQL predicates on a viewer profile joined to a position row, which supplies the availability columns
# and the `episode` at that rank. Completion requires an exact match with the total: a viewer who exceeds
# a binge cap, or has duplicate rows, is nearly complete but not complete.
FLAG_EXPRESSIONS = {
    FINISHED_THIS: finished_sql("episode"),
    STARTED: "engaged_rows >= 1",
    SURVIVED: f"engaged_rows >= {POSITION}",
    SEQUENTIAL: (
        f"engaged_rows >= {POSITION} AND {FIRST_EPISODE} IS NOT NULL AND {engaged_up_to_sql('number_at_position')} = {POSITION}"
    ),
    NEARLY_COMPLETE: f"engaged_rows >= {ADJUSTED_TOTAL} - 1",
    NEARLY_CAUGHT_UP: f"engaged_rows >= {AVAILABLE} - 1",
    COMPLETE: f"engaged_rows = {ADJUSTED_TOTAL}",
    CAUGHT_UP: f"engaged_rows = {AVAILABLE}",
    FINISHED_PENULTIMATE: finished_sql("intended_penultimate"),
    FINISHED_AVAILABLE_PENULTIMATE: finished_sql(PENULTIMATE_EPISODE),
    FINISHED_FINAL: finished_sql("intended_final"),
    FINISHED_AVAILABLE_FINAL: finished_sql(FINAL_EPISODE),
}

# Output column names of the four population counts.
FINISHERS = "cnt_users_episode_pct_threshold"
STARTERS = "cnt_users_any_ep_time_threshold"
SURVIVORS = "cnt_users_ge_threshold_eps_time"
SEQUENTIAL_VIEWERS = "cnt_users_all_eps_1_to_n_time"


class CountSpec(NamedTuple):
    """A count of viewers with ``flag`` set, optionally restricted to the population ``among``."""

    flag: str
    among: str | None = None


# The sixteen published counts, in column order.
COUNT_SPECS = {
    FINISHERS: CountSpec(FINISHED_THIS),
    STARTERS: CountSpec(STARTED),
    SURVIVORS: CountSpec(SURVIVED),
    SEQUENTIAL_VIEWERS: CountSpec(SEQUENTIAL),
    "cnt_users_nminus1_of_ge_n_eps_time": CountSpec(NEARLY_COMPLETE, SURVIVORS),
    "cnt_users_n_of_ge_n_eps_time": CountSpec(COMPLETE, SURVIVORS),
    "cnt_users_nminus1_of_all_1_to_n_time": CountSpec(
        NEARLY_COMPLETE, SEQUENTIAL_VIEWERS
    ),
    "cnt_users_n_of_all_1_to_n_time": CountSpec(COMPLETE, SEQUENTIAL_VIEWERS),
    "cnt_users_pct_threshold_penultimate_of_pct_x": CountSpec(
        FINISHED_PENULTIMATE, FINISHERS
    ),
    "cnt_users_pct_threshold_final_of_pct_x": CountSpec(FINISHED_FINAL, FINISHERS),
    "cnt_users_nminus1_avail_of_ge_n_eps_time": CountSpec(NEARLY_CAUGHT_UP, SURVIVORS),
    "cnt_users_n_avail_of_ge_n_eps_time": CountSpec(CAUGHT_UP, SURVIVORS),
    "cnt_users_nminus1_avail_of_all_1_to_n_time": CountSpec(
        NEARLY_CAUGHT_UP, SEQUENTIAL_VIEWERS
    ),
    "cnt_users_n_avail_of_all_1_to_n_time": CountSpec(CAUGHT_UP, SEQUENTIAL_VIEWERS),
    "cnt_users_pct_threshold_avail_penultimate_of_pct_x": CountSpec(
        FINISHED_AVAILABLE_PENULTIMATE, FINISHERS
    ),
    "cnt_users_pct_threshold_avail_final_of_pct_x": CountSpec(
        FINISHED_AVAILABLE_FINAL, FINISHERS
    ),
}

_RATE_NAMES = {
    FINISHERS: "episodic_completion_rate",
    SURVIVORS: "survivorship_x_of_any",
}


def viewer_flags(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` and the twelve flags, as 0 or 1, for each viewer and position."""
    return _with_target_episodes(grid).selectExpr(
        *keys,
        *(
            f"if({condition}, 1L, 0L) AS {flag}"
            for flag, condition in FLAG_EXPRESSIONS.items()
        ),
    )


def get_counts_for_flags(*flags: str) -> list[str]:
    """Return the names of the counts based on any of the given flags, in column order."""
    return [name for name, spec in COUNT_SPECS.items() if spec.flag in flags]


def count_viewers(
    grid: DataFrame,
    keys: Sequence[str],
    count_names: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and sum ``viewers`` into the named counts. Any ``extra_aggs`` columns precede the counts."""
    # Evaluate population membership once per row, and dependent flags only for members.
    populations = sorted({COUNT_SPECS[name].among or name for name in count_names})
    with_membership = _with_target_episodes(grid).selectExpr(
        "*",
        *(
            f"{FLAG_EXPRESSIONS[COUNT_SPECS[name].flag]} AS in_{name}"
            for name in populations
        ),
    )

    def build_count(name: str) -> Column:
        flag, population = COUNT_SPECS[name]
        condition = (
            f"in_{population} AND {FLAG_EXPRESSIONS[flag]}"
            if population
            else f"in_{name}"
        )
        return F.expr(f"sum(if({condition}, viewers, 0)) AS {name}")

    return with_membership.groupBy(*keys).agg(
        *extra_aggs, *map(build_count, count_names)
    )


def completion_rates(counts: DataFrame) -> DataFrame:
    """Add a rate for each count column, dividing by its population or, by default, by the starters.

    A zero denominator gives null. The episodic rate can exceed 1, because a very short episode can
    be finished without reaching the minutes threshold.
    """
    return counts.selectExpr("*", *build_rate_expressions(counts.columns))


def build_rate_expressions(columns: Collection[str]) -> list[str]:
    """Build the SQL expressions used by ``completion_rates`` for the counts in ``columns``."""
    return [
        f"try_divide({name}, {spec.among or STARTERS}) AS {_RATE_NAMES.get(name, name.replace('cnt_users_', 'rate_'))}"
        for name, spec in COUNT_SPECS.items()
        if name in columns and name != STARTERS
    ]


def _with_target_episodes(grid: DataFrame) -> DataFrame:
    """Add the episode numbers used by the flags, computed as overflow-safe offsets from the first episode."""
    return grid.selectExpr(
        "*",
        f"least({FIRST_EPISODE}, {_MAX_LONG} - ({POSITION} - 1)) + ({POSITION} - 1) AS number_at_position",
        f"try_add({FIRST_EPISODE}, {ADJUSTED_TOTAL} - 2) AS intended_penultimate",
        f"try_add({FIRST_EPISODE}, {ADJUSTED_TOTAL} - 1) AS intended_final",
    )
