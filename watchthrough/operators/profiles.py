"""Build viewer profiles, which summarize one viewer's activity for one season and window.

A profile groups the viewer's episodes into blocks of sixteen consecutive episode numbers. Each block
is a fixed-width aggregate, so Spark can partially aggregate in generated code before the shuffle.
Duplicates only increment counters, so a profile stays small even for a skewed key such as the unknown
user. Most seasons fit into one block. The fields are:

* ``block_starts``: the first episode number of each block that the viewer has rows in, ascending;
* ``engaged_rows``: the count of engaged rows, including duplicates and unnumbered episodes;
* ``running_rows``: the cumulative count of engaged rows at each episode number in those blocks;
* ``finished_bits``: a bitmask of finished episodes for each block.

For example, a viewer who engaged with episodes 1, 2 and 17 and finished only the first has the
block starts [0, 16], 3 engaged rows, the running rows [0, 1, 2, 2, ..., 2] followed by
[2, 3, 3, ..., 3], and the finished bits [0b10, 0].

Most viewers share a small number of distinct profiles. The ``*_patterns`` functions collapse users
with identical profiles within a group into one row with a ``viewers`` count, so that downstream
steps process one row per pattern instead of one per viewer.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.measures import as_flag, is_engaged, is_finished
from watchthrough.functions.relational import aggregate_by, collapse_identical_viewers
from watchthrough.functions.release import parse_episode_number
from watchthrough.params import Params
from watchthrough.schema import (
    PREMIERE,
    SEASON_KEY,
    VIEWER_COLUMNS,
    WINDOW_KEY,
    WINDOW_END,
)
from watchthrough.session import compute_task_count

VIEWER_KEY = (*SEASON_KEY, PREMIERE, *WINDOW_KEY, WINDOW_END, *VIEWER_COLUMNS)
VIEWER_GROUP = tuple(name for name in VIEWER_KEY if name != "user_id")
BLOCK_KEY = ("user_id", "audience", "start")

ENGAGED_FIELDS = ("engaged_rows", "running_rows")
FINISHED_FIELDS = ("finished_bits",)
ALL_FIELDS = ENGAGED_FIELDS + FINISHED_FIELDS

# Must be a power of two so that bit masks can split any signed 64-bit integer into a block start and an offset.
_BLOCK_SIZE = 16


class _FieldSpec(NamedTuple):
    """SQL expressions for a profile field: one aggregates a block's rows, the other merges a viewer's ``blocks``."""

    per_block: str
    combined: str


_FIELD_SPECS = {
    "engaged_rows": _FieldSpec(
        per_block="count_if(engaged)",
        combined="aggregate(blocks.engaged_rows, 0L, (total, rows) -> total + rows)",
    ),
    "running_rows": _FieldSpec(
        per_block=f"array({', '.join(f'count_if(engaged_slot <= {slot})' for slot in range(_BLOCK_SIZE))})",
        combined="""aggregate(slice(blocks.running_rows, 2, size(blocks)), blocks[0].running_rows,
            (earlier, block) -> earlier || transform(block, rows -> rows + element_at(earlier, -1)))""",
    ),
    "finished_bits": _FieldSpec(
        per_block="bit_or(shiftleft(1, finished_slot))", combined="blocks.finished_bits"
    ),
}


def build_viewer_profiles(engagement: DataFrame, params: Params) -> DataFrame:
    """Build one profile per viewer with all fields.

    Eagerly counts the input rows so that the number of sort tasks for a large input is fixed in the query plan.
    """
    spark = engagement.sparkSession
    blocks = aggregate_episode_blocks(engagement, params)
    num_partitions = compute_task_count(spark, engagement.count())
    if num_partitions > spark.sparkContext.defaultParallelism:
        blocks = blocks.repartition(num_partitions, "user_id", "audience")
    return _merge_blocks(_collect_blocks(blocks), ALL_FIELDS)


def count_viewing_patterns(
    engagement: DataFrame,
    params: Params,
    group_cols: Sequence[str] = VIEWER_GROUP,
    fields: Sequence[str] = ALL_FIELDS,
) -> DataFrame:
    """Count users per group and distinct profile. Selecting fewer ``fields`` yields fewer patterns."""
    return count_patterns_from_blocks(
        aggregate_episode_blocks(engagement, params, group_cols, fields), fields
    )


def count_patterns_from_blocks(
    blocks: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Count users per group and distinct profile from the output of ``aggregate_episode_blocks``."""
    return _merge_blocks(collapse_identical_viewers(_collect_blocks(blocks)), fields)


def count_depth_patterns(
    engagement: DataFrame, params: Params, group_cols: Sequence[str]
) -> DataFrame:
    """Count users per group and ``engaged_rows`` value, which requires no block aggregation."""
    engaged_rows = F.count_if(is_engaged(params.min_threshold_mins)).alias(
        "engaged_rows"
    )
    return collapse_identical_viewers(
        aggregate_by(engagement, ["user_id", *group_cols], engaged_rows)
    )


def finished_sql(episode_expr: str) -> str:
    """Return SQL that checks whether the viewer finished episode ``episode_expr``. May yield null instead of false."""
    return f"bit_get(get(finished_bits, {_block_index_sql(episode_expr)}), {_block_offset_sql(episode_expr)}) = 1"


def engaged_up_to_sql(episode_expr: str) -> str:
    """Return SQL for the count of engaged rows through episode ``episode_expr``. May yield null instead of 0.

    If the viewer has no rows in that episode's block, falls back to the last running count of the preceding block.
    """
    episode_index = f"{_block_index_sql(episode_expr)} * {_BLOCK_SIZE} + {_block_offset_sql(episode_expr)}"
    preceding_block_count = f"int(array_position(sort_array(block_starts || array({episode_expr})), {episode_expr}) - 1)"
    return f"get(running_rows, coalesce({episode_index}, {preceding_block_count} * {_BLOCK_SIZE} - 1))"


def viewer_episode_arrays(engagement: DataFrame, params: Params) -> DataFrame:
    """Format each viewer's rows as a comma-separated list of ``episode:engaged:finished`` entries, keeping duplicates.

    Identical entries are shuffled as a single row with a count and are only expanded in the final list.
    """
    engaged = is_engaged(params.min_threshold_mins)
    flags = as_flag(engaged), as_flag(is_finished(params.finish_pct_threshold))
    entry = F.concat_ws(":", F.coalesce("episode_number", F.lit("")), *flags)
    entry_counts = aggregate_by(
        engagement.withColumn("entry", entry),
        [*VIEWER_KEY, "entry"],
        F.count("*").alias("rows"),
        F.count_if(engaged).alias("engaged_rows"),
    )
    # Lead with a hash of the key to avoid most string comparisons during the sort.
    viewer_window = (
        Window.partitionBy(F.xxhash64(*VIEWER_KEY), *VIEWER_KEY)
        .orderBy("entry")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    repeated_entry = F.expr("repeat(entry || ',', int(rows - 1)) || entry")
    collected_entries = entry_counts.withColumns(
        {
            "texts": F.collect_list(repeated_entry).over(viewer_window),
            "entries": F.sum("rows").over(viewer_window),
            "engaged_entries": F.sum("engaged_rows").over(viewer_window),
            "first_entry": F.first("entry").over(viewer_window),
        }
    )
    return collected_entries.filter("entry = first_entry").select(
        *VIEWER_KEY,
        F.array_join("texts", ",").alias("episode_behavior"),
        "entries",
        "engaged_entries",
    )


def aggregate_episode_blocks(
    engagement: DataFrame,
    params: Params,
    group_cols: Sequence[str] = VIEWER_GROUP,
    fields: Sequence[str] = ALL_FIELDS,
) -> DataFrame:
    """Aggregate engagement into one ``block`` of counters per user, ``audience`` and ``start``. Supports streaming input.

    ``audience`` packs the grouping columns into a struct, which Spark copies, hashes and compares as a single value.
    """
    derived_cols = {
        "episode": parse_episode_number(),
        "engaged": is_engaged(params.min_threshold_mins),
        "finished": is_finished(params.finish_pct_threshold),
    }
    episode_slots = engagement.withColumns(derived_cols).selectExpr(
        "user_id",
        f"struct({', '.join(group_cols)}) AS audience",
        "engaged",
        f"coalesce({_block_start_sql('episode')}, 0) AS start",
        f"if(engaged, {_block_offset_sql('episode')}, NULL) AS engaged_slot",
        f"if(finished, {_block_offset_sql('episode')}, NULL) AS finished_slot",
    )
    block_fields_sql = ", ".join(
        f"{_FIELD_SPECS[field].per_block} AS {field}" for field in fields
    )
    return episode_slots.groupBy(*BLOCK_KEY).agg(
        F.expr(f"struct(start, {block_fields_sql}) AS block")
    )


def _collect_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per user and audience, with their ``blocks`` collected in ascending order."""
    viewer_key = ["user_id", "audience"]
    # A window function needs one sort, whereas a grouped collect_list needs two and gains nothing from partial aggregation.
    collected_blocks = blocks.withColumn(
        "blocks",
        F.sort_array(F.collect_list("block").over(Window.partitionBy(*viewer_key))),
    )
    return collected_blocks.filter("start = blocks[0].start").selectExpr(
        *viewer_key, "blocks"
    )


def _merge_blocks(collected_blocks: DataFrame, fields: Sequence[str]) -> DataFrame:
    merge_exprs = (f"{_FIELD_SPECS[field].combined} AS {field}" for field in fields)
    return collected_blocks.selectExpr(
        "audience.*",
        "* EXCEPT (audience, blocks)",
        "blocks.start AS block_starts",
        *merge_exprs,
    )


def _block_start_sql(episode_expr: str) -> str:
    return f"({episode_expr} & ~{_BLOCK_SIZE - 1})"


def _block_offset_sql(episode_expr: str) -> str:
    return f"int({episode_expr} & {_BLOCK_SIZE - 1})"


def _block_index_sql(episode_expr: str) -> str:
    """Return SQL for the zero-based index of the episode's block in the profile; null if the viewer has no rows in it."""
    return f"int(nullif(array_position(block_starts, {_block_start_sql(episode_expr)}), 0) - 1)"
