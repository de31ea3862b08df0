"""Incrementally update the stored rollup as engagement snapshots arrive.

A single row can change a season's titles, ranks or availability, and therefore all its rollup rows.
To avoid rereading source rows, the streaming state holds running aggregates, and each batch writes
the ones that it changed:

* ``blocks``: each viewer's counters, partitioned by window end;
* ``catalogue``: the user count for each episode title variant, and the distinct metadata and dates
  used to infer availability.

Viewers in the windows affected by a batch are then reaggregated into ``patterns``. The rollup of each affected
title is rebuilt from its patterns and catalogue, which scale with distinct viewing patterns, not audience size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.relational import create_empty_df
from watchthrough.jobs.refresh import replace_titles, get_rollup_table
from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.operators.profiles import (
    BLOCK_KEY,
    VIEWER_GROUP,
    count_patterns_from_blocks,
    aggregate_episode_blocks,
)
from watchthrough.operators.rollup import ROLLUP_SCHEMA, TITLE_KEY, assemble_rollup
from watchthrough.operators.spine import SPINE_INPUTS, build_threshold_spine
from watchthrough.operators.titles import (
    TITLE_VARIANT_KEY,
    filter_to_title_platform,
    build_catalogue_from_audience,
)
from watchthrough.params import Params
from watchthrough.schema import ENGAGEMENT, PREMIERE, WINDOW_END, enforce_schema
from watchthrough.sources.parquet import AppendOnlyTable, collect_partition_values
from watchthrough.sources.workspace import materialize
from watchthrough.streaming.revisions import MergeOnReadTable
from watchthrough.streaming.runner import StreamJob, deduplicate_stream, start_job


def keep_rollup(
    engagement: DataFrame, folder: str, params: Params, every: str | None = None
) -> StreamJob:
    """Maintain the rollup of all rows seen so far in ``folder/rollup``, with its intermediate tables alongside it."""
    spark = engagement.sparkSession
    recent_engagement = filter_to_lookback(
        enforce_schema(engagement, ENGAGEMENT, "engagement"), params
    )
    block_updates, catalogue_updates = aggregate_episode_blocks(
        recent_engagement, params
    ), _build_catalogue_stream(recent_engagement, params)
    block_updates = block_updates.withColumn(
        "window_end", F.col(f"audience.{WINDOW_END}")
    )

    blocks_table = MergeOnReadTable(
        spark, f"{folder}/blocks", block_updates.schema, BLOCK_KEY, "window_end"
    )
    catalogue_table = MergeOnReadTable(
        spark,
        f"{folder}/catalogue",
        catalogue_updates.schema,
        ["spelling", "episode"],
        "title_id",
    )
    pattern_schema = _build_batch_patterns(
        create_empty_df(spark, block_updates.schema), 0
    ).schema
    patterns_table = AppendOnlyTable(
        spark, f"{folder}/patterns", pattern_schema, "title_id"
    )
    rollup_table = get_rollup_table(spark, f"{folder}/rollup").create(ROLLUP_SCHEMA)

    def update_rollup(batch_df: DataFrame, batch_id: int) -> None:
        changed_blocks = batch_df.filter("audience IS NOT NULL").select(
            block_updates.columns
        )
        blocks_table.revise(changed_blocks, batch_id)
        catalogue_table.revise(
            batch_df.filter("audience IS NULL").select(catalogue_updates.columns),
            batch_id,
        )

        audience_keys = materialize(
            changed_blocks.select("audience").distinct(), "audiences"
        )
        affected_audiences = audience_keys.select("audience.*").withColumn(
            "title_id", _title_id()
        )
        viewer_blocks = blocks_table.read_before(
            batch_id + 1,
            collect_partition_values(affected_audiences, WINDOW_END),
            audience_keys,
        )
        patterns_table.append(_build_batch_patterns(viewer_blocks, batch_id))

        title_ids = collect_partition_values(affected_audiences, "title_id")
        catalogue = materialize(
            catalogue_table.read_before(
                batch_id + 1, title_ids, affected_audiences.select("title_id")
            ),
            "catalogue",
        )
        episodes = catalogue.filter("episode IS NOT NULL").select("episode.*")
        title_variants = catalogue.filter("spelling IS NOT NULL").select(
            "spelling.*", "users_cnt"
        )
        rollup_rows = assemble_rollup(
            build_threshold_spine(episodes, params),
            build_catalogue_from_audience(title_variants),
            _latest(patterns_table.read(title_ids)),
        )
        replace_titles(
            rollup_table,
            affected_audiences.select(*TITLE_KEY),
            collect_partition_values(episodes, PREMIERE),
            rollup_rows,
            params,
        )

    return start_job(
        block_updates.unionByName(catalogue_updates, allowMissingColumns=True),
        folder,
        [rollup_table],
        update_rollup,
        every,
    )


def _title_id() -> Column:
    return F.xxhash64(*TITLE_KEY)


def _build_catalogue_stream(recent_engagement: DataFrame, params: Params) -> DataFrame:
    """Build a stream with one row per title variant, including its distinct user count, and one per distinct ``episode``."""
    title_id = _title_id().alias("title_id")
    title_variants = filter_to_title_platform(recent_engagement, params).select(
        title_id, F.struct(*TITLE_VARIANT_KEY).alias("spelling"), "user_id"
    )
    episodes = recent_engagement.select(
        title_id, F.struct(*SPINE_INPUTS).alias("episode")
    )
    distinct_rows = deduplicate_stream(
        title_variants.unionByName(episodes, allowMissingColumns=True)
    )
    return distinct_rows.groupBy("title_id", "spelling", "episode").agg(
        F.count("user_id").alias("users_cnt")
    )


def _build_batch_patterns(blocks: DataFrame, batch_id: int) -> DataFrame:
    return count_patterns_from_blocks(blocks).withColumns(
        {"title_id": _title_id(), "batch_id": F.lit(batch_id).cast("long")}
    )


def _latest(patterns: DataFrame) -> DataFrame:
    """Return each audience's patterns from the latest batch that updated it, dropping duplicates caused by replays."""
    last_batch = F.max("batch_id").over(Window.partitionBy(*VIEWER_GROUP))
    return (
        patterns.withColumn("last_batch", last_batch)
        .filter("batch_id = last_batch")
        .distinct()
    )
