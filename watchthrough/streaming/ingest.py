"""Ingest the play stream into Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.operators.plays import UNUSABLE_STATUSES, with_play_status
from watchthrough.sources.parquet import AppendOnlyTable, collect_partition_values
from watchthrough.streaming.runner import StreamJob, start_job


def ingest_plays(
    plays: DataFrame, episodes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Deduplicate plays and write them, with their status, to ``folder/accepted`` or ``folder/quarantine``.

    Both are plain Parquet tables, partitioned by play date and received date respectively. Plays are
    deduplicated against the tables themselves. A duplicate has the same status and dates as the original,
    so each play is checked against only one partition, however long ago the original arrived.
    """
    spark = plays.sparkSession
    classified_plays = with_play_status(plays, episodes)
    dated_plays = classified_plays.withColumn(
        "received_on", F.col("received_at").cast("date")
    )
    accepted_table = AppendOnlyTable(
        spark, f"{folder}/accepted", classified_plays.schema, "play_date"
    )
    quarantine_table = AppendOnlyTable(
        spark, f"{folder}/quarantine", dated_plays.schema, "received_on"
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        is_unusable = F.col("status").isin(*UNUSABLE_STATUSES)
        _append_new_plays(accepted_table, batch_df.filter(~is_unusable), "play_date")
        _append_new_plays(quarantine_table, batch_df.filter(is_unusable), "received_on")

    return start_job(
        dated_plays,
        folder,
        [accepted_table, quarantine_table],
        write_batch,
        every,
        stateful=False,
    )


def _append_new_plays(
    table: AppendOnlyTable, plays: DataFrame, partition_col: str
) -> None:
    existing_ids = table.read(collect_partition_values(plays, partition_col)).select(
        "play_id"
    )
    table.append(plays.distinct().join(existing_ids, "play_id", "left_anti"))
