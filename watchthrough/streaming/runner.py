"""Start streaming queries that maintain stored tables.

The jobs accept arbitrarily late data, so none sets a watermark. Keyed state therefore grows
with the history and is stored off-heap in RocksDB, while the state per key stays bounded.

Each job stores its checkpoint and tables in one folder and resumes when restarted with that folder.
By default it processes the available data and stops; with ``every`` it triggers at that interval.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchthrough.session import (
    ROWS_PER_TASK,
    is_local_mode,
    scoped_settings,
    compute_task_count,
)
from watchthrough.sources.parquet import AppendOnlyTable
from watchthrough.sources.store import StoredTable
from watchthrough.sources.workspace import working_space
from watchthrough.streaming.revisions import MergeOnReadTable

Table = AppendOnlyTable | MergeOnReadTable | StoredTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check rejects stateful operators downstream of an update-mode aggregate, for two reasons. First,
    # the operator could drop updates as late, which cannot happen without a watermark. Second, it treats
    # each update as a new row. That is safe here because aggregates only emit monotonic facts, and each
    # fact is either emitted once or consumed by an operator that ignores duplicates.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and the tables it maintains, with the main table first."""

    query: StreamingQuery
    tables: Sequence[Table]

    def wait(self) -> DataFrame:
        """Block until the query terminates, raising its error if it failed, and return the main table."""
        self.query.awaitTermination()
        return self.tables[0].read()


def start_job(
    updates: DataFrame,
    folder: str,
    tables: Sequence[Table],
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    stateful: bool = True,
    state_rows: int = 0,
) -> StreamJob:
    """Start a streaming query that calls ``apply_batch`` with each micro-batch of ``updates`` and its ID.

    The last batch is replayed after an interruption, so ``apply_batch`` must be idempotent.
    ``state_rows`` is the expected state size, used to choose the partition count of a new stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if stateful:
                # Fully evaluate the batch once so that the stateful operators commit their state.
                batch_df.persist().count()
            spark = batch_df.sparkSession
            with scoped_settings(
                spark, {"spark.sql.adaptive.enabled": "true"}
            ), working_space(spark):
                apply_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with scoped_settings(
        updates.sparkSession,
        _STATE_STORE_CONFIG
        | _get_state_partition_config(updates.sparkSession, state_rows),
    ):
        return StreamJob(
            writer.start(checkpointLocation=f"{folder}/checkpoint"), tables
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the first batch that contains it.

    A streaming ``dropDuplicates`` shuffles every copy of a row to one task, whereas an aggregate combines
    copies before the shuffle. Each batch has a single timestamp, which is preserved on replay, so a row
    is new if and only if all its occurrences have the same batch timestamp.
    """
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _get_state_partition_config(spark: SparkSession, state_rows: int) -> dict[str, str]:
    """Size the shuffle partitions for ``state_rows``. Each opens its own state store, so local mode defaults to one per core."""
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = int(spark.conf.get(config_key))
    if is_local_mode(spark) and spark.conf.get(config_key, None) is None:
        num_partitions = spark.sparkContext.defaultParallelism
    if state_rows > num_partitions * ROWS_PER_TASK:
        num_partitions = compute_task_count(spark, state_rows)
    return {config_key: str(num_partitions)}
