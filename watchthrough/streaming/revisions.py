"""Merge-on-read storage for streaming results, with updates written to an append-only change log."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchthrough.functions.relational import join_null_safe
from watchthrough.sources.parquet import AppendOnlyTable


class MergeOnReadTable:
    """A Parquet table whose rows are versioned by ``batch_id``. Reads return the latest version of each key.

    A row with ``is_removed`` set is a tombstone for its key. Replays are idempotent because they append
    identical rows, so no commit marker is needed. The partition column is part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        log_schema = (
            StructType(list(schema))
            .add("batch_id", "long")
            .add("is_removed", "boolean")
            .toNullable()
        )
        self.path = path
        self.log = AppendOnlyTable(spark, path, log_schema, partition_by)
        self._columns = schema.names
        self._keys = [*keys, partition_by] if partition_by else list(keys)

    def revise(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete any keys in ``replacing`` that are missing from it."""
        changes = df.withColumn("is_removed", F.lit(False))
        if replacing is not None:
            deleted_keys = join_null_safe(
                replacing.select(self._keys),
                df.select(self._keys),
                self._keys,
                "left_anti",
            )
            changes = changes.unionByName(
                deleted_keys.withColumn("is_removed", F.lit(True)),
                allowMissingColumns=True,
            )
        self.log.append(changes.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self.log.read())

    def read_before(
        self, batch_id: int, partitions: Iterable[str], filter_keys: DataFrame
    ) -> DataFrame:
        """Return the snapshot before ``batch_id``, limited to ``partitions`` and the key values in ``filter_keys``."""
        prior_changes = self.log.read(partitions).filter(F.col("batch_id") < batch_id)
        return self._current(
            prior_changes.join(filter_keys, filter_keys.columns, "left_semi")
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch_id"))
        )
        return (
            changes.withColumn("age", version_rank)
            .filter("age = 1 AND NOT is_removed")
            .select(self._columns)
        )
