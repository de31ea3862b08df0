"""Plain Parquet datasets, written by Spark's native writer and readable by any tool. Writes never delete files."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchthrough.functions.relational import create_empty_df
from watchthrough.session import scoped_settings
from watchthrough.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small writes are dominated by opening one file per partition, so avoid coalescing them into a single task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory and read it back.

    The write is skipped if the directory has a ``_SUCCESS`` marker, so rerunning an interrupted job only
    writes the missing outputs. New input requires a new directory.
    """
    spark = df.sparkSession
    existing_names = HadoopFileSystem(spark).names(path)
    if "_SUCCESS" in existing_names:
        if set(spark.read.parquet(path).columns) != set(df.columns):
            raise FileExistsError(f"{path} holds another table")
        log.warning("%s is already complete and stays as it is", path)
    elif any(not name.startswith(("_", ".")) for name in existing_names):
        raise FileExistsError(f"{path} holds other files")
    else:
        append(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def append(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Append ``df`` to a Parquet directory.

    With ``rebalance``, rows are first shuffled by the partition column, which reduces the number of files
    per partition and splits skewed partitions across tasks.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    with scoped_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.parquet(path, "append", partition_by)


def read_partitions(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the given partition directories under ``base_path`` without listing any others."""
    if not partition_dirs:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    # Cap partition discovery parallelism; Spark would otherwise launch one listing task per directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.parquet(
            *(f"{base_path}/{directory}" for directory in partition_dirs)
        ).select(*schema.names)


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> set[str]:
    """Collect the distinct values of a date or numeric partition column, formatted as in directory names.

    Only one value per partition reaches the driver, so the result is no larger than a listing of the table.
    """
    formatted_value = F.coalesce(
        (
            F.col(partition_col) if isinstance(partition_col, str) else partition_col
        ).cast("string"),
        F.lit(NULL_PARTITION),
    )
    return set(df.agg(F.collect_set(formatted_value)).first()[0])


class AppendOnlyTable:
    """An append-only Parquet table with a fixed ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = partition_by

    def append(self, df: DataFrame) -> None:
        append(df.select(*self._schema.names), self.path, self._partition_by)

    def partitions(self) -> list[str]:
        """Return the values of the existing partitions."""
        return [
            name.partition("=")[2]
            for name in HadoopFileSystem(self.spark).names(self.path)
            if "=" in name
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions or only the given ones. Later appends don't affect the returned DataFrame."""
        if self._partition_by is None:
            return read_partitions(
                self.spark,
                self.path,
                [""] * HadoopFileSystem(self.spark).exists(self.path),
                self._schema,
            )
        values = set(self.partitions())
        values = sorted(
            values if partitions is None else values.intersection(partitions)
        )
        return read_partitions(
            self.spark,
            self.path,
            [f"{self._partition_by}={value}" for value in values],
            self._schema,
        )
