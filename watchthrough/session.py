"""Spark session setup and parallelism tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Grouping or sorting this many engagement rows takes a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

# Input split size used when counting rows. A split this size holds fewer than ROWS_PER_TASK engagement rows.
COUNTED_PIECE = "4m"

# Static settings that Spark only reads at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Streams and backfills run the same plan repeatedly, and its generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the caller or spark-submit can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Snapshots compress to a few bytes per row, so default-sized splits would hold too many rows.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("watchthrough").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def compute_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for at most ``ROWS_PER_TASK`` rows per task and at least one task per core."""
    return max(-(-rows // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def tune_parallelism(df: DataFrame) -> DataFrame:
    """Tune the session's scan and shuffle parallelism to the row count of ``df``, and return ``df`` unchanged.

    Spark sizes tasks by compressed bytes. Snapshots take a few bytes per row compressed but hundreds in a
    hash table or a sort, so a default-sized task needs gigabytes. DataFrames are evaluated lazily, so the
    settings stay in the session until the next call. Values set by the caller are not overridden.
    """
    spark = df.sparkSession
    scan_tasks, shuffle_tasks = _estimate_task_counts(df)
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    required_and_default_tasks = {
        "spark.sql.files.minPartitionNum": (scan_tasks, cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": (shuffle_tasks, cores),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": (
            shuffle_tasks,
            shuffle_partitions,
        ),
    }
    for key, (required_tasks, default_tasks) in required_and_default_tasks.items():
        tracking_key = f"watchthrough.fitted.{key}"
        current_value = spark.conf.get(key, None)
        if current_value != spark.conf.get(tracking_key, None):
            continue
        for config_key in (key, tracking_key):
            if required_tasks > max(int(default_tasks), cores):
                spark.conf.set(config_key, str(required_tasks))
            elif current_value is not None:
                spark.conf.unset(config_key)
    return df


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _estimate_task_counts(df: DataFrame) -> tuple[int, int]:
    """Estimate the number of scan tasks and shuffle tasks needed for ``df``.

    A shuffle distributes rows evenly. A scan only balances bytes, and the rows matching its filter may be
    skewed into a few files, as recent rows are. Scans are therefore sized as if every split were the largest.
    """
    spark = df.sparkSession
    partition_ids_df = df.select(F.spark_partition_id().alias("piece"))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": COUNTED_PIECE}):
        row_count, max_split_rows = (
            partition_ids_df.groupBy("piece")
            .count()
            .agg(F.zeroifnull(F.sum("count")), F.max("count"))
            .first()
        )
        skew_adjusted_count = (
            partition_ids_df.rdd.getNumPartitions() * min(max_split_rows, ROWS_PER_TASK)
            if row_count > ROWS_PER_TASK
            else 0
        )
    return compute_task_count(
        spark, max(row_count, skew_adjusted_count)
    ), compute_task_count(spark, row_count)
