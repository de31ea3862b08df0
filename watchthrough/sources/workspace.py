"""Temporary storage that is shared by all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from watchthrough.session import is_local_mode, scoped_settings
from watchthrough.sources.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_run_dir: ContextVar[str | None] = ContextVar("run_folder", default=None)
_application_dirs: dict[tuple[str, str], str] = {}


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, cleaned up when the active ``working_space`` or application exits."""
    return f"{_run_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to shared temporary storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so a later join broadcasts the result only if it is below the broadcast threshold.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits. Its lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan. Otherwise each scan of a small result runs one task per shuffle partition.
    with scoped_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Scope temporary files to a new directory that is deleted when the context exits.

    DataFrames built in the context may read from that directory, so write or collect them before exiting.
    """
    with HadoopFileSystem(spark).temporary_folder(_get_shared_dir(spark)) as temp_dir:
        token = _run_dir.set(temp_dir)
        try:
            yield
        finally:
            _run_dir.reset(token)


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = HadoopFileSystem(spark).folder_until_exit(
            shared_dir
        )
    return _application_dirs[cache_key]


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="watchthrough-", ignore_cleanup_errors=True)
