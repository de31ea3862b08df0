"""Tables with atomic partition overwrites, used for the rollup and the snapshots.

Overwriting in place would lose data if a run failed midway. Instead, Spark writes each run to a new
directory, and a small marker file then commits the run and records the directory of each partition::

    <table>/data/run=<id>/<partition column>=<date>/*.parquet
    <table>/_runs/0000000001.json

Files are never modified or deleted. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchthrough.schema import SchemaError, enforce_schema
from watchthrough.sources.files import HadoopFileSystem
from watchthrough.sources.parquet import append, read_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _CommitMarker:
    number: int
    columns: dict
    folders: list[str]
    progress: Any

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class StoredTable:
    """A table at ``path``, created on first write and optionally partitioned by the date column ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition_by = partition_by
        self._data = f"{self.path}/data"
        self._files = HadoopFileSystem(spark)
        self._marker: _CommitMarker | None = None

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._latest() is not None

    def create(self, schema: StructType) -> "StoredTable":
        """Create an empty, readable table if it doesn't already exist."""
        if not self.exists():
            self._mark(self._blank(schema))
        return self

    def columns(self) -> list[str]:
        """Return the column names in schema order."""
        return self._existing().schema.names

    def progress(self, default: Any = None) -> Any:
        """Return the latest committed progress metadata, or ``default`` if there is none."""
        marker = self._latest()
        return default if marker is None or marker.progress is None else marker.progress

    def read(self) -> DataFrame:
        """Read the latest committed version. Later writes don't affect the returned DataFrame."""
        marker = self._existing()
        return read_partitions(self.spark, self._data, marker.folders, marker.schema)

    def replace(
        self,
        df: DataFrame,
        is_stale: Callable[[str], bool] = lambda partition_date: True,
        progress: Any = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically add ``df`` and drop the existing partitions whose ISO date string satisfies ``is_stale``.

        The ``progress`` metadata can be any JSON value and is committed together with the data.
        """
        marker = self._latest() or self._blank(df.schema)
        if unknown_cols := sorted(set(df.columns) - set(marker.schema.names)):
            raise SchemaError(f"{self.path} has no column {', '.join(unknown_cols)}")
        run_dir = f"run=r{uuid4().hex}"
        df = enforce_schema(df, marker.schema, f"rows for {self.path}")
        append(df, f"{self._data}/{run_dir}", self._partition_by, rebalance)

        new_partition_dirs = [
            f"{run_dir}/{name}"
            for name in self._files.names(f"{self._data}/{run_dir}")
            if "=" in name
        ]
        retained_dirs = [
            directory
            for directory in marker.folders
            if not is_stale(directory.rpartition("=")[2])
        ]
        active_dirs = retained_dirs + (
            new_partition_dirs if self._partition_by else [run_dir]
        )
        commit_progress = marker.progress if progress is None else progress
        self._mark(
            _CommitMarker(
                marker.number + 1, marker.columns, active_dirs, commit_progress
            )
        )
        log.info(
            "%s: added %s and kept %d older partitions",
            self.path,
            run_dir,
            len(retained_dirs),
        )

    def publish(self, view_name: str, derived_exprs: Sequence[str] = ()) -> None:
        """Create or replace a catalog view over the current data, appending ``derived_exprs`` as extra columns.

        The view is plain SQL over the Parquet directories, so consumers don't need this library.
        """
        marker = self._existing()
        if marker.folders:
            path_glob = f"{self._data}/{{{','.join(marker.folders)}}}".replace(
                "`", "``"
            )
            source = (
                f"parquet.`{path_glob}` WITH ('basePath' = {json.dumps(self._data)})"
            )
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in marker.schema
            )
            source = f"(SELECT {', '.join(null_exprs)}) WHERE false"
        select_list = ", ".join([*marker.schema.names, *derived_exprs])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({json.dumps(view_name)}) AS SELECT {select_list} FROM {source}"
        )

    def _blank(self, schema: StructType) -> _CommitMarker:
        """Build the initial marker. Reject a directory with unrelated files, which the table would hide from readers."""
        if set(self._files.names(self.path)) - {"data", "_runs"}:
            raise FileExistsError(
                f"{self.path} holds files that are not a stored table"
            )
        return _CommitMarker(0, schema.jsonValue(), [], None)

    def _mark(self, marker: _CommitMarker) -> None:
        self._files.publish_text(
            self._marker_path(marker.number), json.dumps(asdict(marker))
        )

    def _latest(self) -> _CommitMarker | None:
        """Return the latest commit marker. Once one is cached, check for newer versions without listing again."""
        if self._marker is None:
            versions = [
                int(name[:-5])
                for name in self._files.names(f"{self.path}/_runs")
                if name.endswith(".json")
            ]
            self._marker = self._load(max(versions)) if versions else None
        while self._marker and self._files.is_file(
            self._marker_path(self._marker.number + 1)
        ):
            self._marker = self._load(self._marker.number + 1)
        return self._marker

    def _existing(self) -> _CommitMarker:
        marker = self._latest()
        if marker is None:
            raise FileNotFoundError(f"no stored table at {self.path}")
        return marker

    def _load(self, version: int) -> _CommitMarker:
        return _CommitMarker(
            **json.loads(self._files.read_text(self._marker_path(version)))
        )

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/_runs/{version:010}.json"
