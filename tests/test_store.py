"""Tests for stored tables and the shared working directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import values
from watchthrough.schema import SchemaError
from watchthrough.sources.parquet import write_once
from watchthrough.sources.store import StoredTable
from watchthrough.sources.workspace import materialize, new_temp_path, working_space
from watchthrough.streaming.revisions import MergeOnReadTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def create_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, name string").coalesce(1)


def inject_failure(df):
    return df.withColumn("name", F.raise_error(F.lit("lost")).cast("string"))


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), partition_by="day")
    stored_table.replace(
        create_df(spark, (None, None), (MONDAY, "a"), (MONDAY, "b"), (TUESDAY, "c"))
    )
    return stored_table


def test_reopened_table_preserves_column_order(spark, table):
    df = StoredTable(spark, table.path).read()
    assert df.dtypes == [("day", "date"), ("name", "string")]
    assert values(df) == [(None, None), (MONDAY, "a"), (MONDAY, "b"), (TUESDAY, "c")]


def test_partition_overwrite_preserves_other_partitions_and_old_snapshot(spark, table):
    old_snapshot = table.read()
    other_handle = StoredTable(spark, table.path, "day")
    untouched_files = [
        path for path in old_snapshot.inputFiles() if str(TUESDAY) in path
    ]
    other_handle.replace(
        create_df(spark, (MONDAY, "new")), lambda day: day == str(MONDAY)
    )
    assert values(table.read()) == [(None, None), (MONDAY, "new"), (TUESDAY, "c")]
    assert untouched_files and set(untouched_files) <= set(table.read().inputFiles())
    assert old_snapshot.count() == 4


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    table.replace(create_df(spark), lambda day: False, progress=1)
    rows_before = values(table.read())
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(create_df(spark, (MONDAY, "x"))), progress=2)
    assert (len(rows_before), values(table.read()), table.progress()) == (
        4,
        rows_before,
        1,
    )


def test_replace_rejects_schema_mismatch_and_non_table_directory(spark, table):
    with pytest.raises(SchemaError, match="has no column extra"):
        table.replace(create_df(spark).withColumn("extra", F.lit(1)))
    with pytest.raises(SchemaError, match="name is missing"):
        table.replace(create_df(spark).drop("name"))
    with pytest.raises(FileExistsError, match="not a stored table"):
        StoredTable(spark, str(Path(table.path).parent)).replace(create_df(spark))


def test_write_once_recovers_from_failure_and_skips_later_writes(spark, tmp_path):
    df = create_df(spark, (MONDAY, "a"))
    path = str(tmp_path / "output")
    with pytest.raises(Exception, match="lost"):
        write_once(inject_failure(df), path)
    assert (
        values(write_once(df, path))
        == values(write_once(inject_failure(df), path))
        == [(MONDAY, "a")]
    )
    assert values(spark.read.parquet(path)) == [(MONDAY, "a")]
    with pytest.raises(FileExistsError, match="another table"):
        write_once(df.drop("name"), path)


def test_merge_on_read_returns_latest_row_per_key_after_batch_replay(spark, tmp_path):
    first_batch = create_df(spark, (MONDAY, "a"), (MONDAY, "b"), (None, None))
    table = MergeOnReadTable(
        spark, str(tmp_path / "log"), first_batch.schema, ["name"], "day"
    )
    assert table.read().isEmpty()
    table.revise(first_batch, 0)
    for _ in range(2):
        table.revise(
            create_df(spark, (TUESDAY, "a"), (MONDAY, "b")), 1, replacing=first_batch
        )
    assert values(table.read()) == [(MONDAY, "b"), (TUESDAY, "a")]
    assert values(table.read_before(1, [str(MONDAY)], first_batch.select("name"))) == [
        (MONDAY, "a"),
        (MONDAY, "b"),
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_working_space_cleans_up_only_its_own_files_on_failure(spark):
    existing_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), working_space(spark):
        assert materialize(existing_df, "copy").count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster, "anything")
