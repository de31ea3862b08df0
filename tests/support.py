"""Helpers for building test data and comparing results."""

from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from watchthrough.params import Params
from watchthrough.sources.tables import SCHEMAS

PARAMS = Params(run_date=date(2024, 4, 15))
PREMIERE_DAY = date(2024, 1, 1)
NOON = datetime(2024, 1, 2, 12)


def make_engagement_row(user, episode, minutes=40.0, **overrides) -> dict:
    """Build an engagement row in the 21-day window of a weekly season with four 40-minute episodes."""
    air_date = (
        PREMIERE_DAY + timedelta(weeks=episode - 1)
        if isinstance(episode, int) and 0 < episode < 99
        else None
    )
    return {
        "season_display_title": "Show S1",
        "series_display_title": "Show",
        "season_number": "1",
        "genre": "Drama",
        "is_original": True,
        "release_model": "Weekly",
        "episodes_initial_drop": "1",
        "episodes_intended_total": "4",
        "series_premiere_dt": PREMIERE_DAY,
        "episode_number": None if episode is None else str(episode),
        "episode_display_title": f"Episode {episode}",
        "episode_air_dt": air_date,
        "episode_available_dt": air_date,
        "days_since_premiere": 21,
        "cohort_week": 3,
        "cohort_window_end_dt": date(2024, 1, 21),
        "user_id": user,
        "plan_tier": "basic",
        "platform_group": PARAMS.title_platform,
        "episode_watch_minutes": None if minutes is None else float(minutes),
        "episode_runtime_minutes": 40.0,
        "episode_watch_75pct_flag": 0,
    } | overrides


def make_play_row(
    play_id, user, episode_id, minute=0, seconds=600, **overrides
) -> dict:
    """Build a play row that starts ``minute`` minutes after noon and has no ingestion delay."""
    started_at = NOON + timedelta(minutes=minute)
    return {
        "play_id": play_id,
        "user_id": user,
        "episode_id": episode_id,
        "started_at": started_at,
        "received_at": started_at,
        "start_offset_seconds": 0,
        "watch_seconds": seconds,
    } | overrides


def make_episode_rows(count: int, season_id: int = 1) -> list[dict]:
    """Build catalogue rows for ten-minute episodes whose IDs equal their episode numbers."""
    return [
        {
            "episode_id": number,
            "season_id": season_id,
            "episode_number": str(number),
            "episode_runtime_minutes": 10.0,
        }
        for number in range(1, count + 1)
    ]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_engagement_df(spark, rows: list[dict]) -> DataFrame:
    return table(spark, "episode_engagement", rows)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if one column is given, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    left, right = (
        _sort_rows(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for field in left.schema:
        actual_col, expected_col = left[field.name], right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            row = list(left.take([index]).to_pylist()[0].values())
            raise AssertionError(
                f"{field.name} is {actual_col[index]} instead of {expected_col[index]} in {row}"
            )


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])
