"""Tests for loading, validating and deriving engagement tables, and exporting the report."""

import csv
import json
import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import PARAMS, assert_same_rows, table, values
from watchthrough.jobs import source_tables
from watchthrough.operators.changes import merge_changes
from watchthrough.operators.cleaning import dedupe_engagement
from watchthrough.operators.rollup import completion_rollup
from watchthrough.plans.data_quality import load_engagement_exports
from watchthrough.schema import ENGAGEMENT, SchemaError
from watchthrough.session import scoped_settings
from watchthrough.sources.csv_files import read_csv, write_ordered_csv
from watchthrough.sources.exports import parse_export_lines
from watchthrough.sources.tables import Tables, read_table

# Synthetic export lines, many intentionally invalid, keyed by expected parse status.
LINES = {
    "blank": [None, "", " \t\r\n"],
    "malformed": [
        "export stopped",
        '{"user_id": 1',
        '{"user_id": 1} trailing',
        '{"user_id": 1}{"user_id": 2}',
        '{"user_id": 1},{"user_id": 2}',
        '{"user_id": 1},{"end": 0}]}',
        '[{"user_id": 1}]',
        "null",
        "7",
        '"text"',
        '""',
        "[]",
        "{'user_id': 1}",
        '{"user_id": 01}',
        '{"user_id": 1,}',
        '{"episode_watch_minutes": NaN}',
        '{"remarks": "\\q"}',
    ],
    "bad_type": [
        '{"user_id": "7"}',
        '{"user_id": 7.0}',
        '{"user_id": 1e2}',
        '{"user_id": 9223372036854775808}',
        '{"user_id": true}',
        '{"genre": 1.5}',
        '{"genre": 100.0}',
        '{"genre": 100000000000000000000.0}',
        '{"genre": 1e20, "remarks": 10000000000000000000}',
        '{"genre": "half \\ud83d"}',
        '{"genre": "\\ud83d\\ude00\\ude00"}',
        '{"genre": true}',
        '{"genre": ["Drama"]}',
        '{"genre": {"a": 1, "a": 2}}',
        '{"is_original": 1}',
        '{"is_original": "true"}',
        '{"episode_watch_minutes": "1.5"}',
        '{"episode_watch_minutes": "NaN"}',
        '{"episode_air_dt": "2023-02-29"}',
        '{"episode_air_dt": "2024-1-5"}',
        '{"episode_air_dt": "2024-01-05 "}',
        '{"episode_air_dt": "0000-01-01"}',
        '{"episode_air_dt": ""}',
        '{"episode_air_dt": 20240105}',
    ],
    "loaded": [
        "{}",
        ' {"user_id": -9223372036854775808, "genre": null}\n',
        '{"USER_ID": "guest", "sender": {"tags": [1, {"a": 1, "a": 2}]}, "end": [1]}',
        '{"genre": " caf\\u00e9 \\ud83d\\ude00 \\"x\\" ", "plan_tier": ""}',
        '{"episode_number": 3, "season_number": -12345678901234567890123}',
        '{"episode_number": 1234567890123456789012345678901234567890}',
        '{"genre": "\\\\ud83d", "remarks": "\\ud83d"}',
        '{"episode_watch_minutes": 12, "episode_runtime_minutes": 1.25e1}',
        '{"episode_watch_minutes": 0.1, "episode_runtime_minutes": 123456789.123456789012}',
        '{"episode_air_dt": "2024-02-29", "episode_available_dt": "0001-01-01", "is_original": false}',
        '{"user_id": "guest", "user_id": 2}',
    ],
}


def make_export_lines(raw_lines: list, first_id: int = 0) -> list[dict]:
    return [
        {"line_id": first_id + i, "file_name": "part.jsonl", "raw_line": line}
        for i, line in enumerate(raw_lines)
    ]


def parse_in_python(raw_line: str | None) -> dict:
    """Parse an export line with Python's JSON parser, as a reference implementation of the loading rules."""

    def reject_constant(token: str) -> None:
        raise ValueError(token)

    def parse_date(value: str) -> date:
        return date.fromisoformat(
            value if re.fullmatch(r"\d{4}-\d\d-\d\d", value) else ""
        )

    converters = {
        "string": {str: lambda value: value.encode().decode(), int: str},
        "bigint": {int: lambda value: pa.scalar(value, pa.int64()).as_py()},
        "double": {int: float, float: float},
        "boolean": {bool: bool},
        "date": {str: parse_date},
    }

    def convert_field(name: str, value):
        return converters[ENGAGEMENT[name].dataType.simpleString()][type(value)](value)

    if not (raw_line or "").strip():
        return {"status": "blank"}
    try:
        fields = json.loads(raw_line, parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return {"status": "malformed"}
    raw_values = {
        name: value
        for name, value in fields.items()
        if name in ENGAGEMENT.names and value is not None
    }
    try:
        typed_values = {
            name: convert_field(name, value) for name, value in raw_values.items()
        }
    except (KeyError, ValueError, OverflowError):
        return {"status": "bad_type"}
    return {"status": "loaded", **typed_values}


def assert_parsed_like_python(parsed_df, lines: list[dict]) -> None:
    actual = parsed_df.select("line_id", "status", *ENGAGEMENT.names).toArrow()
    expected = [line | parse_in_python(line["raw_line"]) for line in lines]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_parses_edge_case_export_lines(spark):
    lines = make_export_lines(
        [line for raw_lines in LINES.values() for line in raw_lines]
    )
    parsed = parse_export_lines(table(spark, "engagement_exports", lines))
    assert dict(values(parsed, "raw_line", "status")) == {
        line: status for status in LINES for line in LINES[status]
    }
    assert_parsed_like_python(parsed, lines)


def test_sample_export_lines_match_reference_parser(spark, sample_dir):
    lines = pq.read_table(f"{sample_dir}/engagement_exports.parquet").to_pylist()
    assert_parsed_like_python(load_engagement_exports(spark, sample_dir), lines)


def test_reloading_exports_appends_only_new_lines(spark, tmp_path):
    initial_lines = make_export_lines(['{"user_id": 1}', "cut off"])
    source_tables.load_exports(
        table(spark, "engagement_exports", initial_lines), str(tmp_path)
    )
    redelivered = table(
        spark,
        "engagement_exports",
        initial_lines + make_export_lines(['{"user_id": 1}'], first_id=2),
    )
    loaded, quarantine = source_tables.load_exports(redelivered, str(tmp_path))
    assert values(loaded, "line_id", "user_id") == [(0, 1), (2, 1)]
    assert values(quarantine) == [(1, "part.jsonl", "cut off", "malformed")]


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, rough_dir, tmp_path
):
    source = Tables(spark, rough_dir).read("episode_engagement")
    valid, quarantine = source_tables.validate(source, str(tmp_path))
    assert_same_rows(valid.unionByName(quarantine.drop("faults")), source)
    assert not valid.isEmpty() and quarantine.filter("size(faults) = 0").isEmpty()
    with pytest.raises(SchemaError):
        source_tables.validate(source.drop("cohort_week"), str(tmp_path))


def test_deduplication_keeps_rows_intact_and_is_idempotent(spark, rough_dir, tmp_path):
    source = Tables(spark, rough_dir).read("episode_engagement")
    source_tables.store_deduped(source, str(tmp_path))
    deduped = read_table(spark, str(tmp_path), ENGAGEMENT)
    assert deduped.exceptAll(source).isEmpty()
    assert_same_rows(dedupe_engagement(deduped).select(*ENGAGEMENT.names), deduped)


def test_merge_is_idempotent(spark, rough_dir, tmp_path):
    source, changes = (
        Tables(spark, rough_dir).read(name)
        for name in ("episode_engagement", "engagement_changes")
    )
    merged = source_tables.store_merged(source, changes, str(tmp_path))
    assert_same_rows(merge_changes(merged, changes), merged)


def test_rebuilt_snapshots_overwrite_their_windows_and_feed_the_rollup(
    spark, small_dir, tmp_path
):
    inputs = [
        Tables(spark, small_dir).read(name)
        for name in ("plays", "episodes", "seasons", "subscription_events")
    ]
    full_build = source_tables.build_snapshots(
        *inputs, str(tmp_path), PARAMS.run_date
    ).read()
    rebuilt = source_tables.build_snapshots(
        *inputs, str(tmp_path), date(2024, 2, 1)
    ).read()
    assert_same_rows(rebuilt, full_build)
    assert not completion_rollup(
        read_table(spark, str(tmp_path), ENGAGEMENT), PARAMS
    ).isEmpty()


def test_csv_export_preserves_order_and_round_trips(spark, tmp_path):
    titles = [None, "", " ", " padded ", "a,b", 'say "hi"', '"', '""']
    titles += ["\\", "\\N", "a\nb", "a\r\nb", "#1", "é星\U0001f600"]
    df = spark.createDataFrame(
        list(enumerate(titles))[::-1], "position long, title string"
    )
    output_dir = tmp_path / "report"
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_ordered_csv(df, str(output_dir), "position")

    files = sorted(output_dir.glob("*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_bytes().decode().splitlines(True))
    ]
    assert len(files) > 1
    assert [record["title"] for record in records] == [title or "" for title in titles]
    assert values(read_csv(spark, str(output_dir), df.schema)) == list(
        enumerate(titles)
    )
