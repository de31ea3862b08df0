"""Input table schemas and key column definitions."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEASON_KEY = ("season_display_title", "series_display_title", "season_number")
RELEASE_COLUMNS = ("release_model", "episodes_initial_drop", "episodes_intended_total")
PREMIERE = "series_premiere_dt"
DAYS_SINCE_PREMIERE = "days_since_premiere"
WINDOW_KEY = (DAYS_SINCE_PREMIERE, "cohort_week")
WINDOW_END = "cohort_window_end_dt"
SEGMENT_KEY = ("platform_group", "plan_tier")
VIEWER_COLUMNS = ("user_id", "plan_tier", "platform_group")
POSITION = "threshold_episode_n"
GRAIN = (*VIEWER_COLUMNS, *SEASON_KEY, DAYS_SINCE_PREMIERE, "episode_number")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_SEASON_FIELDS = _fields(
    season_display_title=_TEXT,
    series_display_title=_TEXT,
    season_number=_TEXT,
    genre=_TEXT,
    is_original=BooleanType(),
    release_model=_TEXT,
    episodes_initial_drop=_TEXT,
    episodes_intended_total=_TEXT,
    series_premiere_dt=_DATE,
)
_EPISODE_FIELDS = _fields(
    episode_number=_TEXT,
    episode_display_title=_TEXT,
    episode_air_dt=_DATE,
    episode_available_dt=_DATE,
)

ENGAGEMENT = StructType(
    _SEASON_FIELDS
    + _EPISODE_FIELDS
    + _fields(
        days_since_premiere=_LONG,
        cohort_week=_LONG,
        cohort_window_end_dt=_DATE,
        user_id=_LONG,
        plan_tier=_TEXT,
        platform_group=_TEXT,
        episode_watch_minutes=_DOUBLE,
        episode_runtime_minutes=_DOUBLE,
        episode_watch_75pct_flag=_LONG,
    )
)
CHANGES = StructType(
    _fields(change_id=_LONG, change_type=_TEXT, received_at=_TIMESTAMP_NTZ)
    + ENGAGEMENT.fields
)
EXPORT_LINES = StructType(_fields(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT))
PLAYS = StructType(
    _fields(
        play_id=_LONG,
        user_id=_LONG,
        device_id=_LONG,
        episode_id=_LONG,
        platform_group=_TEXT,
        started_at=_TIMESTAMP_NTZ,
        received_at=_TIMESTAMP_NTZ,
        start_offset_seconds=_INT,
        watch_seconds=_INT,
    )
)
SUBSCRIPTION_EVENTS = StructType(
    _fields(
        subscription_event_id=_LONG,
        user_id=_LONG,
        event_at=_TIMESTAMP_NTZ,
        event_kind=_TEXT,
        plan_tier=_TEXT,
    )
)
SEASONS = StructType(
    _fields(season_id=_LONG) + _SEASON_FIELDS + _fields(follows_season_id=_LONG)
)
EPISODES = StructType(
    _fields(episode_id=_LONG, season_id=_LONG)
    + _EPISODE_FIELDS
    + _fields(episode_runtime_minutes=_DOUBLE)
)
TITLE_RULES = StructType(_fields(season_display_title=_TEXT, rule_name=_TEXT))
NO_BINGE_CAP = "no_binge_cap"
USE_AIR_DATE = "use_air_date"


class SchemaError(ValueError):
    """Raised when a table's columns or data types don't match the expected schema."""


def enforce_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the columns of ``schema`` in order, or raise a single ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{label}: " + "; ".join(errors))
    return df if df.columns == schema.names else df.select(*schema.names)
