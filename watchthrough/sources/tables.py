"""Input table readers with schema validation."""

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchthrough import schema
from watchthrough.params import Params
from watchthrough.sources.files import HadoopFileSystem
from watchthrough.sources.store import StoredTable

FILES_PER_BATCH = 1_000
MAX_TITLE_RULES = 100_000

SCHEMAS = {
    "episode_engagement": schema.ENGAGEMENT,
    "engagement_changes": schema.CHANGES,
    "engagement_exports": schema.EXPORT_LINES,
    "plays": schema.PLAYS,
    "subscription_events": schema.SUBSCRIPTION_EVENTS,
    "seasons": schema.SEASONS,
    "episodes": schema.EPISODES,
    "title_rules": schema.TITLE_RULES,
}


def read_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read Parquet or a stored table, failing fast on a missing column or type mismatch."""
    table = StoredTable(spark, path)
    return schema.enforce_schema(
        table.read() if table.exists() else spark.read.parquet(path),
        expected_schema,
        path,
    )


def stream_table(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Existing files must match ``expected_schema``, since a stream would read a missing column as null.
    """
    if StoredTable(spark, path).exists():
        raise ValueError(
            f"{path} is a stored table, whose rows can be replaced; stream the files that feed it"
        )
    try:
        schema.enforce_schema(spark.read.parquet(path), expected_schema, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if HadoopFileSystem(spark).is_file(path):
        # The file source requires a directory or a glob, so pass a single file as a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(expected_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def with_title_rules(params: Params, rules_df: DataFrame) -> Params:
    """Return ``params`` extended with the manually maintained title lists from a rules table.

    The lists are configuration and become literals in the query plan, so a table with more than
    ``MAX_TITLE_RULES`` distinct rules is rejected rather than loaded.
    """
    supported_df = rules_df.filter(
        F.col("rule_name").isin(schema.NO_BINGE_CAP, schema.USE_AIR_DATE)
    )
    rows = (
        supported_df.select("season_display_title", "rule_name")
        .dropna()
        .distinct()
        .take(MAX_TITLE_RULES + 1)
    )
    if len(rows) > MAX_TITLE_RULES:
        raise ValueError(
            f"the title rules hold more than {MAX_TITLE_RULES} different rules"
        )

    def get_titles(rule_name: str) -> tuple[str, ...]:
        return tuple(sorted(title for title, rule in rows if rule == rule_name))

    return replace(
        params,
        no_binge_cap_titles=params.no_binge_cap_titles
        + get_titles(schema.NO_BINGE_CAP),
        air_date_titles=params.air_date_titles + get_titles(schema.USE_AIR_DATE),
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), SCHEMAS[name])
