"""Sorted CSV exports that round-trip strings losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ordered_csv(df: DataFrame, path: str, sort_col: str) -> None:
    """Write CSV files with headers to a new directory, globally sorted by ``sort_col`` in file name order.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    df.orderBy(sort_col).write.csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_ordered_csv``."""
    # Spark fills unquoted empty fields with nullValue. A unique sentinel distinguishes them from empty strings.
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=uuid4().hex,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
