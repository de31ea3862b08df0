"""Table readers and default parameters for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchthrough.operators.engagement import filter_to_lookback
from watchthrough.params import Params
from watchthrough.session import tune_parallelism
from watchthrough.sources.tables import Tables, with_title_rules

# A fixed run date keeps the queries reproducible; pass different parameters to report as of another date.
AS_OF = Params(run_date=date(2024, 4, 15))

_SOURCE_TABLE = "episode_engagement"


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables without filtering."""
    return [
        (
            source(spark, data_dir)
            if name == _SOURCE_TABLE
            else Tables(spark, data_dir).read(name)
        )
        for name in table_names
    ]


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full engagement table and tune session parallelism for it."""
    return tune_parallelism(Tables(spark, data_dir).read(_SOURCE_TABLE))


def read_recent_engagement(
    spark: SparkSession, data_dir: str, params: Params
) -> DataFrame:
    """Read the engagement rows in the lookback range and tune session parallelism for them."""
    return tune_parallelism(
        filter_to_lookback(Tables(spark, data_dir).read(_SOURCE_TABLE), params)
    )


def load_params_with_rules(
    spark: SparkSession, data_dir: str, params: Params
) -> Params:
    """Return ``params`` extended with the title lists from the ``title_rules`` table."""
    return with_title_rules(params, Tables(spark, data_dir).read("title_rules"))
