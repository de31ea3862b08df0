"""Join, sequence, aggregation and partitioning helpers for the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def explode_sequence(last: Column, first: Column | int = 1) -> Column:
    """Generate one row per integer from ``first`` to ``last``, or none if ``last`` is null or below ``first``."""
    first = F.lit(first).cast("long")
    return F.explode(F.when(last >= first, F.sequence(first, last.cast("long"))))


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum ``weight_col`` over matching rows: a weighted ``count_if`` for pre-aggregated data."""
    return F.sum(F.when(condition, F.col(weight_col)).otherwise(0))


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)``, optimized for wide keys with viewer-level cardinality.

    The keys are packed into a struct, which Spark copies, hashes and compares as a single value.
    """
    packed = df.groupBy(F.expr(f"struct({', '.join(keys)}) AS _keys")).agg(*aggregates)
    return packed.selectExpr("_keys.*", "* EXCEPT (_keys)")


def collapse_identical_viewers(users: DataFrame) -> DataFrame:
    """Group by every column except ``user_id`` and count the rows as ``viewers``."""
    return users.groupBy(*(name for name in users.columns if name != "user_id")).agg(
        F.count("*").alias("viewers")
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before a step with high fan-out.

    Adaptive query execution sizes tasks by their input and would otherwise run that step as a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
