"""Running aggregates that tolerate key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchthrough.sources.workspace import materialize

STRETCH_ROWS = 50_000

Aggregate = tuple[Callable[[str], Column], Column]


def with_earlier(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    stretch_rows: int = STRETCH_ROWS,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, or null if there are none.

    A window partitioned by key would send all rows of a hot key to one task. Instead, the rows are
    globally sorted and split into chunks of ``stretch_rows``. Each chunk starts with a carry-in row that
    holds the aggregate of the preceding chunks, and only those rows are windowed by key alone.

    Rows that tie on ``order`` stay in one task, so it should end with an id as a tiebreaker. Each
    aggregate pairs an associative function, such as ``F.sum`` or ``F.max``, with its input column.
    """
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {stretch_rows:d}")
    # Chunk boundaries depend on range-partition sampling, so materialize them before they are read twice.
    chunked = materialize(
        df.orderBy(*keys, *order).withColumn("_stretch", chunk_id), "stretches"
    )
    agg_inputs = chunked.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    carry_in_rows = (
        agg_inputs.groupBy(*keys, "_stretch")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_stretch")))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_opener", F.lit(True))
    )
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(
        F.desc_nulls_last("_opener"), *order
    )
    return (
        agg_inputs.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(chunk_window))
        .filter(F.col("_opener").isNull())
        .drop("_stretch", "_opener")
    )
