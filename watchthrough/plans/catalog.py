"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from difflib import get_close_matches
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from watchthrough.params import Params
from watchthrough.plans import (
    audiences,
    completion,
    data_quality,
    predictions,
    rollups,
    stages,
    streams,
    viewing,
)

TOPICS = (
    rollups,
    stages,
    completion,
    data_quality,
    audiences,
    viewing,
    streams,
    predictions,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(topic).items()
        if isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query for topic in TOPICS for name, query in get_topic_queries(topic).items()
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, params: Params
) -> DataFrame:
    """Run the named query on ``data_dir``, passing ``params`` if the query accepts it."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; similar names: {get_close_matches(name, QUERIES)}"
        )
    query = QUERIES[name]
    return (
        query(spark, data_dir, params)
        if "params" in signature(query).parameters
        else query(spark, data_dir)
    )
