"""Group users into households by shared devices and compute household survivorship."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.graphs import connected_components
from watchthrough.functions.relational import explode_sequence
from watchthrough.operators.plays import get_distinct_plays, seconds_to_engage
from watchthrough.params import Params
from watchthrough.schema import POSITION
from watchthrough.sources.workspace import materialize

MAX_DEVICE_USERS = 8


def assign_households(
    plays: DataFrame, max_device_users: int = MAX_DEVICE_USERS
) -> DataFrame:
    """Assign each user a ``household_id``: the smallest user ID connected to them through private devices.

    A device with more than ``max_device_users`` users is treated as public and creates no edges.
    """
    device_users = plays.select("device_id", "user_id").dropna().distinct()
    # One user over the limit is enough to identify a public device. Spark applies the window limit
    # before the shuffle, so a public device with many users does not cause skew.
    user_rank = F.row_number().over(Window.partitionBy("device_id").orderBy("user_id"))
    devices = (
        device_users.withColumn("place", user_rank)
        .filter(F.col("place") <= max_device_users + 1)
        .groupBy("device_id")
        .agg(F.min("user_id").alias("a"), F.collect_list("user_id").alias("users"))
    )
    private_devices = devices.filter(F.size("users") <= max_device_users)
    edges = materialize(
        private_devices.select("a", F.explode("users").alias("b")).filter("a != b"),
        "device-links",
    )
    components = connected_components(edges).toDF("user_id", "household_id")
    users = plays.select("user_id").dropna().distinct()
    return users.join(components, "user_id", "left").withColumn(
        "household_id", F.coalesce("household_id", "user_id")
    )


def household_survivorship(
    plays: DataFrame, episodes: DataFrame, households: DataFrame, params: Params
) -> DataFrame:
    """Count households engaged with at least x episodes of a season by combined watch time, and all their members."""
    # Pre-aggregate per user so even the most active account contributes only one row per episode to the join.
    household_viewing = (
        get_distinct_plays(plays, episodes, "watch_seconds")
        .groupBy("user_id", "season_id", "episode_id")
        .agg(F.sum("watch_seconds").alias("seconds"))
        .join(households, "user_id")
        .groupBy("household_id", "season_id", "episode_id")
        .agg(F.sum("seconds").alias("seconds"))
    )
    engaged = household_viewing.filter(F.col("seconds") >= seconds_to_engage(params))
    depths = engaged.groupBy("household_id", "season_id").agg(
        F.count("*").alias("depth")
    )
    household_sizes = households.groupBy("household_id").agg(
        F.count("*").alias("members")
    )
    depth_counts = (
        depths.join(household_sizes, "household_id")
        .groupBy("season_id", "depth")
        .agg(F.count("*").alias("households"), F.sum("members").alias("members"))
    )
    curve = (
        depth_counts.repartition("season_id")
        .withColumn(POSITION, explode_sequence(F.col("depth")))
        .groupBy("season_id", POSITION)
        .agg(F.sum("households").alias("households"), F.sum("members").alias("members"))
    )
    starters = F.max("households").over(Window.partitionBy("season_id"))
    return curve.withColumn("survivorship", F.col("households") / starters)
