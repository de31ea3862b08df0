"""Markov chain models of viewer transitions between seasons and between episodes.

Spark aggregates plays into transition counts, so the size of the equations depends only on the catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.graphs import page_rank, solve_walk_equations
from watchthrough.functions.running import with_earlier
from watchthrough.operators.plays import (
    get_distinct_plays,
    filter_numbered_episodes,
    get_usable_plays,
)
from watchthrough.sources.workspace import materialize

DAMPING_FACTOR = 0.85


def season_flow_rank(
    plays: DataFrame, episodes: DataFrame, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute PageRank over seasons, with an edge from each season a user started to the next one they started."""
    season_starts = (
        get_usable_plays(plays, episodes)
        .groupBy("user_id", "season_id")
        .agg(F.min("started_at").alias("begun_at"))
    )
    previous_season = F.lag("season_id").over(
        Window.partitionBy("user_id").orderBy("begun_at", "season_id")
    )
    transitions = (
        season_starts.withColumn("origin", previous_season)
        .groupBy("season_id", "origin")
        .agg(F.count("origin").alias("moves"))
    )
    transitions = materialize(transitions, "season-moves")
    edges = transitions.dropna(subset="origin").selectExpr(
        "origin AS source", "season_id AS node", "moves AS weight"
    )
    scores = page_rank(
        transitions.selectExpr("season_id AS node").distinct(), edges, damping
    )

    endpoints = F.expr("stack(2, season_id, moves, 0L, origin, 0L, moves)").alias(
        "season_id", "moves_in", "moves_out"
    )
    totals = (F.sum(name).alias(name) for name in ("moves_in", "moves_out"))
    weighted_degrees = transitions.select(endpoints).groupBy("season_id").agg(*totals)
    return weighted_degrees.join(scores.toDF("season_id", "flow_score"), "season_id")


def finale_reach_probability(plays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching the finale from each episode, using observed transitions.

    A user's path is their plays in time order, with consecutive duplicates collapsed, up to their first
    play of the finale. A path that ends on any other episode counts as a drop-off from that episode.
    """
    is_finale = F.col("episode") == F.max("episode").over(
        Window.partitionBy("season_id")
    )
    play_history = with_earlier(
        get_distinct_plays(
            plays,
            filter_numbered_episodes(episodes).withColumn("is_finale", is_finale),
            "started_at",
        ),
        keys=["user_id", "season_id"],
        order=["started_at", "play_id"],
        previous=(F.max, F.struct("started_at", "play_id", "episode")),
        past_finale=(F.max, F.col("is_finale")),
    )
    path_steps = play_history.filter(
        "past_finale IS NOT TRUE AND previous.episode IS DISTINCT FROM episode"
    )
    transitions = path_steps.groupBy(
        "season_id", F.col("previous.episode").alias("origin"), "episode", "is_finale"
    )
    transitions = materialize(
        transitions.agg(F.count("*").alias("moves")), "episode-moves"
    )

    visits = transitions.groupBy("season_id", "episode", "is_finale").agg(
        F.sum("moves").alias("visits")
    )
    outgoing = transitions.join(
        visits.selectExpr("season_id", "episode AS origin", "visits"),
        ["season_id", "origin"],
    )
    transition_terms = outgoing.selectExpr(
        "season_id AS system",
        "origin AS node",
        "episode AS source",
        "moves / visits AS weight",
    )
    constant_terms = visits.selectExpr(
        "season_id AS system", "episode AS node", "double(is_finale) AS weight"
    )
    probabilities = solve_walk_equations(
        transition_terms.unionByName(constant_terms, allowMissingColumns=True)
    ).selectExpr(
        "system AS season_id",
        "node AS episode",
        "least(value, 1) AS finale_probability",
    )
    return visits.drop("is_finale").join(probabilities, ["season_id", "episode"])
