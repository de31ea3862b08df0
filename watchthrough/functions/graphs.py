"""Iterative graph algorithms. Intermediate results are checkpointed to shared storage to survive executor loss."""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.skew import salted_join
from watchthrough.sources.workspace import materialize

MAX_TASK_LINKS = 200_000
STEPS_PER_CHECKPOINT = 8


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest node id in its ``component``.

    Each iteration contracts every node into a pseudo-randomly chosen neighbour. This shrinks any graph,
    including long paths, by a constant fraction, and high-degree nodes are only aggregated, never collected.
    Once at most ``max_task_links`` edges remain, a single task finishes with union-find.
    """
    contractions = []
    while not contractions or edges.count() > max_task_links:
        min_hash_node = F.expr(
            f"if(xxhash64({len(contractions)}, a) < xxhash64({len(contractions)}, b), a, b)"
        )
        neighbours = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("neighbour")
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(contractions)), "neighbour")
        )
        contractions.append(
            materialize(
                neighbours.groupBy("node").agg(representative.alias("label")), "merges"
            )
        )
        with_ids = edges.withColumn("link", F.xxhash64("a", "b"))
        merged = _relabel(
            _relabel(with_ids, "a", "link", contractions[-1]),
            "b",
            "link",
            contractions[-1],
        ).where("a != b")
        edges = materialize(
            merged.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )

    labels = _label_components_in_one_task(edges)
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "label", "node", labels), "labels")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return salted_join(labels, component_ids, "label", "node").select(
        "node", "component"
    )


def find_paths_to_root(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers and return the path from each ``node`` to its root as ``chain``.

    A root's parent is null or missing from ``nodes``. Nodes that lead into a cycle are dropped. Each
    iteration self-joins the paths (pointer jumping), so the iteration count is logarithmic in the depth.
    """
    with_parents = nodes.join(
        nodes.selectExpr("node AS next"), F.col("parent") == F.col("next"), "left"
    )
    paths = with_parents.select("node", F.array("node").alias("chain"), "next")
    while not paths.where("next IS NOT NULL").isEmpty():
        joined = paths.join(paths.toDF("next", "rest", "after_rest"), "next", "left")
        extended = joined.selectExpr(
            "node",
            "if(next IS NULL, chain, chain || rest) AS chain",
            "after_rest AS next",
        )
        # A cycle appears as a repeated node, or as a null path once the rest of the path has been dropped.
        paths = materialize(
            extended.where(F.array_distinct("chain") == F.col("chain")), "chains"
        )
    return paths.select("node", "chain")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning the stationary probability of each ``node`` as ``share``.

    With probability ``damping``, the random walk follows one of the ``edges`` (``source``, ``node``, ``weight``)
    in proportion to its weight. Otherwise, and always from a dangling node, it teleports to a random node.

    Each iteration is a join and scales the error by at most ``damping``, which bounds the iteration count.
    Iteration stops early once the L1 error is guaranteed to be below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = salted_join(edges, out_weights, "source", "node").selectExpr(
        "source", "node", "weight / total AS chance"
    )
    transitions = materialize(transitions, "chances")
    ranks = nodes.join(out_weights.toDF("node", "total"), "node", "left").selectExpr(
        "node", "total", "1D AS value"
    )
    ranks = materialize(ranks.withColumn("before", F.lit(0.0)), "ranks")

    error_decay = damping**STEPS_PER_CHECKPOINT
    for _ in range(2 * ceil(log(tolerance) / log(error_decay))):
        agg_exprs = (
            "count(*)",
            "sum(value)",
            "sum(if(total IS NULL, 0, value))",
            "sum(abs(value - before))",
        )
        num_nodes, total_mass, non_dangling_mass, l1_delta = ranks.selectExpr(
            *agg_exprs
        ).first()
        if (
            not num_nodes
            or l1_delta * error_decay / (1 - error_decay) <= tolerance * total_mass
        ):
            break
        # Any uniform teleport value gives the same normalized ranks; conserving total mass converges fastest.
        teleports = ranks.select(
            "node",
            F.lit((total_mass - damping * non_dangling_mass) / num_nodes).alias(
                "value"
            ),
        )
        new_ranks = ranks.select("node", "value")
        for _ in range(STEPS_PER_CHECKPOINT):
            joined = transitions.join(new_ranks.toDF("source", "value"), "source")
            contributions = teleports.union(
                joined.select("node", damping * F.col("chance") * F.col("value"))
            )
            new_ranks = contributions.groupBy("node").agg(F.sum("value").alias("value"))
        ranks = materialize(
            new_ranks.join(
                ranks.selectExpr("node", "total", "value AS before"), "node"
            ),
            "ranks",
        )
    return ranks.select(
        "node",
        (F.col("value") / F.lit(ranks.agg(F.sum("value")).first()[0])).alias("share"),
    )


def solve_walk_equations(terms: DataFrame) -> DataFrame:
    """Solve value(``node``) = sum of ``weight`` * value(``source``) for each linear ``system``.

    A null source represents the constant 1, and every source must have terms of its own. The weights
    must describe an absorbing random walk, which guarantees a unique solution.

    Intended for many small systems, such as the episodes of each season. Each is solved exactly and independently.
    """

    def solve_system(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, row_indices = np.unique(pdf["node"], return_inverse=True)
        col_indices = np.where(
            pdf["constant"], len(nodes), np.searchsorted(nodes, pdf["source"])
        )
        weights = np.zeros((len(nodes), len(nodes) + 1))
        np.add.at(weights, (row_indices, col_indices), pdf["weight"])
        values = np.linalg.solve(np.eye(len(nodes)) - weights[:, :-1], weights[:, -1])
        # Nodes unreachable from a constant term are exactly zero, so discard the solver's rounding error.
        reachable = frontier = weights[:, -1] > 0
        while frontier.any():
            frontier = (weights[:, :-1][:, frontier] > 0).any(axis=1) & ~reachable
            reachable = reachable | frontier
        values[~reachable] = 0.0
        return pd.DataFrame(
            {"system": pdf["system"].iloc[0], "node": nodes, "value": values}
        )

    # Pandas would cast a column of 64-bit ids with nulls to float.
    without_nulls = terms.withColumns(
        {"constant": F.col("source").isNull(), "source": F.coalesce("source", "node")}
    )
    return without_nulls.groupBy("system").applyInPandas(
        solve_system, "system long, node long, value double"
    )


def _relabel(df: DataFrame, column: str, salt_by: str, labels: DataFrame) -> DataFrame:
    replacements = labels.select(
        F.col("node").alias(column), F.col("label").alias("replacement")
    )
    joined = salted_join(df, replacements, column, salt_by, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )


def _label_components_in_one_task(edges: DataFrame) -> DataFrame:
    """Assign connected nodes the same ``label`` with union-find. The caller must ensure the edges fit in one task."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                grandparent = parents[parents[node]]
                parents[node] = grandparent
                node = grandparent
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                parents[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            {"node": list(parents), "label": [find_root(node) for node in parents]},
            dtype="int64",
        )

    return edges.coalesce(1).mapInPandas(union_find, "node long, label long")
