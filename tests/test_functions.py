"""Test the distributed helper functions against plain Python reference results."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values
from watchthrough.functions.bitsets import (
    count_distinct_episodes,
    count_viewers_by_episode_set,
    build_episode_bitsets,
)
from watchthrough.functions.cooccurrence import count_co_occurrences
from watchthrough.functions.graphs import (
    find_paths_to_root,
    connected_components,
    page_rank,
    solve_walk_equations,
)
from watchthrough.functions.regression import compute_gram_matrix, fit_treatment_effect
from watchthrough.functions.running import with_earlier
from watchthrough.functions.skew import salted_join
from watchthrough.functions.text import try_parse_long
from watchthrough.session import scoped_settings

LARGEST, SMALLEST = 2**63 - 1, -(2**63)


def create_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def test_try_parse_long_accepts_only_valid_integers(spark):
    valid_cases = {
        "7": 7,
        "007": 7,
        " +7 ": 7,
        "-7": -7,
        str(LARGEST): LARGEST,
        str(SMALLEST): SMALLEST,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "7.0", "7e1", "\t7", "7\n", "- 7", "٧", "TBD", str(LARGEST + 1)]
    )
    text_df = create_df(
        spark, [(text,) for text in valid_cases | invalid_cases], "text"
    )
    assert (
        dict(values(text_df.withColumn("number", try_parse_long("text"))))
        == valid_cases | invalid_cases
    )


def test_episode_bitsets_support_full_long_range(spark):
    numbers = [SMALLEST, -65, -64, -1, 0, 1, 63, 64, 130, LARGEST]
    pairs = [
        (user, number) for user in (1, 2) for number in [*numbers, *numbers, None]
    ] + [(3, 5)]
    df = create_df(spark, pairs, "user_id", "episode")
    assert values(count_distinct_episodes(df, ["user_id"])) == [
        (1, 10),
        (2, 10),
        (3, 1),
    ]
    assert values(
        count_viewers_by_episode_set(build_episode_bitsets(df, ["user_id"]), [])
    ) == [(numbers, 2), ([5], 1)]


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), time, rng.choice([None, None, 1, 5]))
        for time in range(200)
    ]
    running_df = with_earlier(
        create_df(spark, rows, "key", "time", "amount"),
        keys=["key"],
        order=["time"],
        stretch_rows=7,
        total=(F.sum, F.col("amount")),
        previous=(F.max, F.col("time")),
    )
    expected = []
    for key, time, _ in rows:
        preceding = [row for row in rows[:time] if row[0] == key]
        expected.append(
            (
                time,
                sum(row[2] or 0 for row in preceding) or None,
                preceding[-1][1] if preceding else None,
            )
        )
    assert values(running_df, "time", "total", "previous") == expected


def test_counts_co_occurrences_across_batches_and_scopes(spark):
    rng = random.Random(2)
    items = [LARGEST - offset for offset in range(12)]
    baskets = [
        (
            rng.choice([None, "a"]),
            rng.sample(items, rng.choice([0, 1, 3, 12])),
            rng.randint(1, 9),
        )
        for _ in range(60)
    ]
    expected = Counter()
    for scope, basket, viewers in baskets:
        expected.update({(scope, *pair): viewers for pair in product(basket, basket)})
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = count_co_occurrences(
            create_df(spark, baskets, "scope", "basket", "viewers").coalesce(2),
            "basket",
            ["scope"],
        )
        assert {row[:3]: row[3] for row in values(counts_df)} == expected


@pytest.mark.parametrize("max_task_links", [0, 10_000])
def test_connected_components_of_chains_stars_cycles_and_trees(spark, max_task_links):
    rng = random.Random(3)
    nodes = rng.sample(range(2**60, 2**60 + 1_000), 900)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:400]
    tree = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [
        (node, rng.choice(tree[max(index - 4, 0) : index]))
        for index, node in enumerate(tree)
        if index
    ]
    components_df = connected_components(
        create_df(spark, edges * 2, "a", "b"), max_task_links
    )
    assert values(components_df) == sorted(
        (node, min(group)) for group in (chain, star, cycle, tree) for node in group
    )


def test_paths_to_root_exclude_nodes_that_reach_a_cycle(spark):
    rooted_edges = [(0, None), *((node, node - 1) for node in range(1, 20)), (50, 999)]
    cyclic_edges = [
        (60, 60),
        (70, 71),
        (71, 72),
        (72, 70),
        *((node, node - 1) for node in range(73, 90)),
    ]
    paths = dict(
        values(
            find_paths_to_root(
                create_df(spark, rooted_edges + cyclic_edges, "node", "parent")
            )
        )
    )
    assert paths == {node: list(range(node, -1, -1)) for node in range(20)} | {50: [50]}


def test_solves_walk_equations_for_multiple_systems(spark):
    terms = [
        (1, 1, 2, 0.1),
        (1, 2, 1, 0.2),
        (1, 2, None, 0.5),
        (1, 3, 3, 0.5),
        (2, 1, None, 3.0),
    ]
    solution_df = solve_walk_equations(
        create_df(spark, terms, "system", "node", "source", "weight")
    )
    expected = [(1, 1, 0.05 / 0.98), (1, 2, 0.5 / 0.98), (1, 3, 0), (2, 1, 3)]
    np.testing.assert_allclose(values(solution_df), expected, rtol=1e-9)


def test_page_rank_matches_exact_solution_on_large_graph(spark):
    rng, num_nodes = np.random.default_rng(4), 2_500
    sources = rng.integers(100, num_nodes, 20_000)
    targets = rng.zipf(1.2, 20_000) % num_nodes
    weights = rng.integers(1, 9, 20_000)
    edges_df = spark.createDataFrame(
        pa.table({"source": sources, "node": targets, "weight": weights})
    )
    adjacency = np.zeros((num_nodes, num_nodes))
    np.add.at(adjacency, (targets, sources), weights)
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / np.maximum(adjacency.sum(0), 1),
        np.ones(num_nodes),
    )
    scores = values(page_rank(spark.range(num_nodes).toDF("node"), edges_df, 0.85))
    assert np.abs(np.array(scores)[:, 1] - exact / exact.sum()).sum() < 1e-9


def test_salted_join_matches_unsalted_join_and_distributes_hot_and_null_keys(spark):
    skewed_df = spark.range(120_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(-1, 1_000).selectExpr("id AS key", "id * 2 AS value")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left", hint="merge")
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 30_000
        )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_treatment_effect_and_influence_match_full_regression(spark):
    rng = np.random.default_rng(6)
    treatment, control = rng.normal(size=(2, 300))
    design = np.column_stack([treatment + control, np.ones(300), control, 1 - control])
    outcome = 2 * design[:, 0] - control + rng.normal(size=300)
    columns = ["outcome", "treatment", "constant", "control", "redundant"]
    df = create_df(spark, np.column_stack([outcome, design]).tolist(), *columns)

    effect = fit_treatment_effect(compute_gram_matrix(df, columns), *columns)
    estimates, influences = zip(
        *values(
            df.select(effect.value.alias("value"), effect.influence.alias("influence"))
        )
    )
    pseudoinverse = np.linalg.pinv(design)
    assert estimates[0] == pytest.approx(pseudoinverse[0] @ outcome)
    assert influences == pytest.approx(
        sorted(pseudoinverse[0] * (outcome - design @ pseudoinverse @ outcome))
    )
