"""Tests comparing sketches, panel estimates and the episode Markov chain with exact results."""

from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    PARAMS,
    create_engagement_df,
    make_play_row,
    run_sql,
    make_episode_rows,
    table,
    values,
    make_engagement_row,
)
from watchthrough.operators import estimates
from watchthrough.plans.catalog import QUERIES
from watchthrough.plans.sql import build_statement
from watchthrough.schema import DAYS_SINCE_PREMIERE, POSITION, SEASON_KEY


@pytest.fixture(params=["rough_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_exact_results(
    spark, data_dir: str, query_name: str, sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join the query's estimates to the exact results of ``sql``, asserting that both have the same keys."""
    estimated_df = QUERIES[query_name](spark, data_dir).toArrow().to_pandas()
    exact_df = run_sql(data_dir, sql).to_pandas()
    joined_df = estimated_df.merge(exact_df, on=join_keys, validate="one_to_one")
    assert len(joined_df) == len(estimated_df) == len(exact_df) > 0
    return joined_df


def create_engaged_users_df(spark, users: range, **overrides):
    """Create a DataFrame with one engaged row per user."""
    user_id_col = F.explode(F.sequence(F.lit(users[0]).cast("long"), F.lit(users[-1])))
    return create_engagement_df(
        spark, [make_engagement_row(0, 1, **overrides)]
    ).withColumn("user_id", user_id_col)


def test_segment_reach(spark, data_dir):
    sql = build_statement("exact_segment_reach")
    join_keys = ["subtotal_level", "genre", "platform_group", "plan_tier"]
    joined_df = join_with_exact_results(
        spark, data_dir, "approx_segment_reach", sql, join_keys
    )
    assert (
        abs(joined_df.approx_users - joined_df.users)
        <= np.maximum(0.05 * joined_df.users, 3)
    ).all()


def test_rolling_reach(spark, data_dir):
    sql = build_statement("exact_rolling_reach")
    joined_df = join_with_exact_results(
        spark, data_dir, "approx_rolling_reach", sql, ["season_id", "reach_date"]
    )
    assert (joined_df.play_count == joined_df.plays).all()
    assert (
        abs(joined_df.approx_users - joined_df.users)
        <= np.maximum(0.05 * joined_df.users, 3)
    ).all()


def test_watch_share_quantiles(spark, data_dir):
    sql = build_statement("watch_shares")
    joined_df = join_with_exact_results(
        spark,
        data_dir,
        "approx_watch_share_quantiles",
        sql,
        [*SEASON_KEY, "episode_number", DAYS_SINCE_PREMIERE],
    )
    for row in joined_df.itertuples():
        assert row.source_rows == len(row.shares)
        quantiles = {
            0.1: row.share_p10,
            0.25: row.share_p25,
            0.5: row.share_p50,
            0.9: row.share_p90,
        }
        for quantile, estimate in quantiles.items():
            assert (
                (row.shares < estimate).mean() - 0.01
                <= quantile
                <= (row.shares <= estimate).mean() + 0.01
            )


def test_audience_overlap(spark, data_dir):
    sql = build_statement("title_audiences")
    audiences = {
        row["title"]: set(row["users"]) for row in run_sql(data_dir, sql).to_pylist()
    }
    rows = values(QUERIES["approx_audience_overlap"](spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, estimate in rows:
        exact_jaccard = len(audiences[a] & audiences[b]) / len(
            audiences[a] | audiences[b]
        )
        assert abs(estimate - exact_jaccard) <= 0.005 + 0.2 * exact_jaccard


def test_sketches_of_large_audiences_stay_small_and_accurate(spark):
    audiences = {
        "a": range(300_000),
        "b": range(200_000, 500_000),
        "c": range(295_000, 305_000),
        "d": range(-50, 0),
    }
    engagement_df = create_engagement_df(spark, [])
    for title, users in audiences.items():
        engagement_df = engagement_df.unionByName(
            create_engaged_users_df(spark, users, season_display_title=title)
        )
    title_sketches_df = estimates.build_title_sketches(engagement_df, PARAMS)
    segment_sketches_df = estimates.build_segment_sketches(engagement_df, PARAMS)

    assert (
        max(
            map(
                len,
                values(title_sketches_df, "sketch")
                + values(segment_sketches_df, "sketch"),
            )
        )
        < 70_000
    )
    assert values(
        estimates.approx_segment_reach(segment_sketches_df), "approx_users"
    ) == pytest.approx([500_050] * 8, rel=0.05)
    for a, b, estimate in values(estimates.approx_audience_overlap(title_sketches_df)):
        exact_jaccard = len(set(audiences[a]) & set(audiences[b])) / len(
            set(audiences[a]) | set(audiences[b])
        )
        assert abs(estimate - exact_jaccard) <= 0.005 + 0.2 * exact_jaccard


def test_rolling_reach_deduplicates_large_returning_audience(spark):
    daily_plays_df = table(
        spark, "plays", [make_play_row(day, 0, 1, minute=day * 1_440) for day in (0, 1)]
    )
    plays_df = daily_plays_df.withColumn(
        "user_id", F.expr("explode(sequence(1L, 100000L))")
    ).withColumn("play_id", F.expr("user_id * 2 + play_id"))
    reach_df = estimates.approx_rolling_reach(
        plays_df, table(spark, "episodes", make_episode_rows(1)), PARAMS
    )
    assert values(reach_df, "approx_users") == pytest.approx([100_000] * 29, rel=0.05)


def test_panel_is_deterministic_ten_percent_user_sample(spark):
    panel_users = values(
        estimates.sample_user_panel(create_engaged_users_df(spark, range(50_000))),
        "user_id",
    )
    assert len(panel_users) == pytest.approx(5_000, rel=0.05)
    assert (
        values(
            estimates.sample_user_panel(
                create_engaged_users_df(
                    spark, range(50_000), genre="Other"
                ).repartition(3)
            ),
            "user_id",
        )
        == panel_users
    )
    assert estimates.sample_user_panel(
        create_engagement_df(spark, [make_engagement_row(None, 1)]), one_in=1
    ).isEmpty()


def test_panel_survivorship(spark, data_dir):
    panel_users = set(
        values(
            estimates.sample_user_panel(
                spark.read.parquet(f"{data_dir}/episode_engagement.parquet")
            ),
            "user_id",
        )
    )
    sql = build_statement("surviving_users")
    estimated_df = QUERIES["panel_survivorship"](spark, data_dir).toArrow().to_pandas()
    joined_df = (
        run_sql(data_dir, sql)
        .to_pandas()
        .merge(estimated_df, "outer", on=[*SEASON_KEY, DAYS_SINCE_PREMIERE, POSITION])
    )
    assert len(estimated_df) > 0
    assert list(joined_df.panel_users.fillna(0)) == [
        len(panel_users.intersection(users)) for users in joined_df.user_ids
    ]
    assert (
        abs(joined_df.estimated_users.fillna(0) - joined_df.users)
        <= 40 + 15 * np.sqrt(joined_df.users)
    ).all()


def test_finale_reach_probability(spark, data_dir):
    sql = build_statement("episode_paths")
    visits = Counter()
    transitions = defaultdict(Counter)
    finales = set()
    for row in run_sql(data_dir, sql).to_pylist():
        path = [(row["season_id"], episode) for episode, _ in groupby(row["played"])]
        finale = (row["season_id"], row["finale"])
        finales.add(finale)
        path = path[: path.index(finale) + 1] if finale in path else path
        visits.update(path)
        for src, dst in zip(path, path[1:]):
            transitions[src][dst] += 1

    def update_probabilities(probabilities: dict) -> dict:
        return {
            src: (src in finales)
            + sum(count * probabilities[dst] for dst, count in transitions[src].items())
            / visits[src]
            for src in visits
        }

    probabilities = dict.fromkeys(visits, 0.0)
    while (next_probabilities := update_probabilities(probabilities)) != probabilities:
        probabilities = next_probabilities
    rows = values(QUERIES["finale_reach_probability"](spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == visits
    assert {row[:2]: row[3] for row in rows} == pytest.approx(
        probabilities, rel=1e-9, abs=0
    )
