"""Test the models' output schemas, accuracy on held-out data and absence of data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import PARAMS, create_engagement_df, values, make_engagement_row
from watchthrough.models import forecast, recommendations, release_effect, segments
from watchthrough.schema import DAYS_SINCE_PREMIERE, PREMIERE, SEASON_KEY
from watchthrough.session import scoped_settings
from watchthrough.sources.tables import Tables
from watchthrough.sources.workspace import materialize


@pytest.fixture(params=["rough_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_source_as_of(spark, data_dir: str, days: int):
    """Read the source, dropping windows more than ``days`` days after a recent premiere."""
    source_df = Tables(spark, data_dir).read("episode_engagement")
    return source_df.where(
        (F.col(PREMIERE) < F.lit(PARAMS.cutoff)) | (F.col(DAYS_SINCE_PREMIERE) <= days)
    )


def test_forecast_is_robust_to_null_season_keys(spark, sample_dir):
    source_df = Tables(spark, sample_dir).read("episode_engagement")
    corrupted_df = source_df.withColumns(
        {
            name: F.when(F.rand(seed) > 0.03, F.col(name))
            for seed, name in enumerate(SEASON_KEY)
        }
    )
    labeled_df = forecast.forecast_survivorship(
        materialize(corrupted_df, "damaged"), PARAMS
    ).dropna(subset="day70_users")
    relative_error = (
        "sum(abs(forecast_users - day70_users)) / sum(abs(day14_users - day70_users))"
    )
    assert labeled_df.selectExpr(relative_error).first()[0] < 0.5


def test_identical_users_form_one_segment(spark):
    identical_users_df = create_engagement_df(
        spark, [make_engagement_row(1, 1), make_engagement_row(2, 1)]
    )
    assert values(segments.cluster_viewers(identical_users_df, PARAMS), "segment") == [
        0,
        0,
    ]


def test_held_out_title_does_not_leak_into_recommender(spark):
    histories_df = spark.createDataFrame(
        [(0, ["Alone", "B", "C"]), (1, ["B"])], "user_id long, titles array<string>"
    )
    assert values(
        recommendations.evaluate_recommendations(histories_df),
        "user_id",
        "season_display_title",
    ) == [(1, "C")]


def test_recommendations_scale_to_large_catalog_without_broadcast(spark):
    """Each synthetic user watches the hit title and three of the four titles in one of 5,000 franchises."""
    titles_expr = "transform(sequence(1, 3), n -> string(id DIV 4 * 4 + (id + n) % 4)) || array('hit') AS titles"
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recs_pdf = recommendations.recommend(
            spark.range(20_000).selectExpr("id AS user_id", titles_expr)
        ).toPandas()
    top_ranked_pdf = recs_pdf[recs_pdf.recommendation_rank == 1]
    assert len(recs_pdf) == 10 * 20_000 and "hit" not in set(
        recs_pdf.season_display_title
    )
    assert (
        top_ranked_pdf.season_display_title == top_ranked_pdf.user_id.astype(str)
    ).all()


def test_release_effect_controls_for_all_genres_and_counts_exclusions(spark):
    """In this synthetic data only genre affects completion, and high-completion genres are mostly weekly."""
    rows = [make_engagement_row(1, 1, season_display_title="Too young")]
    for genre in range(60):
        for show_index, is_weekly in enumerate([True, False, genre % 2 == 0]):
            season = {
                "season_display_title": f"Show {genre}-{show_index}",
                "genre": f"Genre {genre}",
                "release_model": "Weekly" if is_weekly else "Binge",
                "episodes_initial_drop": "1" if is_weekly else "2",
                "episodes_intended_total": "2",
            }
            watched = [(user, 1) for user in range(4)] + [
                (user, 2) for user in range(1 if genre % 2 else 3)
            ]
            rows += [
                make_engagement_row(*pair, days_since_premiere=days, **season)
                for pair in watched
                for days in (70, 91)
            ]
    unadjusted, by_season, by_viewer = release_effect.estimate_release_model_effect(
        create_engagement_df(spark, rows), PARAMS
    ).collect()
    assert (unadjusted.effect, by_season.effect, by_viewer.effect) == pytest.approx(
        (1 / 6, 0, 0), abs=1e-9
    )
    assert (
        unadjusted.weekly_seasons,
        unadjusted.excluded_weekly_seasons,
        unadjusted.excluded_binge_seasons,
    ) == (90, 1, 0)


def test_release_effect_is_recovered_despite_confounding(spark):
    """Synthetic weekly releases lower completion by 0.1, but attract more engaged users and are more often dramas."""
    rng = random.Random(4)
    rows = []
    for show_index in range(40):
        is_weekly, num_episodes = show_index % 2 == 0, rng.choice([2, 3])
        is_drama = rng.random() < (0.75 if is_weekly else 0.25)
        season = {
            "season_display_title": f"Show {show_index}",
            "genre": "Drama" if is_drama else None,
            "release_model": "Weekly" if is_weekly else "Binge",
            "episodes_initial_drop": "1" if is_weekly else str(num_episodes),
            "episodes_intended_total": str(num_episodes),
        }
        rows += [
            make_engagement_row(None, episode, days_since_premiere=70, **season)
            for episode in range(1, num_episodes + 1)
        ]
        for user in range(700):
            is_high_engagement = user % 2 == 0
            if rng.random() < (0.6 if is_high_engagement == is_weekly else 0.15):
                completes = (
                    rng.random()
                    < 0.3
                    + 0.4 * is_high_engagement
                    + 0.2 * is_drama
                    - 0.1 * is_weekly
                    - 0.1 * (num_episodes == 3)
                )
                watched = range(1, num_episodes + 1 if completes else 2)
                rows += [
                    make_engagement_row(user, episode, days_since_premiere=91, **season)
                    for episode in watched
                ]

    unadjusted, by_season, by_viewer = release_effect.estimate_release_model_effect(
        create_engagement_df(spark, rows), PARAMS
    ).collect()
    assert unadjusted.effect > by_season.effect > 0.1
    assert by_viewer.effect == pytest.approx(-0.1, abs=0.04)
    assert by_viewer.ci_low < -0.1 < by_viewer.ci_high < 0
    assert (by_viewer.weekly_seasons, by_viewer.binge_seasons) == (20, 20)


def test_unadjusted_release_effect_is_rate_difference_with_clustered_standard_errors(
    spark,
):
    completer_counts = {("Weekly", "1"): [1, 3], ("Binge", "2"): [2, 4]}
    rows = [
        make_engagement_row(
            user,
            episode,
            season_display_title=f"{release_model} {count}",
            release_model=release_model,
            episodes_initial_drop=initial_drop,
            episodes_intended_total="2",
            days_since_premiere=days,
        )
        for (release_model, initial_drop), counts in completer_counts.items()
        for count in counts
        for user in range(count * 10, count * 10 + 5)
        for episode in ((1, 2) if user % 10 < count else (1,))
        for days in (70, 91)
    ]
    unadjusted, _, by_viewer = release_effect.estimate_release_model_effect(
        create_engagement_df(spark, rows), PARAMS
    ).collect()
    assert (unadjusted.effect, unadjusted.standard_error) == pytest.approx(
        (0.4 - 0.6, (4 * 0.1**2 * 4 / 3) ** 0.5)
    )
    assert by_viewer.effect is None
