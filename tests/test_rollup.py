"""Test the rollup on a season small enough to verify by hand, and on variations of it.

Each variation is a separate season, so a single rollup run covers all cases.
"""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import PARAMS, create_engagement_df, values, make_engagement_row
from watchthrough.operators.availability import MEASURES, compute_episode_availability
from watchthrough.operators.engagement import (
    with_engaged_flag,
    with_finished_flag,
    with_normalized_episode_date,
)
from watchthrough.operators.metrics import (
    COUNT_SPECS,
    FINISHERS,
    SEQUENTIAL_VIEWERS,
    STARTERS,
    SURVIVORS,
    completion_rates,
)
from watchthrough.operators.rollup import ROLLUP_SCHEMA, completion_rollup
from watchthrough.schema import POSITION, SchemaError

NAN = float("nan")

# Watch minutes per user and episode. Three of the four episodes have been released.
MINUTES_BY_USER = {
    1: {1: 40, 2: 40, 3: 40},
    2: {1: 35, 2: 30},
    3: {1: 1, 2: 10, 3: 30},
    4: {1: 40, 2: 40, 3: 40, 4: 40},
    5: {1: 1},
    6: {1: 2, 3: 29.9},
}


def make_season_rows(
    get_row_overrides=lambda user, episode: {}, **shared_overrides
) -> list[dict]:
    return [
        make_engagement_row(user, episode, minutes, **shared_overrides)
        | get_row_overrides(user, episode)
        for user, episodes in MINUTES_BY_USER.items()
        for episode, minutes in episodes.items()
    ]


def make_movie_rows(intended_total: str) -> list[dict]:
    metadata = {
        "season_number": None,
        "release_model": "Movie",
        "episodes_intended_total": intended_total,
    }
    return [
        make_engagement_row(user, 1, minutes, **metadata)
        for user, minutes in enumerate([40, 10, 1])
    ]


CASES = {
    "plain": make_season_rows(),
    "partner": make_season_rows(
        lambda user, _: {"platform_group": "PARTNER"} if user == 4 else {}
    ),
    "repeat": [
        make_engagement_row(2, 1),
        make_engagement_row(2, 1),
        make_engagement_row(2, 2),
    ],
    "gap": make_season_rows(
        lambda _, episode: {"episode_number": str(episode + 1)} if episode > 2 else {}
    ),
    "offset": make_season_rows(
        lambda _, episode: {"episode_number": str(episode + 13)}
    ),
    "alias": make_season_rows(
        lambda user, episode: (
            {"episode_number": "01"} if (user, episode) == (1, 1) else {}
        )
    ),
    "unnumbered": [*make_season_rows(), make_engagement_row(1, "Special")],
    "two plans": [
        make_engagement_row(1, 1),
        make_engagement_row(1, 2),
        make_engagement_row(1, 3, plan_tier="premium"),
    ],
    "two weeks": make_season_rows(
        lambda user, _: {"cohort_week": 4} if user == 4 else {}
    )
    + [make_engagement_row(5, 4, 0)],
    "tied titles": make_season_rows(
        lambda user, _: {
            "episode_display_title": {1: "B", 2: "B", 3: "A", 4: "A"}.get(user)
        }
    ),
    "idle": [make_engagement_row(1, 1, 0.5)],
    "capped": make_season_rows(release_model="Binge", episodes_initial_drop="3"),
    "exempt": make_season_rows(release_model="Binge", episodes_initial_drop="3"),
    "film": make_movie_rows("0"),
    "blank film": make_movie_rows(" \t"),
    "no season number": make_season_rows(season_number=None),
    "one episode": make_season_rows(episodes_intended_total="1"),
    "unknown total": make_season_rows(episodes_intended_total="TBD"),
    "empty drop": make_season_rows(release_model="Binge", episodes_initial_drop="0"),
    "too old": make_season_rows(series_premiere_dt=date(2023, 12, 31)),
    "future": make_season_rows(series_premiere_dt=date(2024, 6, 1)),
}


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        row | {"season_display_title": case}
        for case, rows in CASES.items()
        for row in rows
    ]
    rollup_df = completion_rollup(
        create_engagement_df(spark, rows),
        replace(PARAMS, no_binge_cap_titles=("exempt",)),
    )
    sorted_rows = (
        completion_rates(rollup_df)
        .orderBy("platform_group", "plan_tier", POSITION, "episode_number")
        .collect()
    )

    def get_case_values(case: str, *columns: str, **filters) -> list:
        rows = [
            row
            for row in sorted_rows
            if row.season_label == case and filters.items() <= row.asDict().items()
        ]
        return [
            (
                row[columns[0]]
                if len(columns) == 1
                else [row[column] for column in columns]
            )
            for row in rows
        ]

    return get_case_values


def test_all_sixteen_counts(result):
    assert result("plain", *COUNT_SPECS) == [
        [3, 5, 5, 4, 2, 1, 2, 1, 2, 1, 5, 1, 4, 1, 3, 1],
        [3, 5, 5, 3, 2, 1, 2, 1, 2, 1, 5, 1, 3, 1, 3, 1],
        [3, 5, 2, 2, 2, 1, 2, 1, 3, 1, 2, 1, 2, 1, 2, 1],
        [1, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 1, 0, 1, 1],
    ]


def test_prerelease_viewing_shifts_final_episode_but_not_penultimate(result):
    assert result("plain", *MEASURES) == [[4, 3, 3, 1, 4, 2]] * 4


def test_completion_rates(result):
    assert result("plain", "survivorship_x_of_any") == [1, 1, 0.4, 0.2]
    assert result("plain", "rate_n_of_all_1_to_n_time") == [1 / 4, 1 / 3, 1 / 2, 1]


def test_segment_without_starters_has_zero_counts_and_null_rates(result):
    assert result("idle", STARTERS, "survivorship_x_of_any") == [[0, None]] * 4


def test_title_platform_filters_episode_lookup_but_not_counts(result):
    rows = result(
        "partner", "episode_number", FINISHERS, SURVIVORS, platform_group="PARTNER"
    )
    assert rows == [["1", 1, 1], ["2", 1, 1], ["3", 1, 1], [None, 0, 1]]


def test_duplicate_row_counts_as_additional_episode(result):
    assert result("repeat", SURVIVORS) == [1, 1, 1, 0]
    assert result("repeat", SEQUENTIAL_VIEWERS) == [0, 0, 1, 0]


def test_numbering_gap_is_skipped_by_rank_but_breaks_sequence(result):
    assert result("gap", "episode_number", FINISHERS, SEQUENTIAL_VIEWERS)[2] == [
        "4",
        3,
        0,
    ]


def test_episode_number_offset_does_not_affect_counts(result):
    assert result("offset", *COUNT_SPECS) == result("plain", *COUNT_SPECS)


def test_zero_padded_and_unpadded_episode_numbers_share_position(result):
    assert result("alias", "episode_number", FINISHERS, threshold_episode_n=1) == [
        ["01", 3],
        ["1", 3],
    ]


def test_non_numeric_episode_ranks_first(result):
    assert result("unnumbered", "episode_number", FINISHERS) == [
        ["Special", 0],
        ["1", 3],
        ["2", 3],
        ["3", 3],
    ]


def test_user_is_counted_separately_per_plan_tier(result):
    assert result("two plans", SURVIVORS, plan_tier="basic") == [1, 1, 0, 0]
    assert result("two plans", SURVIVORS, plan_tier="premium") == [1, 0, 0, 0]


def test_window_with_two_week_numbers_does_not_duplicate_viewers(result):
    assert result("two weeks", SURVIVORS, cohort_week_number=3) == [4, 4, 1, 0]
    assert result("two weeks", SURVIVORS, cohort_week_number=4) == [1, 1, 1, 1]


def test_title_ties_break_lexicographically_with_nulls_last(result):
    assert result("tied titles", "episode_title")[:2] == ["A", "A"]


def test_binge_cap_truncates_season_and_exceeding_it_is_not_completion(result):
    assert result("capped", "episodes_total_adjusted") == [3, 3, 3]
    assert result("capped", "cnt_users_n_of_ge_n_eps_time", SURVIVORS)[2] == [1, 2]
    assert result("exempt", "episodes_total_adjusted") == [4, 4, 4, 4]


@pytest.mark.parametrize("case", ["film", "blank film"])
def test_movie_has_one_position_and_constant_availability(result, case):
    assert result(case, "season_number", POSITION, *MEASURES) == [
        ["0", 1, 0, 0, 0, 1, 0, 0]
    ]
    assert result(case, *COUNT_SPECS) == [
        [1, 2, 2, 2, 2, 0, 2, 0, 0, 0, 2, 0, 2, 0, 0, 0]
    ]


@pytest.mark.parametrize(
    "case",
    ["no season number", "one episode", "unknown total", "empty drop", "too old"],
)
def test_ineligible_seasons_produce_no_rows(result, case):
    assert result(case, POSITION) == []


def test_includes_premieres_after_run_date(result):
    assert result("future", POSITION) == [1, 2, 3, 4]


def test_empty_input_preserves_output_schema(spark):
    rollup_df = completion_rollup(create_engagement_df(spark, []), PARAMS)
    assert rollup_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ROLLUP_SCHEMA
    ]
    assert len(rollup_df.columns) == 39
    assert rollup_df.isEmpty()


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    source_df = (
        create_engagement_df(spark, [])
        .drop("genre")
        .withColumn("user_id", F.col("user_id").cast("string"))
    )
    with pytest.raises(
        SchemaError, match="genre is missing; user_id is string, expected bigint"
    ):
        completion_rollup(source_df, PARAMS)


def test_normalizes_episode_release_dates(spark):
    def make_dates(air_date, available_date) -> dict:
        return {"episode_air_dt": air_date, "episode_available_dt": available_date}

    air_date = date(2024, 1, 8)
    later_date = date(2024, 1, 10)
    cases = [
        (make_engagement_row(0, 2, **make_dates(air_date, later_date)), later_date),
        (make_engagement_row(1, 2, **make_dates(air_date, None)), air_date),
        (
            make_engagement_row(2, 2, **make_dates(air_date, date(2023, 12, 20))),
            air_date,
        ),
        (make_engagement_row(3, 4, **make_dates(None, later_date)), date(2024, 1, 22)),
        (
            make_engagement_row(
                4, 1, **make_dates(None, None), episodes_initial_drop="3"
            ),
            date(2023, 12, 18),
        ),
        (make_engagement_row(5, 10**17, **make_dates(None, None)), None),
        (
            make_engagement_row(
                6, 2, **make_dates(air_date, later_date), release_model="Binge"
            ),
            date(2024, 1, 1),
        ),
        (
            make_engagement_row(
                7, 2, **make_dates(air_date, later_date), release_model=None
            ),
            later_date,
        ),
        (
            make_engagement_row(
                8, 2, **make_dates(air_date, later_date), season_display_title="Listed"
            ),
            air_date,
        ),
        (
            make_engagement_row(
                9, 2, **make_dates(None, later_date), season_display_title="Listed"
            ),
            None,
        ),
    ]
    source_df = create_engagement_df(spark, [row for row, _ in cases])
    normalized_df = with_normalized_episode_date(
        source_df, replace(PARAMS, air_date_titles=("Listed",))
    )
    assert values(normalized_df, "user_id", "normalized_episode_dt") == [
        (row["user_id"], expected) for row, expected in cases
    ]


@pytest.mark.parametrize("percent, marked_counts", [(75, 1), (50, 0)])
def test_engaged_and_finished_flags(spark, percent, marked_counts):
    watch_flag = {"episode_watch_75pct_flag": 1}
    cases = [
        (make_engagement_row(0, 1, None), 0, 0),
        (make_engagement_row(1, 1, NAN, **watch_flag), 0, 0),
        (make_engagement_row(2, 1, 1.5, episode_runtime_minutes=2.0), 0, 1),
        (make_engagement_row(3, 1, 2, **watch_flag), 1, 0),
        *(
            (
                make_engagement_row(
                    4, 1, 40, episode_runtime_minutes=runtime, **watch_flag
                ),
                1,
                marked_counts,
            )
            for runtime in (None, 0.0, NAN)
        ),
    ]
    params = replace(PARAMS, finish_pct_threshold=percent)
    flagged_df = with_finished_flag(
        with_engaged_flag(
            create_engagement_df(spark, [case[0] for case in cases]), params
        ),
        params,
    )
    expected = [(row["user_id"], engaged, finished) for row, engaged, finished in cases]
    assert (
        values(flagged_df, "user_id", "ep_threshold_met", "ep_pct_threshold_met")
        == expected
    )


def test_null_intended_total_yields_null_available_count(spark):
    availability_df = compute_episode_availability(
        create_engagement_df(spark, make_season_rows(episodes_intended_total=None)),
        PARAMS,
    )
    assert values(availability_df, *MEASURES) == [(None, None, 3, 1, 4, 2)]
