"""Check the built-in queries against hand-calculated results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from tests.support import (
    NOON,
    PREMIERE_DAY,
    make_play_row,
    values,
    make_engagement_row,
    write_tables,
)
from watchthrough.operators.metrics import FINISHERS, STARTERS
from watchthrough.plans.catalog import QUERIES

MINUTES_PER_DAY = 1_440
FIRST_WEEK = {
    "days_since_premiere": 7,
    "cohort_week": 1,
    "cohort_window_end_dt": date(2024, 1, 7),
}
SEQUEL = {
    "season_display_title": "Show S2",
    "season_number": "2",
    "release_model": "Binge",
    "episodes_initial_drop": "2",
    "episodes_intended_total": "3",
}

# Season 1 has four weekly episodes, the last airing a day after the 21-day window. User 1 watches all four, user 2
# watches all four across two plan tiers, user 3 skips an episode, user 4 stays below the engagement threshold, and
# user 5 is missing from snapshots after the first week. Season 2 is subject to the binge cap.
SAMPLE_TABLES = {
    "episode_engagement": [
        *(
            make_engagement_row(user, 1, minutes, **FIRST_WEEK)
            for user, minutes in [(1, 40), (2, 40), (5, 10)]
        ),
        *(make_engagement_row(1, episode) for episode in (1, 2, 3, 4)),
        *(
            make_engagement_row(2, 1, 30),
            make_engagement_row(2, 2),
            make_engagement_row(2, 3, plan_tier="premium"),
            make_engagement_row(2, 4, plan_tier="premium"),
        ),
        *(
            make_engagement_row(3, 1),
            make_engagement_row(3, 3, 3),
            make_engagement_row(4, 1, 1),
        ),
        *(
            make_engagement_row(*pair, **SEQUEL)
            for pair in [(1, 1), (1, 2), (3, 1), (6, 1), (6, 2), (6, 3), (7, 1)]
        ),
    ],
    "engagement_changes": [
        make_engagement_row(
            5,
            1,
            **FIRST_WEEK,
            change_id=1,
            change_type="delete",
            received_at=datetime(2024, 2, 5, 23),
        ),
    ],
    "seasons": [
        make_engagement_row(0, 1, season_id=1),
        make_engagement_row(0, 1, **SEQUEL, season_id=2, follows_season_id=1),
    ],
    "episodes": [
        {
            "episode_id": episode_id,
            "season_id": season,
            "episode_number": number,
            "episode_air_dt": PREMIERE_DAY,
        }
        for episode_id, season, number in [
            (1, 1, "1"),
            (2, 1, "2"),
            (3, 2, "1"),
            (4, 2, "9"),
        ]
    ],
    "plays": [
        *(
            make_play_row(1, 1, 1),
            make_play_row(2, 1, 2, minute=60),
            make_play_row(3, 1, 1, minute=10 * MINUTES_PER_DAY),
            make_play_row(4, 1, 3, minute=11 * MINUTES_PER_DAY),
        ),
        *(
            make_play_row(5, 2, 2),
            make_play_row(6, 2, 1, minute=2 * MINUTES_PER_DAY),
            make_play_row(7, 3, 1),
            make_play_row(8, 5, 1, seconds=660),
        ),
    ],
    "subscription_events": [
        {
            "subscription_event_id": user,
            "user_id": user,
            "event_kind": "cancel",
            "event_at": NOON + offset,
        }
        for user, offset in [
            (2, timedelta(days=32)),
            (3, timedelta(days=30, minutes=1)),
        ]
    ],
}
DIRTY_TABLES = {
    "episode_engagement": [
        *(
            make_engagement_row(1, 1),
            make_engagement_row(1, "01"),
            make_engagement_row(1, "Special"),
            make_engagement_row(1, 4, genre="drama", platform_group="TV"),
        ),
        *(
            make_engagement_row(
                user, 1, season_display_title="Short", episodes_intended_total="1"
            )
            for user in (1, 2, 2, 3, 4)
        ),
        *(
            make_engagement_row(
                user, 1, season_display_title="Unnumbered", season_number=None
            )
            for user in (1, 2, 3)
        ),
    ]
}

S1 = "season_display_title = 'Show S1'"
DAY_21 = "days_since_premiere = 21"


class QueryCase(NamedTuple):
    """The expected sorted values of ``columns`` for the result rows matching the ``where`` filter."""

    columns: str
    rows: list[tuple]
    where: str = "true"
    tables: str = "service"


CASES = {
    "any_episode_reach": QueryCase(
        f"plan_tier viewers {STARTERS}",
        [("basic", 4, 3), ("premium", 1, 1)],
        f"{S1} AND {DAY_21}",
    ),
    "viewer_episode_arrays": QueryCase(
        "episode_behavior entries engaged_entries",
        [("1:0:0", 1, 0), ("1:1:1,3:1:0", 2, 2)],
        f"{S1} AND user_id IN (3, 4)",
    ),
    "episodic_completion": QueryCase(
        "episode starters engaged_viewers finishers",
        [(1, 3, 3, 3), (2, 3, 2, 2), (3, 3, 2, 1), (4, 3, 1, 1)],
        f"{S1} AND {DAY_21} AND plan_tier = 'basic'",
    ),
    "threshold_sensitivity": QueryCase(
        "min_threshold_mins starters completers finishers",
        [(1, 5, 1, 4), (2, 4, 1, 4), (5, 4, 1, 4), (10, 4, 1, 4)],
        f"{S1} AND {DAY_21} AND finish_pct_threshold = 90",
    ),
    "binge_cap_impact": QueryCase(
        "is_exempt starters capped_completers beyond_cap uncapped_completers",
        [(False, 4, 1, 1, 1)],
    ),
    "user_season_progress": QueryCase(
        "user_id episodes_engaged highest_episode longest_run started_days completed_days",
        [
            (1, 4, 4, 4, 7, 21),
            (2, 4, 4, 4, 7, 21),
            (3, 2, 3, 1, 21, None),
            (5, 1, 1, 1, 7, None),
        ],
        S1,
    ),
    "split_viewer_impact": QueryCase(
        "users viewers split_users user_completers hidden_completers",
        [(3, 4, 1, 2, 1)],
        f"{S1} AND {DAY_21}",
    ),
    "episode_dropoff": QueryCase(
        "episode reached stopped is_worst",
        [(1, 3, 0, False), (2, 3, 0, False), (3, 3, 1, True), (4, 2, 2, False)],
        S1,
    ),
    "episode_viewing_patterns": QueryCase(
        "pattern_rank pattern user_share has_skip",
        [(1, "1,2,3,4", 0.5, False), (2, "1", 0.25, False), (3, "1,3", 0.25, True)],
        S1,
    ),
    "episode_pair_conversion": QueryCase(
        "from_episode to_episode from_finishers both_finishers",
        [(1, 2, 4, 2), (1, 3, 4, 1), (2, 3, 2, 1)],
        f"NOT {S1}",
    ),
    "completion_growth": QueryCase(
        "days_since_premiere starters completers added_completers share_of_latest",
        [(7, 3, 0, None, 0.0), (21, 3, 2, 2, 1.0)],
        S1,
    ),
    "release_model_comparison": QueryCase(
        "release_model starters completers median_rate",
        [("Binge", 4, 2, 0.5), ("Weekly", 3, 2, 2 / 3)],
        DAY_21,
    ),
    "genre_benchmark": QueryCase(
        "season_number genre_rank peer_count peer_rate",
        [("1", 1, 1, 0.5), ("2", 2, 1, 2 / 3)],
        DAY_21,
    ),
    "window_increments": QueryCase(
        "days_since_premiere added_minutes active_viewers new_starters",
        [(7, 90, 3, 3), (21, 284, 5, 2)],
        S1,
    ),
    "cumulative_snapshot_audit": QueryCase(
        "user_id problem minutes_before minutes_after",
        [(2, "shrunk", 40, 30), (5, "missing", 10, None)],
    ),
    "leaked_episode_viewing": QueryCase(
        "episode_number early_rows early_users max_days_early", [("4", 2, 2, 1)]
    ),
    "catalog_availability_gap": QueryCase(
        "season_id days_since_premiere released_episodes unseen_episodes",
        [(1, 7, 2, 1), (1, 21, 2, 0), (2, 21, 2, 1)],
    ),
    "segment_reach_subtotals": QueryCase(
        "subtotal_level plan_tier users",
        [(3, None, 3), (3, None, 4), (6, "basic", 5), (6, "premium", 1), (7, None, 5)],
        f"{DAY_21} AND subtotal_level IN (3, 6, 7)",
    ),
    "next_season_return": QueryCase(
        "from_season depth users returned_users",
        [(1, 1, 1, 0), (1, 2, 1, 1), (1, 4, 2, 1)],
    ),
    "franchise_retention": QueryCase(
        "season_id root_season_id generation starters loyal_users chain_retention",
        [(1, 1, 0, 4, 4, 1.0), (2, 1, 1, 4, 2, 0.5)],
    ),
    "changes_beyond_lookback": QueryCase(
        "lookback_days missed_changes lookback_needed",
        [(35, 1, 36), (70, 0, 36), (105, 0, 36), (140, 0, 36)],
    ),
    "rollup_restatement_diff": QueryCase(
        "metric threshold_episode_n count_before count_after difference",
        [(STARTERS, position, 3, 2, -1) for position in (1, 2, 3, 4)],
        f"metric IN ('{STARTERS}', '{FINISHERS}')",
    ),
    "reconcile_viewing_feeds": QueryCase(
        "agreeing differing delivered_only logged_only delivered_minutes logged_minutes",
        [(1, 2, 0, 3, 90, 61)],
        "days_since_premiere = 7",
    ),
    "in_order_completion": QueryCase(
        "season_id starters in_order_users completers in_order_completers",
        [(1, 4, 3, 2, 1), (2, 1, 1, 0, 0)],
    ),
    "time_to_complete": QueryCase(
        "season_id completers median_hours p90_hours within_day", [(1, 2, 1, 48, 1)]
    ),
    "cancellation_by_completion": QueryCase(
        "season_id completed users cancelled_users",
        [(1, False, 2, 0), (1, True, 2, 1), (2, False, 1, 0)],
    ),
    "season_flow_rank": QueryCase(
        "season_id moves_in moves_out flow_score",
        [(1, 0, 1, 1 / 2.85), (2, 1, 0, 1.85 / 2.85)],
    ),
    "season_metadata_conflicts": QueryCase(
        "attribute attribute_value source_rows",
        [("genre", "Drama", 3), ("genre", "drama", 1)],
        tables="faulty",
    ),
    "dropped_season_audit": QueryCase(
        "reason source_rows users",
        [("missing_season_number", 3, 3), ("unusable_total", 5, 4)],
        tables="faulty",
    ),
    "episode_numbering_audit": QueryCase(
        "distinct_numbers missing_numbers aliased_numbers off_platform_numbers unnumbered_rows",
        [(2, 2, 1, 1, 1)],
        S1,
        "faulty",
    ),
    "co_completed_seasons": QueryCase(
        "titles users support",
        [("Short", 4, 1.0), ("Short | Unnumbered", 3, 0.75), ("Unnumbered", 3, 0.75)],
        tables="faulty",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Yield a future for each selected case. Planning dominates these small queries, so they run concurrently."""
    datasets = {"service": SAMPLE_TABLES, "faulty": DIRTY_TABLES}
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }

    def run_query(name: str, case: QueryCase) -> list:
        return values(
            QUERIES[name](spark.newSession(), data_dirs[case.tables]).filter(
                case.where
            ),
            *case.columns.split(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name, CASES[name]) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name].rows]
