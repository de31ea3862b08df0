"""Tests for analyses and audits on small inputs with hand-computed results."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    PARAMS,
    assert_same_rows,
    create_engagement_df,
    make_play_row,
    make_episode_rows,
    table,
    values,
    make_engagement_row,
)
from watchthrough.operators.audits import audit_title_rules
from watchthrough.operators.households import household_survivorship, assign_households
from watchthrough.operators.pacing import (
    compute_completion_by_day,
    compute_release_lag_audience,
)
from watchthrough.operators.playback import (
    compare_finishers_by_coverage,
    within_episode_retention,
)
from watchthrough.operators.progress import repeated_row_impact, find_stalled_viewers
from watchthrough.operators.report import audit_rollup_cells
from watchthrough.operators.rollup import completion_rollup
from watchthrough.operators.snapshots import audit_snapshot_delivery
from watchthrough.operators.subscriptions import (
    attribute_plans,
    play_plan_attribution,
    signups_by_season,
)
from watchthrough.sources.tables import MAX_TITLE_RULES, Tables, with_title_rules

MINUTES_PER_DAY = 1_440


def plays(spark, *rows: dict):
    return table(spark, "plays", list(rows))


def episodes(spark, count: int):
    return table(spark, "episodes", make_episode_rows(count))


def create_subscription_events_df(spark, *events: tuple):
    """Create events from (user, minutes after noon, kind, plan) tuples, with sequential IDs starting at 1."""
    columns = (
        "subscription_event_id",
        "user_id",
        "event_at",
        "event_kind",
        "plan_tier",
    )
    rows = [
        dict(
            zip(columns, (event_id, user, NOON + timedelta(minutes=minute), kind, plan))
        )
        for event_id, (user, minute, kind, plan) in enumerate(events, 1)
    ]
    return table(spark, "subscription_events", rows)


def test_completion_curve_censors_recent_starters(spark):
    plays_df = plays(
        spark,
        *(make_play_row(1, 1, 1), make_play_row(2, 1, 2, minute=60)),
        *(make_play_row(3, 2, 1), make_play_row(4, 2, 2, minute=5 * MINUTES_PER_DAY)),
        *(make_play_row(5, 3, 1), make_play_row(6, 3, 2, minute=30 * MINUTES_PER_DAY)),
        make_play_row(7, 4, 1, minute=8 * MINUTES_PER_DAY),
    )
    curve_df = compute_completion_by_day(
        plays_df, episodes(spark, 2), replace(PARAMS, run_date=date(2024, 1, 12))
    )
    steps = values(curve_df, "days_after_start", "completers", "censored", "followed")
    assert steps == [(0, 1, 0, 4), (1, 0, 1, 3), (5, 1, 0, 2), (9, 0, 1, 1)]
    assert values(curve_df, "completed_share") == pytest.approx(
        [0.25, 0.25, 0.625, 0.625]
    )


def test_release_lag_is_reported_only_after_window_closes(spark):
    seasons_df = table(
        spark,
        "seasons",
        [{"season_id": 1, "release_model": "Binge", "series_premiere_dt": NOON.date()}],
    )
    plays_df = plays(
        spark,
        *(
            make_play_row(day, day, 1, minute=day * MINUTES_PER_DAY)
            for day in (-1, 0, 3, 4)
        ),
        make_play_row(9, 9, 1, seconds=5),
    )
    audience_df = compute_release_lag_audience(
        plays_df,
        episodes(spark, 1),
        seasons_df,
        replace(PARAMS, run_date=date(2024, 1, 9)),
    )
    assert values(audience_df) == [(1, 1, NOON.date(), 4, 2, 3, None, None)]


def test_engagement_date_is_when_cumulative_watch_time_reaches_threshold(spark):
    seasons_df = table(
        spark,
        "seasons",
        [{"season_id": 1, "release_model": "Binge", "series_premiere_dt": NOON.date()}],
    )
    short_play = make_play_row(1, 7, 1, seconds=5)
    later_play = make_play_row(2, 7, 1, minute=20 * MINUTES_PER_DAY)
    partial_plays = make_play_row(3, 8, 1, seconds=60), make_play_row(
        4, 8, 1, minute=2 * MINUTES_PER_DAY, seconds=60
    )
    plays_df = plays(spark, short_play, later_play, *partial_plays, *partial_plays)
    assert values(
        compute_release_lag_audience(plays_df, episodes(spark, 1), seasons_df, PARAMS)
    )[0][3:] == (2, 0, 1, 1, 2)
    curve_df = compute_completion_by_day(plays_df, episodes(spark, 1), PARAMS)
    assert values(curve_df, "days_after_start", "completers") == [(2, 1), (20, 1)]


def test_plan_attribution_is_independent_of_short_log_threshold(spark, rough_dir):
    plays_df, events_df = (
        Tables(spark, rough_dir).read(name) for name in ("plays", "subscription_events")
    )
    assert_same_rows(
        attribute_plans(plays_df, events_df, short_log_events=2),
        attribute_plans(plays_df, events_df),
    )


def test_plan_attribution_uses_latest_event_as_of_play_start(spark):
    events_df = create_subscription_events_df(
        spark,
        (7, 0, "start", "basic"),
        (7, 0, "switch", "premium"),
        (7, MINUTES_PER_DAY, "cancel", "premium"),
    )
    plays_df = plays(
        spark,
        make_play_row(1, 7, 1, minute=-1),
        make_play_row(2, 7, 1),
        make_play_row(3, 7, 1, minute=9 * MINUTES_PER_DAY),
        make_play_row(4, None, 1),
    )
    attributed_rows = values(
        play_plan_attribution(plays_df, events_df),
        "play_id",
        "subscription_event_id",
        "plan_tier",
    )
    assert attributed_rows == [
        (1, None, None),
        (2, 2, "premium"),
        (3, 3, None),
        (4, None, None),
    ]


def test_signup_attribution_requires_engaged_play_within_one_week(spark):
    events_df = create_subscription_events_df(
        spark,
        *((user, 0, "start", "basic") for user in (1, 2, 3, 4)),
        (1, 20 * MINUTES_PER_DAY, "start", "basic"),
    )
    plays_df = plays(
        spark,
        *(make_play_row(1, 1, 1), make_play_row(2, 1, 2, minute=21 * MINUTES_PER_DAY)),
        make_play_row(3, 2, 1, minute=7 * MINUTES_PER_DAY),
        make_play_row(4, 3, 1, minute=7 * MINUTES_PER_DAY + 1),
        make_play_row(5, 4, 1, seconds=119),
    )
    assert values(
        signups_by_season(plays_df, episodes(spark, 2), events_df, PARAMS)
    ) == [(1, 3, 2, 1, 0.5)]


def test_rewatching_adds_time_but_no_coverage(spark):
    rewatch = make_play_row(2, 7, 1, seconds=240, start_offset_seconds=60)
    plays_df = plays(
        spark,
        make_play_row(1, 7, 1, seconds=240),
        rewatch,
        rewatch,
        make_play_row(3, 8, 1, start_offset_seconds=121),
    )
    assert values(
        compare_finishers_by_coverage(plays_df, episodes(spark, 1), PARAMS)
    ) == [(1, 2, 2, 1, pytest.approx((300 + 479) / 1_200))]
    curve = values(
        within_episode_retention(plays_df, episodes(spark, 1)),
        "minute_mark",
        "watching_users",
    )
    assert curve == list(enumerate([1, 1, 1, 2, 2, 1, 1, 1, 1, 1]))


def test_households_link_transitively_by_private_device_and_sum_watch_time(spark):
    private_edges = [(1, 10), (2, 10), (2, 11), (3, 11)]
    public_edges = [(user, 99) for user in range(3, 12)]
    rows = [
        make_play_row(i, user, 1, seconds=25, device_id=device)
        for i, (user, device) in enumerate(private_edges + public_edges)
    ]
    households_df = assign_households(plays(spark, *rows))
    assert values(households_df) == [
        (user, 1 if user <= 3 else user) for user in range(1, 12)
    ]
    curve_df = household_survivorship(
        plays(spark, *rows), episodes(spark, 1), households_df, PARAMS
    )
    assert values(curve_df, "households", "members") == [(1, 3)]


def test_duplicate_row_impact_counts_false_and_missed_completers(spark):
    episodes_by_user = {
        1: [1, 2, 3, 4],
        2: [1, 2, 3, 3],
        3: [1, 2, 3, 4, "Special"],
        4: [None],
    }
    rows = [
        make_engagement_row(user, episode)
        for user, episodes in episodes_by_user.items()
        for episode in episodes
    ]
    [row] = values(repeated_row_impact(create_engagement_df(spark, rows), PARAMS))
    assert row[4:] == (4, 3, 2, 1, 1)


def test_rollup_audit_counts_anomalous_cells_by_type(spark):
    finished_unengaged = make_engagement_row(
        2, 1, 1.0, episode_runtime_minutes=1.0, plan_tier="premium"
    )
    rows = [
        make_engagement_row(1, 1),
        make_engagement_row(1, "01"),
        make_engagement_row(1, 2),
        finished_unengaged,
    ]
    audit_df = audit_rollup_cells(
        completion_rollup(create_engagement_df(spark, rows), PARAMS)
    )
    anomaly_columns = [
        "repeated_cells",
        "unnamed_cells",
        "overfinished_cells",
        "rising_cells",
    ]
    assert values(audit_df, "cells", *anomaly_columns) == [(8, 2, 4, 1, 1)]


def test_only_users_who_are_behind_and_made_no_progress_are_stalled(spark):
    windows_by_user = {
        1: ([1], [1]),
        2: ([1], [1, 2]),
        3: ([1, 2, 3], [1, 2, 3]),
        4: ([], [1]),
        5: ([1, 2], []),
    }
    rows = [
        make_engagement_row(user, episode, days_since_premiere=days)
        for user, windows in windows_by_user.items()
        for days, episodes in zip((14, 21), windows)
        for episode in episodes
    ]
    assert values(
        find_stalled_viewers(create_engagement_df(spark, rows), PARAMS),
        "user_id",
        "episodes_behind",
    ) == [(1, 2), (5, 1)]


def test_snapshot_is_due_one_day_after_window_ends(spark):
    rows = [
        make_engagement_row(1, 1, days_since_premiere=7),
        make_engagement_row(2, 1, days_since_premiere=7),
        make_engagement_row(1, 1),
    ]
    seasons_df = table(spark, "seasons", rows[:1])
    audit_df = audit_snapshot_delivery(
        create_engagement_df(spark, rows),
        seasons_df,
        replace(PARAMS, run_date=date(2024, 1, 22)),
    )
    statuses = values(audit_df, "days_since_premiere", "status", "rows_short")
    assert statuses == [(7, "delivered", 0), (14, "missing", 2), (21, "short", 1)]


def test_undelivered_season_is_missing_and_unmatched_key_is_never_due(spark):
    seasons_df = table(spark, "seasons", [make_engagement_row(1, 1)])
    unmatched_df = create_engagement_df(
        spark, [make_engagement_row(1, 1, season_number=None)]
    )
    audit_df = audit_snapshot_delivery(
        unmatched_df, seasons_df, replace(PARAMS, run_date=date(2024, 1, 8))
    )
    statuses = values(
        audit_df, "season_number", "days_since_premiere", "source_rows", "status"
    )
    assert statuses == [(None, 21, 1, "unknown_season"), ("1", 7, 0, "missing")]


def test_rule_for_season_before_cutoff_has_no_lookback_rows(spark):
    rules_df = table(
        spark,
        "title_rules",
        [{"season_display_title": "Show S1", "rule_name": "use_air_date"}],
    )
    pre_cutoff_df = create_engagement_df(
        spark, [make_engagement_row(1, 1, series_premiere_dt=date(2023, 12, 31))]
    )
    assert values(
        audit_title_rules(pre_cutoff_df, rules_df, PARAMS),
        "applicable_rows",
        "lookback_rows",
    ) == [(1, 0)]


def test_rule_limit_ignores_duplicate_and_unknown_rules(spark):
    rules_df = spark.range(3 * MAX_TITLE_RULES).selectExpr(
        "'Show S1' AS season_display_title",
        "if(id % 2 = 0, 'use_air_date', string(id)) AS rule_name",
    )
    assert with_title_rules(PARAMS, rules_df).air_date_titles == ("Show S1",)


def test_rule_audit_suggests_match_for_misspelled_title(spark):
    rules = [
        ("Show S1", "no_binge_cap"),
        *[("Show S1", "use_air_date")] * 2,
        ("show s1 ", "use_air_date"),
    ]
    rules_df = table(
        spark,
        "title_rules",
        [{"season_display_title": title, "rule_name": rule} for title, rule in rules],
    )
    assert values(
        audit_title_rules(
            create_engagement_df(
                spark, [make_engagement_row(1, 1), make_engagement_row(1, "Special")]
            ),
            rules_df,
            PARAMS,
        )
    ) == [
        ("Show S1", "no_binge_cap", 1, 2, 0, 0, None),
        ("Show S1", "use_air_date", 2, 2, 1, 1, None),
        ("show s1 ", "use_air_date", 1, 0, 0, 0, "Show S1"),
    ]
