"""Small synthetic tables with frequent data quality issues and key collisions."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import PARAMS, write_tables

NAN, INFINITY = float("nan"), float("inf")
LARGEST, SMALLEST = str(2**63 - 1), str(-(2**63))

# Plays and billing events cluster around New York's DST transition, when clocks skip from 2:00 to 3:00.
_DST_TRANSITION = datetime(2024, 3, 10, 2)
_PANEL_USER = 14
_USERS = [None, -7, 0, *range(1, 12), _PANEL_USER, 2**62 + 1, 2**62 + 2]

_HUGE_NUMBERS = [LARGEST, SMALLEST, "9" * 20]
_EDGE_CASE_VALUES = {
    "season_display_title": [None, "", "show 1", ' A, "B" \\N\r\né星 '],
    "series_display_title": [None, "", "Series 0"],
    "season_number": [None, "0", "01", "x", LARGEST],
    "genre": [None, "drama", ""],
    "is_original": [None, False],
    "release_model": [None, "weekly", "Binge", "Weekly", "Binge "],
    "episodes_initial_drop": [None, "", "0", "-1", "03", "n/a"],
    "episodes_intended_total": [
        None,
        "",
        " \t",
        "\u00a0",
        "0",
        "1",
        "-1",
        " 6 ",
        "TBD",
        "+3",
        "4.0",
        "\t4",
    ],
    "series_premiere_dt": [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 5, 1),
    ],
    "episode_number": [
        None,
        "",
        "01",
        " 2 ",
        "+3",
        "-1",
        "0",
        "2.0",
        "3\n",
        "1:0",
        "Special",
        *_HUGE_NUMBERS,
    ],
    "episode_display_title": [
        None,
        "",
        " padded ",
        'comma, "quote"\nbreak',
        "\U0001f600",
        "\uffee",
        "x" * 1500,
    ],
    "episode_air_dt": [None, date(2020, 1, 1), date(2025, 1, 1)],
    "episode_available_dt": [None, date(2020, 1, 1), date(2025, 1, 1)],
    "days_since_premiere": [None, -7, 0],
    "cohort_week": [None, 99],
    "cohort_window_end_dt": [None, date(2024, 2, 15), date(2026, 1, 1)],
    "plan_tier": [None, "Premium ", ""],
    "platform_group": [None, "PARTNER_CHANNEL", "primary_platform_group"],
    "episode_watch_minutes": [None, NAN, INFINITY, -INFINITY, -3.0, -0.0, 1.99],
    "episode_runtime_minutes": [None, NAN, INFINITY, 0.0, -1.0, 1.0],
    "episode_watch_75pct_flag": [None, 2],
}

# Release model, initial drop, intended total, season number and episode numbers of each season.
_SEASON_CONFIGS = [
    ("Weekly", "1", "4", "1", [1, 2, 3, 4]),
    ("Binge", "3", "3", "2", [1, 2, 3]),
    ("Binge", "2", "4", "3", [1, 2, 3, 4]),
    ("Binge", "2", "4", "1", [0, 1, 2, 3]),
    ("Hybrid", "2", "4", "2", [14, 15, 16, 17]),
    ("Weekly", "2", "5", "4", [62, 63, 64, 65, 130]),
    ("Movie", "0", "0", None, [1]),
    ("Movie", "", "", None, [1]),
    ("Binge", "2", "2", None, [1, 2]),
    ("Binge", "3", "3", "0", [-1, 0, 1]),
    ("Weekly", "1", "3", "1", [2**63 - 2, 2**63 - 1]),
    ("Weekly", "1", "3", "2", [1, "01", 2, "02", None, "Special", 4]),
]


def write_dirty_tables(data_dir: Path, seed: int = 1) -> str:
    """Generate all input tables with dirty data and write them to ``data_dir``."""
    rng = random.Random(seed)
    seasons = [
        _generate_season(rng, season_id) for season_id in range(len(_SEASON_CONFIGS))
    ]
    episodes = [row for season in seasons for row in _generate_episodes(rng, season)]
    rows = [
        _inject_edge_cases(rng, row)
        for season in seasons
        for row in _generate_snapshots(rng, season, episodes)
    ]
    rows += [_inject_edge_cases(rng, row) for row in rng.sample(rows, len(rows) // 8)]
    unwatched_season = {
        "season_id": 50,
        "season_display_title": "Soon",
        "series_display_title": "Soon",
        "follows_season_id": 2,
    }
    return write_tables(
        data_dir,
        episode_engagement=rows,
        engagement_changes=_generate_changes(rng, rows),
        plays=_generate_plays(rng, episodes),
        subscription_events=_generate_subscription_events(rng),
        seasons=[
            *seasons,
            unwatched_season,
            seasons[0] | {"season_id": 51, "follows_season_id": 51},
        ],
        episodes=[
            *episodes,
            {"episode_id": 9_000, "season_id": 90, "episode_number": "1"},
        ],
        title_rules=[
            {"season_display_title": title, "rule_name": rule}
            for title, rule in [
                ("Show 3", "no_binge_cap"),
                ("Show 4", "use_air_date"),
                ("Show 2", "other"),
            ]
            * 2
        ],
    )


def _generate_season(rng: random.Random, season_id: int) -> dict:
    release_model, initial_drop, intended_total, season_number, _ = _SEASON_CONFIGS[
        season_id
    ]
    return {
        "season_id": season_id,
        "season_display_title": f"Show {season_id}",
        "series_display_title": f"Series {season_id // 3}",
        "season_number": season_number,
        "genre": rng.choice(["Drama", "Comedy"]),
        "is_original": True,
        "release_model": release_model,
        "episodes_initial_drop": initial_drop,
        "episodes_intended_total": intended_total,
        "series_premiere_dt": (
            date(2023, 12, 10)
            if season_id == 1
            else date(2024, rng.randint(1, 3), rng.randint(1, 10))
        ),
        "follows_season_id": {0: None, 6: 999, 8: 9, 9: 8}.get(
            season_id, season_id - 1
        ),
    }


def _generate_episodes(rng: random.Random, season: dict) -> list[dict]:
    def random_release_date(index: int) -> date | None:
        scheduled_date = season["series_premiere_dt"] + timedelta(weeks=index)
        return rng.choice(
            [None, *(scheduled_date + timedelta(days=offset) for offset in (-9, 0, 6))]
        )

    return [
        {
            "episode_id": season["season_id"] * 10 + index,
            "season_id": season["season_id"],
            "episode_number": None if number is None else str(number),
            "episode_display_title": f"Part {index}",
            "episode_air_dt": random_release_date(index),
            "episode_available_dt": random_release_date(index),
            "episode_runtime_minutes": rng.choice(
                [4.0, 4.0, 4.0, 8.0, 7.5, 0.5, None, NAN, INFINITY, 0.0]
            ),
        }
        for index, number in enumerate(_SEASON_CONFIGS[season["season_id"]][-1])
    ]


def _generate_snapshots(
    rng: random.Random, season: dict, episodes: list[dict]
) -> list[dict]:
    rows = []
    for user in rng.sample(_USERS, 11):
        viewer = {
            "user_id": user,
            "plan_tier": rng.choice(["basic", "premium"]),
            "platform_group": rng.choice(
                [PARAMS.title_platform] * 3 + ["PARTNER_CHANNEL"]
            ),
        }
        watch_probability = rng.choice([0.4, 0.8, 1.0])
        for days in (7, 14, 70, 91):
            window = {
                "days_since_premiere": days,
                "cohort_week": days // 7,
                "cohort_window_end_dt": season["series_premiere_dt"]
                + timedelta(days=days - 1),
            }
            for episode in episodes:
                if (
                    episode["season_id"] == season["season_id"]
                    and rng.random() < watch_probability
                ):
                    measures = {
                        "episode_watch_minutes": rng.choice(
                            [0.4, 1.0, 2.0, 3.0, 3.6, 5.0, 6.0, 10.0, 12.0]
                        ),
                        "episode_watch_75pct_flag": rng.randint(0, 1),
                    }
                    rows.append(season | episode | window | viewer | measures)
    return rows


def _inject_edge_cases(rng: random.Random, row: dict) -> dict:
    return row | {
        column: rng.choice(edge_cases)
        for column, edge_cases in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.012
    }


def _generate_changes(rng: random.Random, rows: list[dict]) -> list[dict]:
    target_rows = rng.sample([row for row in rows if row["season_id"] % 2 == 0], 40)
    changes = [
        _inject_edge_cases(rng, rng.choice(target_rows))
        | {"change_type": rng.choice(["upsert", "upsert", "delete", "UPSERT"])}
        for _ in range(120)
    ]
    changes += [
        row | {"change_type": "delete"} for row in rows if row["season_id"] == 7
    ]
    for change_id, change in enumerate(changes):
        received_at = _random_timestamp(rng, 1440 * 20, 3)
        change.update(
            change_id=change_id,
            received_at=received_at,
            episode_watch_minutes=rng.choice([1.0, 9.0]),
        )
    return changes + changes[::9]


def _generate_plays(rng: random.Random, episodes: list[dict]) -> list[dict]:
    plays = []
    for play_id in range(2_500):
        started_at = _random_timestamp(rng, rng.choice([2, 30, 30, 720, 7_200]), 6)
        user = rng.choice([*_USERS, *range(20, 32)])
        shared_device_id = 200 + ((user or 0) + 1) // 2 if play_id < 90 else 0
        plays.append(
            {
                "play_id": play_id,
                "user_id": user,
                "device_id": rng.choice(
                    [None, 0, 100 + (user or 0) // 3, shared_device_id]
                ),
                "episode_id": rng.choice(
                    [None, -1, 9_000, *(episode["episode_id"] for episode in episodes)]
                ),
                "platform_group": rng.choice([PARAMS.title_platform, None]),
                "started_at": None if rng.random() < 0.02 else started_at,
                "received_at": started_at
                + timedelta(hours=rng.choice([-1, 0, 0, 1, 24, 25, 200])),
                "start_offset_seconds": rng.choice(
                    [None, -5, 0, 0, 59, 60, 61, 180, 449, 2**31 - 1]
                ),
                "watch_seconds": rng.choice(
                    [None, -1, 0, 86_400, *[1, 60, 60, 119, 120, 180, 300, 1_800] * 4]
                ),
            }
        )
    return plays + rng.choices(plays, k=300)


def _generate_subscription_events(rng: random.Random) -> list[dict]:
    return [
        {
            "subscription_event_id": event_id,
            "user_id": rng.choice(_USERS[1:]),
            "event_at": _random_timestamp(rng, rng.choice([30, 720, 7_200, 43_200]), 6),
            "event_kind": rng.choice(["start", "switch", "cancel", "Cancel"]),
            "plan_tier": rng.choice(["basic", "premium", None]),
        }
        for event_id in range(120)
    ]


def _random_timestamp(
    rng: random.Random, step_minutes: int, max_steps: int
) -> datetime:
    jitter = rng.choice([0] * 8 + [-1, 1])
    return _DST_TRANSITION + timedelta(
        minutes=step_minutes * rng.randint(-max_steps, max_steps), microseconds=jitter
    )
