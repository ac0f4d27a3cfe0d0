"""Test jobs on small synthetic inputs against hand-calculated results, independently of the reference SQL."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from pitchlake import schemas
from pitchlake.jobs import discover_jobs
from tests.tables import (
    game,
    pitch,
    records,
    make_staged_pitch,
    collect_sorted_tuples,
    write_tables,
)

TEAMS = records(schemas.TEAMS, (1, "OWL", 3), (2, "ELK", 0), (3, "YAK", 1))
PARKS = records(
    schemas.BALLPARKS,
    ("OWL", "Nest", "Owls", 0.0, 0.0),
    ("ELK", "Glade", "Elks", 0.0, 90.0),
)
LONG_DATE_RANGE = (datetime(2000, 1, 1), datetime(2025, 1, 1))
SCHEDULE = [
    game(9, "2020-09-30", home=1, away=2),
    game(5, "2021-04-01", home=2, away=1),
    game(6, "2021-04-01", home=2, away=1),
    game(2, "2021-04-04", home=3, away=2),
    game(7, "2021-04-05", home=1, away=3),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns the named columns (or all), rounding floats."""

    def run_job(
        job: str, *columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        rows = collect_sorted_tuples(
            discover_jobs()[job](
                spark, write_tables(tmp_path / job, **tables), **options or {}
            ),
            *columns,
        )
        return [
            tuple(
                round(value, 3) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_job


def make_game_document(game_id: int, **game_data) -> dict:
    return {"game_id": game_id, "body": json.dumps({"gameData": game_data})}


def test_rest_and_travel(run):
    actual = run(
        "team_rest_and_travel",
        "team_id",
        "game_id",
        "days_break",
        "tz_change",
        games=SCHEDULE,
        teams=TEAMS,
    )
    assert actual == [
        *[(1, 5, 183, -3), (1, 6, 0, 0), (1, 7, 4, 3), (1, 9, 999, 999)],
        *[(2, 2, 3, 1), (2, 5, 183, -3), (2, 6, 0, 0), (2, 9, 999, 999)],
        *[(3, 2, 999, 999), (3, 7, 1, 2)],
    ]


def test_days_since_home_game(run):
    actual = run(
        "days_since_home_game", "position", "game_id", "days_since_home", games=SCHEDULE
    )
    assert actual == [(1, 9, 999), (2, 5, 999), (3, 6, 0), (4, 2, 999), (5, 7, 187)]


def test_lookups_return_full_rows_for_requested_key(run):
    actual = run("team_home_games", options={"home_team_id": 1}, games=SCHEDULE)
    assert actual == [(7, date(2021, 4, 5), 1, 3), (9, date(2020, 9, 30), 1, 2)]
    pitches = [
        pitch(1, 1, 1, pitch_type_id=6),
        pitch(1, 1, 2),
        pitch(1, 2, 1, pitcher=11, pitch_type_id=6),
    ]
    assert [
        row[:3]
        for row in run("pitcher_series", options={"pitcher": 10}, pitches=pitches)
    ] == [(1, 1, 1)]
    actual = run(
        "at_bat_pitches", options={"game_id": 1, "at_bat_number": 1}, pitches=pitches
    )
    assert [(row[2], len(row)) for row in actual] == [(1, 70), (2, 70)]


def test_selects_closest_station_with_sufficient_history_among_nearest_ten(run):
    short_date_range = (datetime(2008, 1, 1), datetime(2025, 1, 1))
    owl_stations = [
        (
            f"o{rank}",
            rank / 10,
            0.0,
            *(LONG_DATE_RANGE if rank > 2 else short_date_range),
        )
        for rank in range(1, 12)
    ]
    elk_stations = [
        (
            f"e{rank}",
            rank / 10,
            90.0,
            *(LONG_DATE_RANGE if rank > 10 else short_date_range),
        )
        for rank in range(1, 12)
    ]
    tables = {
        "teams": TEAMS,
        "ballparks": PARKS,
        "stations": records(schemas.STATIONS, *owl_stations, *elk_stations),
    }
    actual = run(
        "ballpark_station_choice",
        "abbrev",
        "station_id",
        "station_rank",
        "distance_km",
        **tables,
    )
    distance = pytest.approx(0.3 * 111.2, abs=0.01)
    assert actual == [
        ("ELK", None, None, None),
        ("OWL", "o3", 3, distance),
        ("YAK", None, None, None),
    ]


def test_rejected_rows_report_first_failed_validation(run):
    staged = [
        *[make_staged_pitch(1, 1, 1)] * 2,
        *[make_staged_pitch(1, 1, 2, zone="high", batter="NaN")] * 3,
        make_staged_pitch(1, 1, 2),
        make_staged_pitch(1, 1, 3, inning_topbot="top", game_date="soon"),
        make_staged_pitch(1, 1, 4, game_date="2021-02-30"),
        make_staged_pitch(1, 1, 5, game_pk=" +1"),
        *(make_staged_pitch(1, 1, 6, zone=zone) for zone in "12"),
    ]
    existing = [pitch(1, 1, 4), pitch(1, 1, 5)]
    assert run(
        "pitch_load_rejects",
        "pitch_number",
        "reason",
        "copies",
        raw_pitches=staged,
        pitches=existing,
    ) == [
        ("2", "unreadable", 3),
        ("3", "required", 1),
        ("4", "game", 1),
        ("5", "stored", 1),
        *[("6", "conflict", 1)] * 2,
    ]


def test_time_zone_backfill_handles_standard_and_daylight_time(run):
    time_zones = [
        ("PST", -8),
        ("PDT", -7),
        ("MST", -7),
        ("MDT", -6),
        ("CST", -6),
        ("CDT", -5),
        ("EST", -5),
        ("EDT", -4),
    ]
    tied_team, overseas_team, preset_team = 8, 9, 10
    home_games = [
        *enumerate(time_zones),
        (tied_team, time_zones[0]),
        (tied_team, time_zones[7]),
        (overseas_team, ("CST", 8)),
        (preset_team, time_zones[7]),
    ]
    actual = run(
        "team_time_zone_backfill",
        teams=records(
            schemas.TEAMS,
            *((team, f"T{team}", int(team == preset_team)) for team in range(11)),
        ),
        games=[
            game(game_id, "2021-04-01", home=team)
            for game_id, (team, _) in enumerate(home_games)
        ],
        game_docs=[
            make_game_document(
                game_id, venue={"timeZone": {"tz": name, "offset": offset}}
            )
            for game_id, (_, (name, offset)) in enumerate(home_games)
        ],
    )
    assert [zone for *_, zone in actual] == [0, 0, 1, 1, 2, 2, 3, 3, 0, 0, 1]


def test_constraint_audit_counts_violations_per_constraint(run):
    actual = run(
        "warehouse_constraint_audit",
        teams=[*TEAMS, {"team_id": 4, "abbrev": "OWL"}],
        games=[game(1, "2021-04-01", away=9)],
        pitches=[pitch(1, 1, 1), pitch(2, 1, 1)],
    )
    assert [row for row in actual if not row[-1]] == [
        ("games", "foreign_key", "away_team_id", 1, False),
        ("pitches", "foreign_key", "batter", None, None),
        ("pitches", "foreign_key", "game_id", 1, False),
        ("pitches", "foreign_key", "pitcher", 2, False),
        ("teams", "not_null", "time_zone", 1, False),
        ("teams", "unique", "abbrev", 2, False),
    ]


def test_station_temperatures_are_compared_in_celsius(run):
    actual = run(
        "station_temperature_agreement",
        teams=TEAMS,
        ballparks=PARKS,
        stations=records(schemas.STATIONS, ("01", 0.1, 0.0, *LONG_DATE_RANGE)),
        games=[game(day, f"2021-04-0{day}") for day in (1, 2)],
        game_docs=[
            make_game_document(
                day,
                datetime={"dateTime": f"2021-04-0{day}T18:10:00Z"},
                weather={"temp": "68"},
            )
            for day in (1, 2)
        ],
        observations=[
            {"station_id": "01", "obs_time": datetime(2021, 4, day, hour), "temp": temp}
            for day, hour, temp in ((1, 18, 99.0), (1, 19, 23.0), (2, 20, 19.0))
        ],
    )
    assert actual == [("01", 2, 1.0, 2.0)]


def test_implied_probabilities_exclude_bookmaker_margin(run):
    lines = ["-150,100,8,2020-09-30,Owls,Elks"] * 2 + [
        "100,100,9,2020-09-30,Owls,Elks",
        "50,1,7,2021-04-01,Elks,Owls",
    ]
    content = "\n".join(
        [
            "Home Team Odds,Away Team Odds,Total at Close,Game Date,Home Team,Away Team",
            *lines,
        ]
    )
    tables = {
        "odds_files": [{"file_name": "odds.csv", "content": content}],
        "games": SCHEDULE[:4],
        "teams": TEAMS,
        "ballparks": PARKS,
        "pitches": [pitch(9, 1, 1, post_home_score=2.0, post_away_score=1)],
    }
    assert run("market_home_edge", **tables) == [(2020, 3, 0.53, 0.067, 1, 1.0)]
    assert run("game_closing_lines", **tables) == [
        (2, 0, 0, None, None),
        (5, 0, 1, None, None),
        (6, 0, 1, None, None),
        (9, 2, 0, 0.523, 8.5),
    ]


def test_results_by_speed_band(run):
    labels = records(
        schemas.CODE_LABELS,
        (1, "play_description", "swinging_strike"),
        (2, "play_event", "home_run"),
    )
    home_run = {"pitch_outcome_type": 2, "play_event_id": 2}
    whiff = {"play_description_id": 1}
    outcomes = {88.5: home_run, 89.0: {}, 90.5: {}, 92.0: whiff}
    pitches = [
        pitch(
            9,
            1,
            int(2 * speed),
            pitch_type_id=6,
            release_speed=speed,
            **outcomes[speed],
        )
        for speed in outcomes
    ]
    assert run(
        "batter_results_by_speed", pitches=pitches, games=SCHEDULE, code_labels=labels
    ) == [
        (20, 6, "fast", 1, 1, 0, 0),
        (20, 6, "slow", 1, 0, 1, 1),
        (20, 6, "usual", 2, 0, 0, 0),
    ]


def test_repeat_matchup_effect_and_historical_features(run):
    plays = [
        (9, 1, 10, 0.0),
        (9, 2, 10, 0.9),
        (9, 3, 10, 2.0),
        (9, 4, 10, 0.0),
        (9, 5, 11, 0.6),
        (5, 1, 10, 0.9),
    ]
    pitches = [
        pitch(*at_bat, 1, pitcher=pitcher_id, woba_value=woba, woba_denom=1.0)
        for *at_bat, pitcher_id, woba in plays
    ]
    assert run("repeat_matchup_effect", pitches=pitches) == [
        (1, 3, 0.5),
        (2, 1, 0.9),
        (3, 2, 1.0),
    ]

    columns = ("batter_plays", "batter_woba", "matchup_plays", "matchup_woba", "season")
    assert run("at_bat_feature_table", *columns, pitches=pitches, games=SCHEDULE) == [
        (0, None, 0, None, 2020),
        (1, 0.0, 1, 0.0, 2020),
        (2, 0.45, 2, 0.45, 2020),
        (3, 0.967, 3, 0.967, 2020),
        (4, 0.725, 0, None, 2020),
        (5, 0.7, 4, 0.725, 2021),
    ]


def test_player_directory_uses_first_source_with_valid_name(run):
    def make_roster(**names: str) -> dict:
        return {key: {"id": 10, "nameFirstLast": name} for key, name in names.items()}

    assert run(
        "player_directory",
        pitches=[pitch(5, 1, 1, on_1b=30), pitch(6, 1, 1, pitcher=20, fielder_9=40)],
        games=SCHEDULE,
        game_docs=[
            make_game_document(1, players=make_roster(a="No Game")),
            make_game_document(5, players=make_roster(a="", b="Ada Quill", c="A Q")),
        ],
        player_names=records(
            schemas.PLAYER_NAMES, (10, "Listed", 9), (20, "NaN", 2), (20, "Bo Reed ", 1)
        ),
        pitchers=records(schemas.PITCHERS, (20, "Reed, Bo", 0), (30, "Fern, Cy", 1)),
    ) == [
        (10, "Ada Quill", "roster", 1, True, False),
        (20, "Bo Reed ", "list", 2, True, True),
        (30, "Fern, Cy", "pitcher", 1, False, False),
        (40, None, None, 1, False, False),
    ]
