"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, and much of it is deliberately invalid: ties, boundary values,
orphan records, NaN and infinity, malformed numeric strings, malformed JSON and ragged CSV.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from pitchlake import schemas
from tests.tables import game, pitch, records, make_staged_pitch

_LARGE_INT = 2**53 + 1
_LABELS = {
    "game_type": ["R", "S"],
    "pitch_type": ["FF", "SL", "CU"],
    "play_description": [
        "ball",
        "called_strike",
        "swinging_strike",
        "swinging_strike_blocked",
        "hit_by_pitch",
    ],
    "play_event": [
        "field_out",
        "single",
        "home_run",
        "walk",
        "strikeout",
        "strikeout_double_play",
        "hit_by_pitch",
    ],
}
_LABEL_ROWS = [
    (100 - 3 * index, kind, label)
    for index, (kind, label) in enumerate(
        (kind, label) for kind, labels in _LABELS.items() for label in labels
    )
]
_UNKNOWN_LABEL = 999
_EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "Ñandú 𝄞",
    "#1",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for every input table."""
    rng = random.Random(7)
    games = _games(rng)
    return {
        "code_labels": records(schemas.CODE_LABELS, *_LABEL_ROWS),
        "teams": records(
            schemas.TEAMS,
            (1, "OWL", 3),
            (2, "ELK", 0),
            (3, "ÉMU", 2),
            (4, "Y K ", 1),
            (5, "", 0),
            (_LARGE_INT, "YAK", 2),
        ),
        "games": games,
        "pitchers": records(
            schemas.PITCHERS,
            (10, None, 1),
            (11, "NaN", None),
            (12, "", 0),
            (99, "Idle, Ivo", 0),
        ),
        "pitches": _make_pitches(
            rng, [row["game_id"] for row in games[4:]] + [777_777]
        ),
        "raw_pitches": _make_staged_pitches(),
        "raw_pitches_next": [
            *_make_staged_pitches()[::3],
            make_staged_pitch(-5, 1, 1, pitch_type="", events="balk"),
            make_staged_pitch(903, 99, 1, pitch_type="NaN", game_type="S"),
            make_staged_pitch(5005, 1, 1, home_team="NEW", game_type="NaN"),
        ],
        "player_names": _make_player_names(),
        "game_docs": _make_documents(rng, games),
        "ballparks": _make_ballparks(),
        "stations": _make_stations(),
        "observations": _make_observations(rng, games),
        "odds_files": _make_odds_files(),
    }


def _games(rng: random.Random) -> list[dict]:
    rows = [
        game(-5, "2008-04-01", 4, 3),
        game(_LARGE_INT, "2020-02-29", 1, 2),
        game(900, "2012-01-01", 5, 88),
        game(901, "2021-01-01", 77, 1),
        game(902, str(date(2012, 1, 1) + timedelta(days=999)), 5, 88),
        game(903, "2020-12-31", 2, 2),
    ]
    for game_id in rng.sample(range(1, 71), 70):
        game_date = date(2020, 12, 1) + timedelta(
            days=rng.choice([0, 0, 1, 7, 8, 29, 30, 31, 32, 60, 61])
        )
        rows.append(
            game(
                game_id,
                str(game_date),
                rng.choice([1, 1, 1, 2, 3, 4, _LARGE_INT]),
                rng.choice([1, 2, 3, 4]),
            )
        )
    return rows


def _make_pitches(rng: random.Random, game_ids: list[int]) -> list[dict]:
    def sample_label_id(kind: str) -> int | None:
        return rng.choice(
            [row[0] for row in _LABEL_ROWS if row[1] == kind] * 5
            + [None, _UNKNOWN_LABEL]
        )

    def sample_measure(mean: float) -> float | None:
        return rng.choice([round(rng.gauss(mean, 1), 2)] * 16 + [None, nan, inf, -inf])

    rows = [
        pitch(1, 0, 1, play_event_id=555),
        pitch(2, 2**31 - 1, 2**31 - 1),
        pitch(2, -(2**31), -(2**31)),
    ]
    for game_id in game_ids:
        for at_bat in rng.sample(range(1, 10), rng.randint(1, 6)):
            matchup = {
                "pitcher": rng.choice([10, 10, 11, 12, _LARGE_INT]),
                "batter": rng.choice([20, 20, 21, 22, 23, 10]),
            }
            pitch_numbers = rng.choice(
                [
                    [1],
                    [1, 2],
                    [1, 2, 3],
                    [1, 2, 3, 4],
                    [1, 2, 4],
                    [2, 3],
                    [0, 1, 2],
                    [-1, 2],
                ]
            )
            runners = dict.fromkeys(
                rng.sample(["on_1b", "on_2b", "on_3b"], rng.choice([0, 1, 3, 3])), 30
            )
            for pitch_number in pitch_numbers:
                is_final = pitch_number == pitch_numbers[-1] or rng.random() < 0.1
                values = {
                    **matchup,
                    **runners,
                    **({"pitcher": 11} if rng.random() < 0.08 else {}),
                    **{
                        name: sample_measure(0)
                        for name in (
                            "pfx_x",
                            "pfx_z",
                            "plate_x",
                            "release_pos_x",
                            "spin_axis",
                            "ax",
                        )
                    },
                    "inning": rng.choice([1, 9]),
                    "inning_topbot": rng.choice([0, 1, 1]),
                    "outs_when_up": rng.choice([0, 2]),
                    "balls": rng.choice([0, 1, 3, 4]),
                    "strikes": rng.choice([0, 2]),
                    "home_score": rng.randint(0, 2),
                    "post_home_score": rng.choice(
                        [0.0, 1.0, 2.0, 2.5, 3.0, 4.0, None, nan]
                    ),
                    "post_away_score": rng.choice([0, 1, 2, 3, 4, None]),
                    "fielder_2_1": rng.choice([20, 40, 41, None]),
                    "stand": rng.choice([0, 1, None]),
                    "zone": rng.choice([1, 5, 14, None]),
                    "pitch_outcome_type": rng.choice([0, 1, 2, 2, 7, None]),
                    "game_type_id": sample_label_id("game_type"),
                    "pitch_type_id": sample_label_id("pitch_type"),
                    "play_description_id": sample_label_id("play_description"),
                    "play_event_id": (
                        sample_label_id("play_event") if is_final else None
                    ),
                    "release_speed": sample_measure(90),
                    "release_spin_rate": rng.choice([0.0, -0.0, sample_measure(2200)]),
                    "plate_z": sample_measure(2.5),
                    "sz_top": 3.5,
                    "sz_bot": 1.5,
                    "woba_value": sample_measure(0.3) if is_final else None,
                    "woba_denom": rng.choice([1.0, 1.0, 1.0, 0.0, nan]),
                }
                rows.append(pitch(game_id, at_bat, pitch_number, **values))
    return rows


def _make_staged_pitches() -> list[dict]:
    valid_numbers = ["1e-05", " 5. ", ".5", "+1E2", "-0"]
    invalid_numbers = [
        "1d",
        "0x10",
        "Infinity",
        "nan",
        "1e999",
        "1,2",
        "\t1",
        "1\n",
        "٣",
        "",
    ]
    edge_cases = [
        *({"release_speed": text} for text in valid_numbers + invalid_numbers),
        *(
            {"zone": text}
            for text in [
                "2.5",
                "-2.5",
                "0.49",
                "1e1",
                "1e-999999",
                "2147483647.4",
                "2147483647.5",
            ]
        ),
        *(
            {"on_1b": text}
            for text in [f"{_LARGE_INT}", f"{_LARGE_INT}.0", f"{2**63}", "1e30", "x"]
        ),
        *({"balls": text} for text in [" +03 ", "1.0", "2147483648", None, "NaN"]),
        *(
            {"game_date": text}
            for text in [
                "2019-02-30",
                "2021-4-1",
                "2021-04-01 ",
                "",
                None,
                "2008-03-24",
            ]
        ),
        *(
            {"game_date": text}
            for text in [
                "2008-03-25",
                "2019-12-31",
                "2023-01-01",
                "2023-11-25",
                "2023-11-26",
            ]
        ),
        *(
            {"player_name": text, "pitcher": str(50 + index % 3)}
            for index, text in enumerate(_EDGE_CASE_STRINGS)
        ),
        *(
            {"game_pk": text}
            for text in [None, "NaN", "x", "0500", " 501", f"{_LARGE_INT}", '"', "#"]
        ),
        *({"inning_topbot": text} for text in ["Bot", "top", "NaN"]),
        *(
            {"events": text, "pitch_type": text}
            for text in ["single", "Single", "", "～", "𝄞", None]
        ),
        *({"home_team": text} for text in ["owl", "NEW", "", "NaN", None]),
        {"pitcher": "011", "p_throws": "NaN"},
        {"pitcher": "60", "p_throws": "L", "player_name": "NaN"},
        {"pitcher": "6x"},
        {"tfs_zulu_deprecated": "ends in\r"},
        {
            "stand": "L",
            "type": "X",
            "bb_type": "popup",
            "of_fielding_alignment": "4th outfielder",
        },
        {
            "stand": "l",
            "type": "S",
            "bb_type": "bunt",
            "if_fielding_alignment": "Infield shift",
        },
    ]
    return [
        *(
            make_staged_pitch(500 + index % 4, index, 1, **overrides)
            for index, overrides in enumerate(edge_cases)
        ),
        *[make_staged_pitch(600, 1, 1, events="walk")] * 30,
        make_staged_pitch(600, 2, 1),
        make_staged_pitch(600, 2, 1, umpire=None),
        make_staged_pitch(600, 3, 1),
        make_staged_pitch(600, 3, 1, pitch_number="01"),
        make_staged_pitch(600, 4, 1),
        *[make_staged_pitch(600, 4, 1, zone="high")] * 2,
        make_staged_pitch(1, 0, 1),
        make_staged_pitch(1, 0, 1, zone="1"),
        make_staged_pitch(1, 0, 2),
        *[dict.fromkeys(schemas.RAW_PITCHES.columns)] * 2,
    ]


def _make_player_names() -> list[dict]:
    return records(
        schemas.PLAYER_NAMES,
        *[(20, "Old Name", 1), (20, None, 7)],
        *[(21, "zed", 7), (21, "Zed", 7), (21, None, 7), (21, "Abe", -(2**31))],
        *[
            (22, "", 1),
            (22, "", 1),
            (None, "Nobody", 7),
            (None, "Nobody", 7),
            (98, "Never Bats", 3),
        ],
    )


def _make_documents(rng: random.Random, games: list[dict]) -> list[dict]:
    def sample_fields(**choices: list) -> dict:
        return {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.9
        }

    def make_player() -> dict:
        return sample_fields(
            id=[*range(200, 260), _LARGE_INT, 200, 200, 200, None, "abc"],
            nameFirstLast=[*_EDGE_CASE_STRINGS, None],
            birthDate=[
                "1996-02-29",
                "1990-12-01",
                "1990-12-31",
                "1990-02-30",
                "12/01/1990",
            ],
            birthCity=["Évry", " éVRY ", "Evry", ""],
            height=["6' 2\"", "5\\' 11\"", "6'2", "6'", "188 cm", " 6 ' 1 0 \" ", None],
            weight=[190, 205, "heavy", None],
            active=[True, False, "maybe"],
            primaryPosition=[{"code": "10"}, {"code": "Y"}, {}, "pitcher"],
            batSide=[{"code": "R"}, {"code": "L"}, {"code": "S"}, None],
            pitchHand=[
                {"description": "Right"},
                {"description": "Left"},
                {"code": "R"},
            ],
            strikeZoneTop=[3.43, 3, "NaN"],
        )

    def make_document(game_date: date) -> dict:
        distances = dict.fromkeys(
            ["left", "leftCenter", "center", "right", "rightCenter"],
            [380, 405, None, "far"],
        )
        venue = sample_fields(
            id=[*range(7000, 7008), _LARGE_INT, None],
            season=[2019, "2019", 2020, "2021", "spring", None],
            name=_EDGE_CASE_STRINGS,
            active=[True, False],
            timeZone=[{"offset": -5, "tz": "CDT"}, {}, []],
            location=[
                sample_fields(
                    city=["ÉVRY", ""],
                    postalCode=["00123"],
                    azimuthAngle=[0, 53.5, 270, None],
                    elevation=[9],
                )
            ],
            fieldInfo=[sample_fields(turfType=["Grass", None], **distances)],
        )
        roster = {f"{rng.choice('Zaé')}{slot}": make_player() for slot in range(6)}
        times = [
            "00:00:00Z",
            "11:59:59Z",
            "12:00:00Z",
            "13:00:00Z",
            "23:30:00Z",
            "25:00:00Z",
            "12:00Z",
        ]
        return sample_fields(
            datetime=[{"dateTime": f"{game_date}T{time}"} for time in times],
            weather=[
                sample_fields(
                    condition=["Sunny", ""],
                    temp=["71", " -3 ", "70.5", "warm"],
                    wind=["Calm"],
                ),
                "none",
            ],
            players=[roster, {**roster, "gone": None}, {"bad": 5, **roster}],
            venue=[venue],
        )

    bodies = [
        json.dumps({"gameData": make_document(row["game_date"])}, ensure_ascii=False)
        for row in games
    ]
    valid_json = json.dumps(
        {
            "gameData": {
                "venue": {"id": 1, "season": 2020},
                "players": {"a": {"id": 1}},
            },
            "more": [1],
        }
    )
    bodies[10:25] = [
        *[
            None,
            "",
            "null",
            "[]",
            "7",
            '{"code": 503}',
            '{"gameData": []}',
            '{"gameData": {}}',
        ],
        *[
            valid_json[:-1],
            valid_json + "}",
            valid_json + valid_json,
            valid_json.replace('"', "'"),
            f"[{valid_json}]",
        ],
        *[
            valid_json.replace('{"a": {"id": 1}}', players)
            for players in ("{}", '[{"id": 1}]')
        ],
    ]
    return records(
        schemas.GAME_DOCS,
        *zip((row["game_id"] for row in games[:-3]), bodies),
        (777_777, valid_json),
    )


def _make_ballparks() -> list[dict]:
    return records(
        schemas.BALLPARKS,
        ("OWL", ' The "Nest", North ', "Owls\r\nof Évry", 40.123456789012344, -75.0),
        ("ELK", "", None, -17.0, 179.99),
        ("ÉMU", "Pole Park", "Emus", 89.9, 10.0),
        ("Y K ", "Nowhere", "Yaks", nan, inf),
        ("", "Blank Field", "Blanks", 40.123456789012344, -75.0),
        ("yak", "Unmatched", "Yaks", None, 3.0),
    )


def _make_stations() -> list[dict]:
    start_time = datetime(2000, 1, 1)
    end_time = datetime(2025, 1, 1)
    return records(
        schemas.STATIONS,
        ("001", 40.1, -75.0, datetime(2008, 1, 1), end_time),
        ("01", 40.1, -75.0, start_time, datetime(2024, 1, 1)),
        ("1", 40.3, -75.0, start_time, end_time),
        ("10", 40.3, -75.0, start_time, end_time),
        ("east", -17.0, -179.95, start_time, end_time),
        ("west", -17.0, 179.5, start_time, end_time),
        *(
            (f"polar{index}", 89.0 - index / 10, index * 36.0 - 180, None, end_time)
            for index in range(10)
        ),
        ("eleventh", 80.0, 10.0, start_time, end_time),
    )


def _make_observations(rng: random.Random, games: list[dict]) -> list[dict]:
    boundary_times = {
        datetime(2008, 3, 24, 23),
        datetime(2008, 3, 25),
        datetime(2023, 11, 25, 12),
        datetime(2023, 11, 25, 13),
    }
    keys = []
    for station_id in ("1", "01", "east", "eleventh", "unknown"):
        for game_date in sorted({row["game_date"] for row in games}):
            midnight = datetime.combine(game_date, datetime.min.time())
            for hours in rng.sample([0, 0.5, 11, 12, 12.001, 23.75], rng.randint(0, 3)):
                keys.append((station_id, midnight + timedelta(hours=hours)))
        keys.extend((station_id, obs_time) for obs_time in sorted(boundary_times))
    values = [-7.5, -5.0, 0.0, 4.9, 21.0, 350.0, 350.0, None, nan, inf]
    readings = [
        (*key, *rng.choices(values, k=len(schemas.WEATHER_MEASURES))) for key in keys
    ]
    return records(schemas.OBSERVATIONS, *readings, *readings[::3])


def _make_odds_files() -> list[dict]:
    header = "Home Team Odds,Away Team Odds,Total at Close,Game Date"
    standard_csv = f"{header}\n-120,+110,8.5,2021-04-01\n-120,+110,8.5,2021-04-01\n"
    reordered_csv = 'Note,Game Date,,"Home Team Odds",Home Team Odds\r\n"a ""b"",\r\n\r\nc",2021-04-02,0," 1e2 ",5\r\n\r\nx'
    return records(
        schemas.ODDS_FILES,
        *(
            (name, standard_csv)
            for name in [
                "a.csv",
                "_b.csv",
                ".csv",
                "../é [1]:.csv",
                "a.CSV",
                "a.csv.bak",
                "acsv",
            ]
        ),
        (
            "marked.csv",
            f'\ufeff\n{header}\r\nNL,NaN,,TBD\r\n,,,\r\n""\r\n1,2,3,2021-02-30,extra\r\n4',
        ),
        ("shuffled.csv", reordered_csv),
        ("spaced.csv", "Home Team Odds ,game date\n1,2021-04-01\n"),
        (
            "named.csv",
            f'{header},Home Team,Away Team\n-150,130,7,2008-04-01,Yaks,Emus\n50,100,,2008-04-01,Yaks,"Emus"',
        ),
        ("header.csv", header),
        ("empty.csv", ""),
        ("blank.csv", "\ufeff\r\n\n"),
    )
