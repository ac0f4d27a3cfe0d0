"""Baseball domain logic shared across jobs: filters, aggregates and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite

# Play event and pitch description labels, grouped by scoring category.
HOME_RUN = "home_run"
HITS = ("single", "double", "triple", HOME_RUN)
WALKS = ("walk", "intent_walk")
STRIKEOUTS = ("strikeout", "strikeout_double_play")
ON_BASE = (*HITS, *WALKS, "hit_by_pitch")
WHIFFS = ("swinging_strike", "swinging_strike_blocked")

HAS_PITCH_TYPE = "pitch_type_id IS NOT NULL"
IS_IN_PLAY = "pitch_outcome_type = 2"
SEASON = "year(game_date) AS season"
# Bitmask of occupied bases: first = 1, second = 2, third = 4.
OCCUPIED_BASES = "nvl2(on_1b, 1, 0) + nvl2(on_2b, 2, 0) + nvl2(on_3b, 4, 0)"

# Pitch order within a game, packed into a bigint. A numeric key allows a hash aggregate; a struct forces a sort.
PITCH_ORDER = "shiftleft(bigint(at_bat_number), 32) | (pitch_number + 2147483648)"


def first_pitch_values(*columns: str) -> list[Column]:
    """Build aggregates that take each column from the group's first pitch. Groups must not span games."""
    return [F.expr(f"min_by({name}, {PITCH_ORDER}) AS {name}") for name in columns]


def last_pitch_values(*columns: str) -> list[Column]:
    """Build aggregates that take each column from the group's last pitch. Groups must not span games."""
    return [F.expr(f"max_by({name}, {PITCH_ORDER}) AS {name}") for name in columns]


def with_labels(df: DataFrame, code_labels: DataFrame, **id_columns: str) -> DataFrame:
    """Add a label column for each id column, named by its keyword argument. Null and unmatched ids yield null."""
    for name, id_column in id_columns.items():
        df = df.join(
            code_labels.selectExpr(f"label_id AS {id_column}", f"label AS {name}"),
            id_column,
            "left",
        )
    return df


def with_game_date(df: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``game_date`` with an inner join, dropping rows that have no match in ``games``."""
    return df.join(games.select("game_id", "game_date"), "game_id")


def final_scores(pitches: DataFrame) -> DataFrame:
    """Return ``home_score`` and ``away_score`` after each game's last recorded pitch, where both are finite."""
    return (
        pitches.groupBy("game_id")
        .agg(*last_pitch_values("post_home_score", "post_away_score"))
        .selectExpr(
            "game_id",
            "post_home_score AS home_score",
            "double(post_away_score) AS away_score",
        )
        .filter(all_finite("home_score", "away_score"))
    )


def unpivot_teams(games: DataFrame) -> DataFrame:
    """Unpivot to one row per game and team, adding ``team_id``, ``is_home`` and ``side`` (0 = home, 1 = away)."""
    team_games = games.selectExpr(
        "*", "posexplode(array(home_team_id, away_team_id)) AS (side, team_id)"
    )
    return team_games.withColumn("is_home", F.expr("side = 0"))


def with_runs_for_and_against(team_games: DataFrame) -> DataFrame:
    """Add ``runs_for`` and ``runs_against``: the runs scored and allowed by each row's team."""
    return team_games.selectExpr(
        "*",
        "if(is_home, home_score, away_score) AS runs_for",
        "if(is_home, away_score, home_score) AS runs_against",
    )


def game_types(pitches: DataFrame) -> DataFrame:
    """Return each game's first non-null ``game_type_id``, since its pitches can have conflicting values."""
    if "game_type_id" not in pitches.columns:
        raise ValueError(
            "the fact was repaired before its game types were moved; only earlier versions have them"
        )
    return (
        pitches.filter("game_type_id IS NOT NULL")
        .groupBy("game_id")
        .agg(*first_pitch_values("game_type_id"))
    )


def game_validity(pitches: DataFrame) -> DataFrame:
    """Compute ``is_valid`` for each game in ``pitches``: true when every pitch has a pitch type."""
    return pitches.groupBy("game_id").agg(
        F.expr(f"every({HAS_PITCH_TYPE}) AS is_valid")
    )
