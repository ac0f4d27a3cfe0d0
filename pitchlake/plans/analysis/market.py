"""Implied probabilities from the betting market, used as a baseline for the game models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.baseball import SEASON, final_scores
from pitchlake.plans.loads.odds import parse_odds_files
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_GAME_JOIN_KEYS = ["game_date", "home_team", "away_team"]
# Moneyline implied probabilities. A line is the profit on a stake of 100 or, if negative, the stake needed to win 100.
_IMPLIED_PROBABILITIES = [
    f"if(abs({odds_col}) >= 100, greatest(-{odds_col}, 100) / (abs({odds_col}) + 100), NULL) AS {side}"
    for side, odds_col in (("home", "home_team_odds"), ("away", "away_team_odds"))
]


def market_home_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the moneyline-implied home win probability with the observed home win rate per season.

    The home and away probabilities sum to more than 1. The excess is the ``bookmaker_margin``, which is
    removed by normalizing both. Every valid line with a date is included, even if its team names are missing.
    """
    data = Dataset(spark, data_dir)
    implied = (
        parse_odds_files(data.odds_files)
        .filter(
            "abs(home_team_odds) >= 100 AND abs(away_team_odds) >= 100 AND game_date IS NOT NULL"
        )
        .selectExpr(SEASON, *_IMPLIED_PROBABILITIES)
        .groupBy("season")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("avg(home / (home + away)) AS implied_home_win_rate"),
            F.expr("avg(home + away - 1) AS bookmaker_margin"),
        )
    )
    observed = (
        data.games.join(
            final_scores(data.pitches).filter("home_score != away_score"), "game_id"
        )
        .groupBy(F.expr(SEASON))
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(int(home_score > away_score)) AS home_win_rate"),
        )
    )
    return implied.join(observed, "season", "full").fillna(0, ["lines", "games"])


def game_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's home win probability and closing total, joining the odds on date and full team names.

    Odds records are deduplicated. A record that matches both games of a doubleheader is counted as ambiguous
    and not used. The number of records that could not be assigned to a game is logged by reason.
    """
    data = Dataset(spark, data_dir)
    team_names = data.teams.join(data.ballparks.filter("team != ''"), "abbrev").select(
        "team_id", "team"
    )
    games = data.games
    for side in ("home_team", "away_team"):
        games = games.join(team_names.toDF(f"{side}_id", side), f"{side}_id", "left")

    odds = (
        parse_odds_files(data.odds_files, home_team="Home Team", away_team="Away Team")
        .distinct()
        .selectExpr(*_GAME_JOIN_KEYS, "total_at_close", *_IMPLIED_PROBABILITIES)
        .groupBy(*_GAME_JOIN_KEYS)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("avg(home / (home + away)) AS chance"),
            F.expr("avg(total_at_close) AS total"),
        )
    )
    has_team_names = "(home_team != '' AND away_team != '') IS TRUE"
    lines, rejected_counts = materialize_with_metrics(
        odds.join(
            games.groupBy(*_GAME_JOIN_KEYS).agg(F.expr("count(*) AS games")),
            _GAME_JOIN_KEYS,
            "left",
        ),
        F.expr(f"nvl(sum(if({has_team_names}, 0, records)), 0) AS unnamed"),
        F.expr(
            f"nvl(sum(if({has_team_names} AND games IS NULL, records, 0)), 0) AS unmatched"
        ),
        F.expr("nvl(sum(if(games > 1, records, 0)), 0) AS ambiguous"),
    )
    if any(rejected_counts.values()):
        log.warning(
            "%(unnamed)d odds lack team names, %(unmatched)d fit no game, %(ambiguous)d fit several",
            rejected_counts,
        )
    return games.join(lines, _GAME_JOIN_KEYS, "left").selectExpr(
        "game_id",
        "if(games = 1, records, 0) AS matched_records",
        "if(games > 1, records, 0) AS ambiguous_records",
        "if(games = 1, chance, NULL) AS home_win_chance",
        "if(games = 1, total, NULL) AS closing_total",
    )
