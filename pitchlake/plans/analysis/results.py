"""Run and win statistics by team, rest days and game situation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.plans.baseball import (
    OCCUPIED_BASES,
    SEASON,
    first_pitch_values,
    last_pitch_values,
    final_scores,
    unpivot_teams,
    with_runs_for_and_against,
)
from pitchlake.plans.features.schedule import rest_and_zone_changes
from pitchlake.schemas import AT_BAT_KEY
from pitchlake.sources.dataset import Dataset

# Rest days are capped at this value.
FULL_REST_DAYS = 3

_HALF_INNING_KEY = ["game_id", "inning", "inning_topbot"]


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's wins, losses, ties and runs per season from each game's last recorded score."""
    data = Dataset(spark, data_dir)
    game_scores = data.games.join(final_scores(data.pitches), "game_id")
    return (
        with_runs_for_and_against(unpivot_teams(game_scores))
        .groupBy("team_id", F.expr(SEASON))
        .agg(
            F.expr("count_if(runs_for > runs_against) AS wins"),
            F.expr("count_if(runs_for < runs_against) AS losses"),
            F.expr("count_if(runs_for = runs_against) AS ties"),
            F.expr("sum(runs_for) AS runs_for"),
            F.expr("sum(runs_against) AS runs_against"),
        )
    )


def rest_effect_on_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate by rest days and time-zone change.

    Games without a winner are excluded, but still count as the previous game when calculating rest.
    """
    data = Dataset(spark, data_dir)
    rest_features = rest_and_zone_changes(data.games, data.teams).filter(
        "days_break IS NOT NULL"
    )
    decided_games = final_scores(data.pitches).filter("home_score != away_score")
    return (
        with_runs_for_and_against(rest_features.join(decided_games, "game_id"))
        .groupBy(
            F.expr(f"least(days_break, {FULL_REST_DAYS}) AS rest_days"), "tz_change"
        )
        .agg(
            F.expr("count(*) AS team_games"),
            F.expr("count_if(runs_for > runs_against) AS wins"),
        )
        .withColumn("win_rate", F.expr("wins / team_games"))
    )


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean runs scored from each base-out state to the end of the half-inning.

    ``bases`` is a bitmask of occupied bases: 1 for first, 2 for second and 4 for third.
    """
    pitches = Dataset(spark, data_dir).pitches.selectExpr(
        "*",
        "outs_when_up AS outs",
        f"{OCCUPIED_BASES} AS bases",
        "if(inning_topbot = 1, away_score, home_score) AS score_before",
        "if(inning_topbot = 1, post_away_score, post_home_score) AS score_after",
    )
    end_scores = (
        pitches.groupBy(*_HALF_INNING_KEY)
        .agg(*last_pitch_values("score_after"))
        .filter(all_finite("score_after"))
    )
    start_states = pitches.groupBy(*AT_BAT_KEY).agg(
        *first_pitch_values("inning", "inning_topbot", "outs", "bases", "score_before")
    )
    return (
        start_states.join(prepare_for_skew_join(end_scores), _HALF_INNING_KEY)
        .groupBy("outs", "bases")
        .agg(
            F.expr("count(*) AS at_bats"),
            F.expr("avg(score_after - score_before) AS mean_runs"),
        )
    )
