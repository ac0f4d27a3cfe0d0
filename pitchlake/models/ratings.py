"""Opponent-adjusted team and player ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.operators.pairwise import PairLoss, fit_ratings
from pitchlake.plans.baseball import final_scores
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize, materialize_with_metrics

# Derivatives of games * ln(1 + exp(-margin)), where games is the number of times team a beat team b.
_BRADLEY_TERRY_LOSS = PairLoss(
    slope="-games / (1 + exp(margin))",
    curvature="games / (2 + 2 * cosh(margin))",
    max_move=2.0,
)


def team_strength_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Fit each team's Bradley-Terry strength from all its wins and losses, where 1 is average.

    The odds that one team beats another are the ratio of their strengths. ``penalty`` shrinks teams with few
    games toward the average. Raises ``NotConvergedError`` if the ratings do not converge.
    """
    dataset = Dataset(spark, data_dir)
    head_to_head = materialize(
        dataset.games.join(final_scores(dataset.pitches), "game_id")
        .filter("home_score != away_score AND home_team_id != away_team_id")
        .groupBy(
            F.expr("if(home_score > away_score, home_team_id, away_team_id) AS a"),
            F.expr("if(home_score > away_score, away_team_id, home_team_id) AS b"),
        )
        .agg(F.expr("count(*) AS games"))
    )
    win_loss_totals = (
        head_to_head.selectExpr(
            "stack(2, a, games, 0L, b, 0L, games) AS (competitor, wins, losses)"
        )
        .groupBy("competitor")
        .agg(F.expr("sum(wins) AS wins"), F.expr("sum(losses) AS losses"))
    )
    return win_loss_totals.join(
        fit_ratings(head_to_head, _BRADLEY_TERRY_LOSS, penalty), "competitor"
    ).selectExpr("competitor AS team_id", "wins", "losses", "exp(rating) AS strength")


def batter_pitcher_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 50.0
) -> DataFrame:
    """Estimate each batter's and pitcher's opponent-adjusted weighted on-base average (wOBA).

    Fits a ridge regression of each play's value on its batter and pitcher, where ``penalty`` acts as a prior of
    that many league-average plays. Raises ``NotConvergedError`` if the ratings do not converge.
    """
    plays = (
        Dataset(spark, data_dir)
        .pitches.filter(all_finite("woba_value"))
        .filter("woba_denom = 1")
    )
    matchups, league_metrics = materialize_with_metrics(
        plays.groupBy("batter", "pitcher").agg(
            F.expr("count(*) AS plays"), F.expr("sum(woba_value) AS value")
        ),
        F.expr("nvl(sum(value) / sum(plays), 0) AS mean"),
    )
    # Pitcher ratings measure value prevented, so a play's value above average is batter minus pitcher rating.
    pairs = matchups.selectExpr(
        "struct(true AS bats, batter AS id) AS a",
        "struct(false AS bats, pitcher AS id) AS b",
        "plays",
        "value",
    )
    mean_sql = f"{league_metrics['mean']!r}D"
    ratings = fit_ratings(
        pairs,
        PairLoss(slope=f"plays * ({mean_sql} + margin) - value", curvature="plays"),
        penalty,
    )
    appearances = pairs.selectExpr("explode(array(a, b)) AS competitor", "plays")
    return (
        appearances.groupBy("competitor")
        .agg(F.expr("sum(plays) AS plays"))
        .join(ratings, "competitor")
        .selectExpr(
            "if(competitor.bats, 'batter', 'pitcher') AS player_role",
            "competitor.id AS player_id",
            "plays",
            f"{mean_sql} + if(competitor.bats, rating, -rating) AS adjusted_woba",
        )
    )
