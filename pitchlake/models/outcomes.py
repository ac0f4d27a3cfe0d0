"""Logistic regression models for called strike, on-base and home win probabilities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite, clamp_sql
from pitchlake.models.holdout import TRAIN_BEFORE
from pitchlake.models.logistic import LogisticModel
from pitchlake.operators.recency import cumulative_prior_totals
from pitchlake.plans.baseball import (
    OCCUPIED_BASES,
    ON_BASE,
    first_pitch_values,
    last_pitch_values,
    final_scores,
    unpivot_teams,
    with_game_date,
    with_labels,
    with_runs_for_and_against,
)
from pitchlake.plans.features.schedule import rest_by_game
from pitchlake.schemas import AT_BAT_KEY, PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize

_TAKEN_PITCH_OUTCOMES = ("called_strike", "ball", "blocked_ball")
# Half the plate width plus the ball's radius, in feet.
_ZONE_HALF_WIDTH = 0.83

CALLED_STRIKE_MODEL = LogisticModel(
    "is_strike",
    {
        "beyond_zone": "greatest(wide, high, low)",
        "beyond_side": "greatest(wide, 0)",
        "beyond_top": "greatest(high, 0)",
        "beyond_bottom": "greatest(low, 0)",
        "toward_batter": f"if(stand = 1, 1, -1) * {clamp_sql('plate_x', -2, 2)}",
        "balls": "balls",
        "strikes": "strikes",
    },
    penalty=1e-4,
)

# The constant in each denominator shrinks small samples toward the baseline rate.
REACHED_BASE_MODEL = LogisticModel(
    "reached_base",
    {
        "batter_record": "batter_surplus / (batter_at_bats + 60)",
        "pitcher_record": "pitcher_surplus / (pitcher_at_bats + 120)",
        "outs": "outs_when_up - 1",
        "runners_on": "bases > 0",
    },
    penalty=0.01,
)
_BASELINE_ON_BASE_RATE = 0.32

HOME_WIN_MODEL = LogisticModel(
    "home_won",
    {
        "record_edge": "record_edge",
        "run_edge": "run_edge",
        "rest_edge": "least(home_days_break, 3) - least(away_days_break, 3)",
        "jet_lag_edge": "abs(away_tz_change) - abs(home_tz_change)",
    },
    penalty=0.05,
)


def build_taken_pitch_features(dataset: Dataset) -> DataFrame:
    """Return taken pitches with their signed distances from the zone in feet: ``wide``, ``high`` and ``low``."""
    tracked_pitches = with_game_date(
        dataset.pitches.filter(all_finite("plate_x", "plate_z", "sz_top", "sz_bot")),
        dataset.games,
    )
    zone_distances = {
        "wide": f"abs(plate_x) - {_ZONE_HALF_WIDTH}",
        "high": "plate_z - sz_top",
        "low": "sz_bot - plate_z",
    }
    return (
        with_labels(
            tracked_pitches, dataset.code_labels, description="play_description_id"
        )
        .filter(F.col("description").isin(*_TAKEN_PITCH_OUTCOMES))
        .withColumns(
            {
                name: F.expr(clamp_sql(distance, -2, 2))
                for name, distance in zone_distances.items()
            }
        )
        .withColumn("is_strike", F.expr("description = 'called_strike'"))
    )


def build_at_bat_features(dataset: Dataset) -> DataFrame:
    """Return completed at-bats with their initial state and both players' totals through the previous day."""
    at_bats = (
        dataset.pitches.withColumn("bases", F.expr(OCCUPIED_BASES))
        .groupBy(*AT_BAT_KEY)
        .agg(
            *first_pitch_values("batter", "pitcher", "outs_when_up", "bases"),
            *last_pitch_values("play_event_id"),
        )
        .filter("play_event_id IS NOT NULL")
    )
    labelled = with_labels(
        with_game_date(at_bats, dataset.games),
        dataset.code_labels,
        event="play_event_id",
    )
    outcomes = materialize(
        labelled.withColumn(
            "reached_base", F.col("event").isin(*ON_BASE).eqNullSafe(True)
        )
    )

    above_baseline = F.col("reached_base").cast("double") - _BASELINE_ON_BASE_RATE
    features = outcomes
    for role in ("batter", "pitcher"):
        prior_totals = cumulative_prior_totals(
            outcomes,
            role,
            "game_date",
            {f"{role}_at_bats": F.lit(1), f"{role}_surplus": above_baseline},
        )
        features = features.join(prior_totals, [role, "game_date"])
    return features


def build_game_features(dataset: Dataset) -> DataFrame:
    """Return non-tied games with home-minus-away differentials computed through the previous day."""
    decided_games = materialize(
        dataset.games.join(final_scores(dataset.pitches), "game_id").filter(
            "home_score != away_score"
        )
    )
    team_games = with_runs_for_and_against(unpivot_teams(decided_games))
    # Clamp the run differential: a blowout carries little more signal than a clear win.
    run_diff = F.expr(clamp_sql("runs_for - runs_against", -5, 5))
    measures = {
        "played": F.lit(1),
        "net_wins": F.signum(run_diff),
        "net_runs": run_diff,
    }
    differentials = (
        team_games.join(
            cumulative_prior_totals(team_games, "team_id", "game_date", measures),
            ["team_id", "game_date"],
        )
        .groupBy("game_id", "game_date", F.expr("home_score > away_score AS home_won"))
        .agg(
            F.expr("sum(if(is_home, 1, -1) * net_wins / (played + 10)) AS record_edge"),
            F.expr("sum(if(is_home, 1, -1) * net_runs / (played + 10)) AS run_edge"),
        )
    )
    return differentials.join(
        rest_by_game(dataset.games, dataset.teams), "game_id", "left"
    )


def called_strike_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on umpire calls and predict the called strike probability of each taken pitch in the holdout set."""
    scored = CALLED_STRIKE_MODEL.backtest(
        build_taken_pitch_features(Dataset(spark, data_dir)), train_before, model_dir
    )
    return scored.select(*PITCH_KEY, "is_strike", "probability")


def at_bat_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the on-base probability of each holdout at-bat from player history and the base-out state."""
    scored = REACHED_BASE_MODEL.backtest(
        build_at_bat_features(Dataset(spark, data_dir)), train_before, model_dir
    )
    return scored.select(*AT_BAT_KEY, "reached_base", "probability")


def home_win_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the home win probability of each holdout game from prior results, rest and time zone changes."""
    scored = HOME_WIN_MODEL.backtest(
        materialize(build_game_features(Dataset(spark, data_dir))),
        train_before,
        model_dir,
    )
    return scored.select("game_id", "home_won", "probability")
