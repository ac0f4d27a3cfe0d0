"""The persisted feature table for at-bat-level models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import finite_sql
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import (
    OCCUPIED_BASES,
    SEASON,
    first_pitch_values,
    last_pitch_values,
    with_game_date,
    with_labels,
)
from pitchlake.plans.features.game_table import overwrite_season_partitions
from pitchlake.schemas import AT_BAT_KEY
from pitchlake.sources.dataset import Dataset

_SITUATION_COLUMNS = ("inning", "outs", "bases", "batting_lead")
_HISTORY_KEYS = {
    "batter": ["batter_id"],
    "pitcher": ["pitcher_id"],
    "matchup": ["batter_id", "pitcher_id"],
}


def at_bat_features(data: Dataset) -> DataFrame:
    """Build features for each at-bat of a known game: starting situation, outcome, and prior plays and wOBA."""
    pitches = data.pitches.selectExpr(
        "*",
        "outs_when_up AS outs",
        f"{OCCUPIED_BASES} AS bases",
        "if(inning_topbot = 1, away_score - home_score, home_score - away_score) AS batting_lead",
        "batter AS batter_id",
        "pitcher AS pitcher_id",
        f"if(woba_denom = 1, {finite_sql('woba_value')}, NULL) AS value",
    )
    outcome_aggs = last_pitch_values(
        "batter_id", "pitcher_id", "play_event_id", "value"
    )
    at_bats = with_game_date(
        pitches.groupBy(*AT_BAT_KEY).agg(
            *first_pitch_values(*_SITUATION_COLUMNS), *outcome_aggs
        ),
        data.games,
    )

    history_exprs = []
    for prefix, partition_keys in _HISTORY_KEYS.items():
        at_bats, window = SplitWindow.fit_stored(
            at_bats, partition_keys, ["game_date", *AT_BAT_KEY]
        )
        sums = {
            f"{prefix}_plays": F.expr("nvl2(value, 1, 0)"),
            f"{prefix}_value": F.col("value"),
        }
        at_bats = window.totals(at_bats, before=sums)
        history_exprs += [
            f"nvl({prefix}_plays, 0) AS {prefix}_plays",
            f"try_divide({prefix}_value, {prefix}_plays) AS {prefix}_woba",
        ]
    labelled = with_labels(at_bats, data.code_labels, event="play_event_id")
    return labelled.selectExpr(
        *AT_BAT_KEY,
        SEASON,
        *_SITUATION_COLUMNS,
        "batter_id",
        "pitcher_id",
        "event",
        *history_exprs,
    )


def at_bat_feature_table(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write each at-bat's situation, outcome and prior batter, pitcher and matchup stats to the feature table.

    The stats are point-in-time and exclude the current at-bat, so loading later games changes no existing row.
    """
    return overwrite_season_partitions(
        at_bat_features(Dataset(spark, data_dir)), table_dir
    )
