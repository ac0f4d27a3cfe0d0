"""Exact counts for checking warehouse volume and completeness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.plans.baseball import SEASON, game_types, with_labels
from pitchlake.schemas import AT_BAT_KEY, GAMES
from pitchlake.sources.dataset import Dataset

REGULAR_SEASON = "R"
# Thirty teams play 162 games each.
FULL_SEASON_GAMES = 2430


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary counts for the fact and staging tables.

    Staging values are counted as raw strings, including malformed ones, so that the counts can be
    reconciled with those reported by the feed.
    """
    data = Dataset(spark, data_dir)
    pitches, staged = data.pitches, data.raw_pitches
    at_bats = pitches.groupBy(*AT_BAT_KEY).agg(
        F.expr("count(*) AS thrown"), F.expr("count(pitch_type_id) AS typed")
    )
    # Each aggregate reads different columns, so separate scans are cheaper than one that expands every row 3x.
    aggregates = [
        at_bats.selectExpr(
            "sum(thrown) AS pitch_count",
            "sum(typed) AS typed_pitches",
            "count(*) AS at_bats",
        ),
        pitches.filter(all_finite("release_spin_rate")).selectExpr(
            "count(DISTINCT release_spin_rate) AS spin_rates"
        ),
        staged.selectExpr("count(DISTINCT pitcher) AS staged_pitchers"),
        staged.select("game_pk", "at_bat_number")
        .distinct()
        .selectExpr("count(*) AS staged_at_bats"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return combined.selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in combined.columns)
    )


def outcome_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each play outcome and rank by descending frequency."""
    data = Dataset(spark, data_dir)
    counts_by_id = data.pitches.groupBy("play_event_id").count()
    counts_by_label = (
        with_labels(counts_by_id, data.code_labels, description="play_event_id")
        .filter("description IS NOT NULL")
        .groupBy("description")
        .agg(F.expr("sum(count) AS event_count"))
    )
    # The unpartitioned window is safe: it has one row per outcome type, a few dozen regardless of input size.
    return counts_by_label.selectExpr(
        "*", "row_number() OVER (ORDER BY event_count DESC, description) AS position"
    )


def season_game_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    game_type: str = REGULAR_SEASON,
    expected_games: int = FULL_SEASON_GAMES,
) -> DataFrame:
    """Compare actual and expected game counts per season to find gaps. Defaults to regular-season games."""
    data = Dataset(spark, data_dir)
    games = data.as_stored(GAMES)
    if "game_type_id" not in games.columns:
        games = games.join(game_types(data.pitches), "game_id")
    return (
        with_labels(games, data.code_labels, game_type="game_type_id")
        .filter(F.col("game_type") == game_type)
        .groupBy(F.expr(SEASON))
        .agg(
            F.expr("count(*) AS game_count"),
            F.lit(expected_games).cast("bigint").alias("expected_games"),
        )
        .withColumn("shortfall", F.expr("expected_games - game_count"))
    )
