"""The persisted feature table for game-level models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.plans.baseball import SEASON, game_validity
from pitchlake.plans.features.schedule import NO_PREVIOUS_GAME, rest_by_game
from pitchlake.plans.features.weather import morning_weather
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.folders import Folder
from pitchlake.sources.scratch import scratch_path

_SCHEDULE_COLUMNS = [
    "home_days_break",
    "away_days_break",
    "home_tz_change",
    "away_tz_change",
]
_WEATHER_COLUMNS = ["temp", "rhum", "prcp", "wspd"]


def game_features(data: Dataset) -> DataFrame:
    """Build one row of schedule, validity and weather features for each game with a known home team."""
    return (
        data.games.selectExpr("game_id", SEASON)
        .join(rest_by_game(data.games, data.teams), "game_id")
        .join(game_validity(data.pitches), "game_id", "left")
        .join(morning_weather(data), "game_id")
        .fillna(
            {"is_valid": False, **dict.fromkeys(_SCHEDULE_COLUMNS, NO_PREVIOUS_GAME)}
        )
        .select("game_id", "season", "is_valid", *_SCHEDULE_COLUMNS, *_WEATHER_COLUMNS)
    )


def game_feature_table(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write the game features, partitioned by season, and return the resulting table.

    A rerun overwrites only the season partitions present in its input.
    """
    return overwrite_season_partitions(
        game_features(Dataset(spark, data_dir)), table_dir
    )


def overwrite_season_partitions(
    features: DataFrame, table_dir: str | None
) -> DataFrame:
    """Overwrite the season partitions present in ``features`` and return the full table."""
    spark = features.sparkSession
    table = Folder(spark, table_dir or scratch_path(spark, "features"))
    with table.short_lived_child("_unfinished") as temp_dir:
        temp_output = Folder(spark, f"{temp_dir}/seasons")
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        features.hint("rebalance", "season").write.parquet(
            temp_output.uri, partitionBy="season"
        )
        partitions = temp_output.names("season=*")
        table.supersede(filter(table.has, partitions))
        for partition in partitions:
            temp_output.move(partition, table, partition)
    return (
        spark.read.schema(features.schema).parquet(table.uri).select(*features.columns)
    )
