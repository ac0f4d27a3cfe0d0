"""Biographical features for the players on each game's roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.text import read_date
from pitchlake.plans.baseball import with_game_date
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset


def player_birthday_and_hometown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rostered player's age and flag games played on their birthday or in their birth city.

    Birth city is a proxy for having family at the game. City names are trimmed and compared
    case-insensitively. A 29 February birthday matches only in leap years.
    """
    data = Dataset(spark, data_dir)
    player_schema = "id string, birthDate string, birthCity string"
    rosters = documents.parse_rosters(
        data.game_docs, player_schema, documents.VENUE
    ).selectExpr(
        "game_id",
        "game_data.players",
        "lower(trim(game_data.venue.location.city)) AS city",
    )
    players = (
        documents.explode_rosters(rosters)
        .withColumn("born", read_date("player.birthDate"))
        .selectExpr(
            "game_id",
            "player_id",
            "born",
            "lower(trim(player.birthCity)) = city AS is_hometown",
        )
    )
    return with_game_date(players, data.games).selectExpr(
        "game_id",
        "player_id",
        "month(born) = month(game_date) AND day(born) = day(game_date) AS is_birthday",
        "datediff(game_date, born) AS age_days",
        "is_hometown",
    )
