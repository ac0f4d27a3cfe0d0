"""Player tables updated incrementally as game documents and name lists arrive, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import read_integer
from pitchlake.plans.loads.batters import latest_names
from pitchlake.schemas import GAME_DOCS, PLAYER_NAMES, TableSpec, columns
from pitchlake.sources import documents
from pitchlake.streaming.runner import StreamRunner
from pitchlake.streaming.sinks import LiveTable

LISTED_PLAYERS = TableSpec(
    "listed_players",
    columns(
        "player_id bigint, first_game_id bigint, name string, weight int, games_listed bigint"
    ),
    key=("player_id",),
)
CURRENT_NAMES = TableSpec("current_names", PLAYER_NAMES.columns, key=("player_id",))


def listed_players(docs_df: DataFrame) -> DataFrame:
    """Return each player's name and weight from their lowest game ID, and the number of documents listing them."""
    rosters_df = documents.parse_rosters(
        docs_df, "id string, nameFirstLast string, weight string"
    )
    return (
        documents.explode_rosters(rosters_df.select("game_id", "game_data.players"))
        .groupBy("player_id")
        .agg(
            F.expr("min(game_id) AS first_game_id"),
            F.expr("min_by(player.nameFirstLast, game_id) AS name"),
            F.expr("min_by(player.weight, game_id) AS weight"),
            F.expr("count(*) AS games_listed"),
        )
        .withColumn("weight", read_integer("weight"))
    )


def stream_player_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert players as documents arrive. A late-arriving document for an earlier game corrects existing rows."""
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, LISTED_PLAYERS)
    runner.run(GAME_DOCS, lambda df: table.upsert(listed_players(df)))
    return table.read(spark)


def stream_name_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each player's name from their latest name list. Late-arriving rows from older lists have no effect."""
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, CURRENT_NAMES)
    runner.run(PLAYER_NAMES, lambda df: table.upsert(latest_names(df)))
    return table.read(spark)
