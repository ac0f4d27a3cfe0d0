"""Load the player dimension from the rosters in the game documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import (
    read_boolean,
    read_code,
    read_date,
    read_height,
    read_integer,
    read_number,
)
from pitchlake.operators.keyed import first_per_key
from pitchlake.operators.partitioning import ensure_parallelism
from pitchlake.plans.loads.sightings import (
    insert_new_dimension_rows,
    validate_documents,
    unprocessed_documents,
)
from pitchlake.schemas import GAMES, PLAYERS
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset

# Map the source values for batting side and throwing hand to the codes stored in the table.
_BATTING_SIDES = {"R": 0, "L": 1}
_THROWING_HANDS = {"Right": 0, "Left": 1}
_BOTH_OR_UNKNOWN = 2

_PROCESSED_ROSTERS_TABLE = "read_rosters"


def deduplicate_players(rosters: DataFrame) -> DataFrame:
    """Keep each player's roster entry with the lowest game id. Values are cast only after deduplication."""
    deduped_df = first_per_key(
        documents.explode_rosters(rosters), PLAYERS.key, ["game_id"]
    )
    column_exprs = {
        "name": F.col("player.nameFirstLast"),
        "birthdate": read_date("player.birthDate"),
        "height": read_height("player.height"),
        "weight": read_integer("player.weight"),
        "birth_country": F.col("player.birthCountry"),
        "birth_city": F.col("player.birthCity"),
        "position": read_integer("player.primaryPosition.code"),
        "debut": read_date("player.mlbDebutDate"),
        "last_played": read_date("player.lastPlayedDate"),
        "active": read_boolean("player.active"),
        "bats": read_code("player.batSide.code", _BATTING_SIDES, _BOTH_OR_UNKNOWN),
        "throws": read_code(
            "player.pitchHand.description", _THROWING_HANDS, _BOTH_OR_UNKNOWN
        ),
        "sz_top": read_number("player.strikeZoneTop"),
        "sz_bot": read_number("player.strikeZoneBottom"),
    }
    return PLAYERS.conform(deduped_df.withColumns(column_exprs))


def player_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert each new rostered player with the attributes from their first game, and return the player table.

    Height is in inches. Roles without a position number, such as pinch runner, have a null position.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, GAMES)
    new_docs = unprocessed_documents(
        warehouse, ensure_parallelism(dataset.game_docs), _PROCESSED_ROSTERS_TABLE
    )
    rosters = validate_documents(
        warehouse,
        documents.parse_rosters(new_docs, documents.PLAYER),
        _PROCESSED_ROSTERS_TABLE,
    )
    return insert_new_dimension_rows(warehouse, PLAYERS, deduplicate_players(rosters))
