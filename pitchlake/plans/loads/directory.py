"""Build a directory of all players who appear in a game, with names resolved by source priority."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import MISSING_MARKER
from pitchlake.operators.keyed import first_per_key
from pitchlake.operators.partitioning import ensure_parallelism
from pitchlake.plans.loads.batters import latest_names
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIRECTORY = "player_directory"
_RUNNERS_AND_FIELDERS = (
    "on_1b",
    "on_2b",
    "on_3b",
    "fielder_2_1",
    *(f"fielder_{number}" for number in range(3, 10)),
)


def participants(pitches: DataFrame) -> DataFrame:
    """Return each ``player_id`` on the field or on base, with ``game_count``, ``has_pitched`` and ``has_batted``."""
    exploded_ids = F.posexplode(
        F.array("pitcher", "batter", *_RUNNERS_AND_FIELDERS)
    ).alias("place", "player_id")
    return (
        pitches.select("game_id", exploded_ids)
        .filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            F.expr("count(DISTINCT game_id) AS game_count"),
            F.expr("any(place = 0) AS has_pitched"),
            F.expr("any(place = 1) AS has_batted"),
        )
    )


def resolve_player_names(dataset: Dataset) -> DataFrame:
    """Resolve ``player_name`` and ``name_source`` by priority: first roster, latest name list, then pitcher table.

    Nulls, empty strings and missing-value markers are ignored within each source.
    """
    parsed_df = documents.parse_rosters(
        ensure_parallelism(dataset.game_docs), "id string, nameFirstLast string"
    )
    named_players = F.map_filter(
        "game_data.players", lambda _, player: _is_valid_name(player["nameFirstLast"])
    ).alias("players")
    rosters = parsed_df.select("game_id", named_players).join(
        dataset.games.select("game_id"), "game_id", "left_semi"
    )
    first_roster_entries = first_per_key(
        documents.explode_rosters(rosters), ["player_id"], ["game_id"]
    )
    sources = {
        "roster": first_roster_entries.select("player_id", "player.nameFirstLast"),
        "list": latest_names(
            dataset.player_names.filter(_is_valid_name(F.col("player_name")))
        ).drop("list_no"),
        "pitcher": dataset.pitchers.filter(_is_valid_name(F.col("name"))).select(
            "pitcher_id", "name"
        ),
    }
    ranked_dfs = (
        df.select("*", F.lit(source), F.lit(rank))
        for rank, (source, df) in enumerate(sources.items())
    )
    candidates = reduce(DataFrame.union, ranked_dfs).toDF(
        "player_id", "player_name", "name_source", "rank"
    )
    return first_per_key(candidates, ["player_id"], ["rank"]).drop("rank")


def player_directory(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return a name directory with one row per player in the fact table, including runners and fielders.

    The number of players without a name is logged and recorded in the warehouse notes.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    observation = Observation()
    players = resolve_player_names(dataset).join(
        participants(dataset.pitches), "player_id", "right"
    )
    observed_df = players.observe(
        observation, F.expr("count_if(player_name IS NULL) AS unnamed_players")
    )
    stored_df = warehouse.replace(DIRECTORY, observed_df)
    warehouse.notes.update(observation.get)
    warehouse.publish()
    if observation.get["unnamed_players"]:
        log.warning("%(unnamed_players)d players have no name", observation.get)
    return stored_df


def _is_valid_name(name: Column) -> Column:
    return ~name.isin("", MISSING_MARKER)
