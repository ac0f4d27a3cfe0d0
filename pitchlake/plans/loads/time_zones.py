"""Infer team time zones from home venues, since the pitch feed does not provide them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import read_code, read_integer
from pitchlake.operators.keyed import first_per_key, update_from
from pitchlake.plans.loads.checked import overwrite
from pitchlake.plans.loads.dimensions import DEFAULT_TIME_ZONE
from pitchlake.schemas import GAMES, TEAMS
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset

# Time zones in code order, as (first letter of the abbreviation, standard UTC offset in hours).
_ZONES = (("P", -8), ("M", -7), ("C", -6), ("E", -5))
# An offset alone is ambiguous: -7 is Pacific daylight time and Mountain standard time. So is a name such as CST.
_ZONE_CODES = {
    f"{letter}{dst_letter}T {offset + dst_offset}": code
    for code, (letter, offset) in enumerate(_ZONES)
    for dst_letter, dst_offset in (("S", 0), ("D", 1))
}


def home_team_time_zones(games: DataFrame, game_docs: DataFrame) -> DataFrame:
    """Return each home team's most frequent ``time_zone``, or the westernmost on a tie. Games abroad are excluded."""
    venue_zones = documents.game_data(game_docs, documents.VENUE).select(
        "game_id",
        F.concat_ws(
            " ", "venue.timeZone.tz", read_integer("venue.timeZone.offset")
        ).alias("clock"),
    )
    zone_counts = (
        games.join(
            venue_zones.select(
                "game_id", read_code("clock", _ZONE_CODES).alias("time_zone")
            ).dropna(),
            "game_id",
        )
        .groupBy(F.expr("home_team_id AS team_id"), "time_zone")
        .count()
    )
    return first_per_key(zone_counts, TEAMS.key, [-F.col("count"), "time_zone"]).drop(
        "count"
    )


def team_time_zone_backfill(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill time zones from home venues for teams that still have the default, and return all teams.

    Until this runs, every trip to a newly loaded team counts as a trip to the west coast. Manually set
    time zones are preserved.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, TEAMS, GAMES)
    teams = warehouse.read(TEAMS.name)
    default_zone_teams = teams.filter(teams.time_zone == DEFAULT_TIME_ZONE)
    zone_updates = home_team_time_zones(
        warehouse.read(GAMES.name), dataset.game_docs
    ).join(default_zone_teams, "team_id", "left_semi")
    updated = overwrite(warehouse, TEAMS, update_from(teams, zone_updates, TEAMS.key))
    warehouse.publish()
    return updated
