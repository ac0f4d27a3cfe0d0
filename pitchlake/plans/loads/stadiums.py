"""Load stadiums and their per-season measurements from the venue section of the game documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import read_boolean, read_integer, read_number
from pitchlake.operators.keyed import (
    filter_new_rows,
    first_per_key,
    assign_surrogate_keys,
)
from pitchlake.plans.loads.checked import insert
from pitchlake.plans.loads.sightings import (
    insert_new_dimension_rows,
    validate_documents,
)
from pitchlake.schemas import (
    GAMES,
    KEYED_STADIUM_SEASONS,
    STADIUM_KEYS,
    STADIUM_SEASONS,
    STADIUMS,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.documents import VENUE, parse_documents
from pitchlake.sources.warehouse import Warehouse


def extract_stadiums(venues: DataFrame) -> DataFrame:
    """Extract the stadium columns for each game whose venue has an id."""
    column_exprs = {
        "stadium_id": read_integer("venue.id", "bigint"),
        "name": F.col("venue.name"),
        "address": F.col("venue.location.address1"),
        "city": F.col("venue.location.city"),
        "state": F.col("venue.location.state"),
        "state_abbrev": F.col("venue.location.stateAbbrev"),
        "postal_code": F.col("venue.location.postalCode"),
        "country": F.col("venue.location.country"),
        "latitude": read_number("venue.location.defaultCoordinates.latitude"),
        "longitude": read_number("venue.location.defaultCoordinates.longitude"),
        "azimuth": read_number("venue.location.azimuthAngle"),
        "elevation": read_number("venue.location.elevation"),
        "tz_offset": read_integer("venue.timeZone.offset"),
        "tz": F.col("venue.timeZone.tz"),
        "active": read_boolean("venue.active"),
    }
    return venues.withColumns(column_exprs).drop("venue").dropna(subset=STADIUMS.key)


def extract_stadium_seasons(venues: DataFrame) -> DataFrame:
    """Extract the stadium season columns for each game whose venue has an id and a season."""
    column_exprs = {
        "stadium_id": read_integer("venue.id", "bigint"),
        "season_year": read_integer("venue.season"),
        "capacity": _field_measurement("capacity"),
        "turf_type": F.col("venue.fieldInfo.turfType"),
        "roof_type": F.col("venue.fieldInfo.roofType"),
        "dist_to_l": _field_measurement("leftLine"),
        "dist_to_lc": _field_measurement("leftCenter", or_else="left"),
        "dist_to_c": _field_measurement("center"),
        "dist_to_rc": _field_measurement("rightCenter", or_else="right"),
        "dist_to_r": _field_measurement("rightLine"),
    }
    return (
        venues.withColumns(column_exprs)
        .drop("venue")
        .dropna(subset=STADIUM_SEASONS.key)
    )


def load_keyed_seasons(warehouse: Warehouse, seasons: DataFrame) -> None:
    """Publish a batch of ``venue_id`` and ``season_year`` rows, first assigning surrogate keys to new venues."""
    warehouse.start_empty(STADIUM_KEYS, KEYED_STADIUM_SEASONS)
    load_number = warehouse.notes["stadium_key_loads"] = (
        warehouse.notes.get("stadium_key_loads", 0) + 1
    )

    venues = seasons.select(
        "venue_id", F.lit(load_number).alias("first_load")
    ).distinct()
    new_keys = assign_surrogate_keys(
        venues,
        warehouse.read(STADIUM_KEYS.name),
        STADIUM_KEYS.natural_key,
        "stadium_key",
    )
    insert(warehouse, STADIUM_KEYS, new_keys)

    spec = KEYED_STADIUM_SEASONS
    keyed_seasons = seasons.distinct().join(
        warehouse.read(STADIUM_KEYS.name), "venue_id", "left"
    )
    insert(
        warehouse,
        spec,
        filter_new_rows(keyed_seasons, warehouse.read(spec.name), spec.key),
    )
    warehouse.publish()


def stadium_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert each new venue with its address, coordinates, orientation and time zone, and return the table."""
    warehouse, venues = _open_with_venues(Dataset(spark, data_dir), warehouse_dir)
    deduplicated = first_per_key(extract_stadiums(venues), STADIUMS.key, ["game_id"])
    return insert_new_dimension_rows(warehouse, STADIUMS, deduplicated)


def stadium_season_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load capacity, surface, roof and fence distances per stadium and season, since renovations change them."""
    warehouse, venues = _open_with_venues(Dataset(spark, data_dir), warehouse_dir)
    deduplicated = first_per_key(
        extract_stadium_seasons(venues), STADIUM_SEASONS.key, ["game_id"]
    )
    return insert_new_dimension_rows(warehouse, STADIUM_SEASONS, deduplicated)


def stadium_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    recent_from: int = 2020,
) -> DataFrame:
    """Assign gapless surrogate keys to stadiums, and return every stadium season with its key.

    Seasons before ``recent_from`` are loaded first, so older stadiums get the lower keys.
    """
    warehouse, venues = _open_with_venues(Dataset(spark, data_dir), warehouse_dir)
    seasons = extract_stadium_seasons(venues).selectExpr(
        "stadium_id AS venue_id", "season_year"
    )
    load_keyed_seasons(warehouse, seasons.filter(seasons.season_year < recent_from))
    load_keyed_seasons(warehouse, seasons.filter(seasons.season_year >= recent_from))
    return (
        warehouse.read(KEYED_STADIUM_SEASONS.name)
        .join(warehouse.read(STADIUM_KEYS.name), "stadium_key")
        .select("venue_id", "season_year", "stadium_key", "first_load")
    )


def _open_with_venues(
    dataset: Dataset, warehouse_dir: str | None
) -> tuple[Warehouse, DataFrame]:
    warehouse = dataset.open_warehouse(warehouse_dir, GAMES)
    return warehouse, validate_documents(
        warehouse, parse_documents(dataset.game_docs, VENUE)
    )


def _field_measurement(key: str, or_else: str | None = None) -> Column:
    """Parse an integer from ``fieldInfo``. Some parks use the key ``or_else``, read only if ``key`` is absent."""
    key_sql = (
        f"if(map_contains_key(venue.fieldInfo, '{key}'), '{key}', '{or_else}')"
        if or_else
        else f"'{key}'"
    )
    return read_integer(f"venue.fieldInfo[{key_sql}]")
