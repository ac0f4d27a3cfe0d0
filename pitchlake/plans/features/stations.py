"""Weather station selection for each ballpark."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import nan_to_null
from pitchlake.operators.keyed import first_per_key
from pitchlake.operators.nearest import nearest_k
from pitchlake.schemas import OBSERVATIONS, WEATHER_MEASURES
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Stations beyond this rank are too far away to be representative of the ballpark.
NEAREST_STATIONS = 10
# Date range of the warehouse. A single station must cover all of it so a park's weather is comparable across seasons.
COVERED_PERIOD = ("2008-01-01", "2024-01-01")


def covers_period() -> Column:
    """Return a predicate for stations whose hourly data starts before ``COVERED_PERIOD`` and ends after it."""
    start, end = map(_timestamp_literal, COVERED_PERIOD)
    return (F.col("hourly_start") < start) & (F.col("hourly_end") > end)


def clean_readings(observations: DataFrame) -> DataFrame:
    """Replace NaN with null in the weather measure columns."""
    return observations.withColumns(
        {name: nan_to_null(name) for name in WEATHER_MEASURES}
    )


def choose_stations(data: Dataset) -> DataFrame:
    """Return each team's ``station_id``, ``station_rank`` and ``distance_km``, or nulls if no station is eligible.

    The result is materialized because the weather jobs join to it more than once. Teams without
    a station are logged as a warning and do not fail the job.
    """
    candidates = nearest_k(
        data.ballparks, data.stations, "abbrev", "station_id", NEAREST_STATIONS
    )
    eligible = candidates.filter(covers_period()).selectExpr(
        "abbrev", "station_id", "rank AS station_rank", "distance_km"
    )
    team_stations, metrics = materialize_with_metrics(
        data.teams.select("team_id", "abbrev")
        .join(
            data.ballparks.selectExpr("abbrev", "true AS has_ballpark"),
            "abbrev",
            "left",
        )
        .join(first_per_key(eligible, ["abbrev"], ["station_rank"]), "abbrev", "left"),
        F.expr("count_if(station_id IS NULL) AS no_station"),
        F.expr("count_if(has_ballpark IS NULL) AS no_ballpark"),
        F.expr("min(if(station_id IS NULL, abbrev, NULL)) AS example"),
    )
    if metrics["no_station"]:
        log.warning(
            "%(no_station)d teams have no weather station, such as %(example)r; %(no_ballpark)d have no ballpark",
            metrics,
        )
    return team_stations.select(
        "team_id", "abbrev", "station_id", "station_rank", "distance_km"
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, *, count: int = NEAREST_STATIONS
) -> DataFrame:
    """Return the ``count`` nearest stations to each ballpark, ranked by ascending great-circle distance."""
    data = Dataset(spark, data_dir)
    nearest = nearest_k(data.ballparks, data.stations, "abbrev", "station_id", count)
    return nearest.selectExpr(
        "abbrev", "rank AS station_rank", "station_id", "distance_km"
    )


def ballpark_station_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each team's station: the closest of the ten nearest whose hourly data covers every season."""
    return choose_stations(Dataset(spark, data_dir))


def station_observation_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2008-03-25 00:00",
    end: str = "2023-11-25 12:00",
) -> DataFrame:
    """Extract deduplicated readings of full-coverage stations from ``start`` through ``end``, with NaN as null."""
    data = Dataset(spark, data_dir)
    in_range = data.observations.filter(
        F.col("obs_time").between(_timestamp_literal(start), _timestamp_literal(end))
    )
    readings = in_range.join(
        data.stations.filter(covers_period()), "station_id", "left_semi"
    )
    return clean_readings(readings.dropDuplicates(list(OBSERVATIONS.key)))


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
