"""Weather features for each game, from the home team's weather station and from the game document."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.functions.text import read_integer, read_number, read_utc_instant
from pitchlake.operators.asof import asof_join_forward
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.plans.audits.feeds import report_ballpark_mismatch
from pitchlake.plans.features.stations import choose_stations, clean_readings
from pitchlake.schemas import WEATHER_MEASURES
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize

# As-of join tolerance: how long after the target time a reading can still match.
READING_WINDOW_HOURS = 12

STATION_DAY_KEY = ["station_id", "game_date"]
READING_COLUMNS = ("obs_time", *WEATHER_MEASURES)


def game_stations(data: Dataset) -> DataFrame:
    """Return ``game_id``, ``game_date`` and the home team's ``station_id`` (null if none) for every game."""
    return _with_stations(data.games, choose_stations(data))


def first_morning_readings(observations: DataFrame) -> DataFrame:
    """Return the earliest reading from midnight through noon for each station and date.

    Anchoring at midnight reduces the as-of join to an aggregation, so ``observations`` may be a streaming DataFrame.
    """
    readings = (
        clean_readings(observations)
        .withColumn("game_date", F.to_date("obs_time"))
        .filter(
            f"obs_time <= cast(game_date AS timestamp_ntz) + INTERVAL {READING_WINDOW_HOURS} HOURS"
        )
    )
    return readings.groupBy(*STATION_DAY_KEY).agg(
        *(F.expr(f"min_by({name}, obs_time) AS {name}") for name in READING_COLUMNS)
    )


def morning_weather(data: Dataset) -> DataFrame:
    """Join each game to that day's first morning reading. Null measures are not backfilled from later readings."""
    team_stations = choose_stations(data)
    games = _with_stations(data.games, team_stations)
    readings = prepare_for_skew_join(
        first_morning_readings(
            data.observations.join(team_stations, "station_id", "left_semi")
        )
    )
    return games.join(readings, STATION_DAY_KEY, "left").select(
        "game_id", "station_id", *READING_COLUMNS
    )


def weather_at_start(data: Dataset) -> DataFrame:
    """Return each game's reported start time, azimuth and ``temp_f``, with the first reading at or after its start."""
    reported = documents.game_data(
        data.game_docs, documents.START_TIME, documents.VENUE, documents.WEATHER
    ).select(
        "game_id",
        read_utc_instant("datetime.dateTime").alias("start_time"),
        read_number("venue.location.azimuthAngle").alias("azimuth"),
        read_integer("weather.temp").alias("temp_f"),
    )
    games = materialize(game_stations(data).join(reported, "game_id", "left"))
    readings = clean_readings(data.observations)
    return asof_join_forward(
        games,
        readings,
        "station_id",
        "start_time",
        "obs_time",
        timedelta(hours=READING_WINDOW_HOURS),
    )


def game_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eleven weather measures per game, from the day's first reading at the home team's station.

    Measures are null for games with no station or no reading by noon. Affected teams are logged.
    """
    data = Dataset(spark, data_dir)
    report_ballpark_mismatch(data)
    return morning_weather(data)


def game_time_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at first pitch: the earliest reading in the twelve hours from each game's start."""
    return weather_at_start(Dataset(spark, data_dir)).select(
        "game_id", "station_id", "start_time", *READING_COLUMNS
    )


def field_relative_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the wind at first pitch into components out toward center field and across toward right field."""
    valid_wind = weather_at_start(Dataset(spark, data_dir)).filter(
        all_finite("azimuth", "wspd", "wdir")
    )
    # wdir is the direction the wind blows from, so both components are negated.
    return valid_wind.selectExpr(
        "game_id",
        "azimuth",
        "wspd",
        "wdir",
        "round(-wspd * cos(radians(wdir - azimuth)), 6) AS wind_out",
        "round(-wspd * sin(radians(wdir - azimuth)), 6) AS wind_across",
    )


def game_reported_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sky condition, temperature (Fahrenheit) and wind from each game's document, or nulls if missing."""
    data = Dataset(spark, data_dir)
    reported = documents.game_data(data.game_docs, documents.WEATHER).select(
        "game_id",
        "weather.condition",
        read_integer("weather.temp").alias("temp_f"),
        "weather.wind",
    )
    return data.games.select("game_id").join(reported, "game_id", "left")


def station_temperature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selected station's temperature at first pitch with the temperature reported at the game.

    The mean and mean absolute differences are in Celsius; a positive mean indicates the station reads warmer.
    A large difference suggests a roof, incorrect ballpark coordinates or a station in a different climate.
    """
    return (
        weather_at_start(Dataset(spark, data_dir))
        .selectExpr("station_id", "temp - (temp_f - 32D) / 1.8 AS difference")
        .filter(all_finite("difference"))
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(difference) AS mean_difference"),
            F.expr("avg(abs(difference)) AS mean_distance"),
        )
    )


def _with_stations(games: DataFrame, team_stations: DataFrame) -> DataFrame:
    home_stations = team_stations.selectExpr("team_id AS home_team_id", "station_id")
    return games.join(home_stations, "home_team_id", "left").select(
        "game_id", *STATION_DAY_KEY
    )
