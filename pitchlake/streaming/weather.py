"""Streaming jobs that update weather tables from hourly observations, which may arrive years late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import finite
from pitchlake.plans.features.weather import (
    STATION_DAY_KEY,
    first_morning_readings,
    game_stations,
)
from pitchlake.schemas import OBSERVATIONS, TableSpec, columns
from pitchlake.sources.scratch import materialize, materialize_with_metrics
from pitchlake.streaming.dedup import deduplicate_stream
from pitchlake.streaming.runner import StreamRunner
from pitchlake.streaming.sinks import LiveTable

STATION_DAYS = TableSpec(
    "station_days",
    columns("""
        station_id string, obs_date date, readings bigint,
        min_temp double, max_temp double, avg_rhum double, total_prcp double, max_wspd double
        """),
    key=("station_id", "obs_date"),
)
GAME_WEATHER = TableSpec(
    "game_weather", {"game_id": "bigint", **OBSERVATIONS.columns}, key=("game_id",)
)

_SUMMARY_MEASURES = ("temp", "rhum", "prcp", "wspd")


def station_days(observations_df: DataFrame) -> DataFrame:
    """Deduplicate observations and aggregate temperature, humidity, precipitation and wind by station and day."""
    return (
        deduplicate_stream(observations_df, OBSERVATIONS.key)
        .withColumns({name: finite(name) for name in _SUMMARY_MEASURES})
        .groupBy("station_id", F.to_date("obs_time").alias("obs_date"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(temp) AS min_temp"),
            F.expr("max(temp) AS max_temp"),
            F.expr("avg(rhum) AS avg_rhum"),
            F.expr("sum(prcp) AS total_prcp"),
            F.expr("max(wspd) AS max_wspd"),
        )
    )


def stream_station_daily_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a daily weather summary per station. Late observations update their day regardless of age."""
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, STATION_DAYS)
    runner.run(
        OBSERVATIONS,
        lambda df: table.upsert(station_days(df)),
        [*OBSERVATIONS.key, *_SUMMARY_MEASURES],
    )
    return table.read(spark)


def stream_game_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the earliest morning observation for each stored game, even if that observation arrives late.

    A game is only written when an observation for its morning arrives, so load games before their weather.
    """
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, GAME_WEATHER)
    games_df = materialize(game_stations(runner.data).orderBy("game_date"))

    def join_games(batch_df: DataFrame) -> DataFrame:
        batch_df, date_range = materialize_with_metrics(
            batch_df, *(F.expr(f"{agg}(game_date) {agg}") for agg in ("min", "max"))
        )
        return batch_df.join(
            games_df.filter(
                games_df.game_date.between(date_range["min"], date_range["max"])
            ),
            STATION_DAY_KEY,
        )

    runner.run(
        OBSERVATIONS, lambda df: table.upsert(first_morning_readings(df), join_games)
    )
    return table.read(spark)
