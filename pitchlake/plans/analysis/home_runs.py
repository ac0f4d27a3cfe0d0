"""Effects of temperature and ballpark on the home-run rate of balls in play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.plans.baseball import HOME_RUN, IS_IN_PLAY, with_labels
from pitchlake.plans.features.weather import morning_weather
from pitchlake.plans.loads.stadiums import extract_stadium_seasons
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize

_TOTALS = ("sum(balls_in_play) AS balls_in_play", "sum(home_runs) AS home_runs")


def home_runs_by_temperature(
    spark: SparkSession, data_dir: str, *, band_width: int = 5
) -> DataFrame:
    """Compute the home-run rate on balls in play per temperature band, labeled by its lower bound in Celsius."""
    data = Dataset(spark, data_dir)
    temp_band = F.floor(F.col("temp") / band_width) * band_width
    return (
        _balls_in_play_per_game(data)
        .join(morning_weather(data).filter(all_finite("temp")), "game_id")
        .groupBy(temp_band.alias("temp_band"))
        .agg(*map(F.expr, _TOTALS))
        .withColumn("home_run_rate", F.expr("home_runs / balls_in_play"))
    )


def stadium_home_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stadium's home-run rate per season relative to all stadiums, with its center-field distance.

    The venue comes from each game's document, so neutral-site games are attributed to the correct stadium.
    """
    data = Dataset(spark, data_dir)
    stadium_totals = materialize(
        extract_stadium_seasons(documents.game_data(data.game_docs, documents.VENUE))
        .join(_balls_in_play_per_game(data), "game_id", "left")
        .groupBy("stadium_id", "season_year")
        .agg(F.expr("min_by(dist_to_c, game_id) AS dist_to_c"), *map(F.expr, _TOTALS))
        .filter("balls_in_play > 0")
    )
    season_rates = stadium_totals.groupBy("season_year").agg(
        F.expr("sum(home_runs) / sum(balls_in_play) AS season_rate")
    )
    return stadium_totals.join(
        prepare_for_skew_join(season_rates), "season_year"
    ).selectExpr(
        *stadium_totals.columns,
        "try_divide(home_runs / balls_in_play, season_rate) AS home_run_index",
    )


def _balls_in_play_per_game(data: Dataset) -> DataFrame:
    return (
        with_labels(
            data.pitches.filter(IS_IN_PLAY), data.code_labels, event="play_event_id"
        )
        .groupBy("game_id")
        .agg(
            F.expr("count(*) AS balls_in_play"),
            F.expr(f"count_if(event = '{HOME_RUN}') AS home_runs"),
        )
    )
