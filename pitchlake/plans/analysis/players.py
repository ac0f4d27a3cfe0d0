"""Batter and pitcher statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite, finite
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import (
    HITS,
    HOME_RUN,
    IS_IN_PLAY,
    HAS_PITCH_TYPE,
    SEASON,
    STRIKEOUTS,
    WALKS,
    WHIFFS,
    last_pitch_values,
    with_game_date,
    with_labels,
)
from pitchlake.schemas import AT_BAT_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize

_COUNTED_EVENTS = {
    "hits": HITS,
    "home_runs": (HOME_RUN,),
    "walks": WALKS,
    "strikeouts": STRIKEOUTS,
}


def batter_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's hits, home runs, walks, strikeouts and weighted on-base average (wOBA) per season."""
    data = Dataset(spark, data_dir)
    outcomes = with_game_date(
        data.pitches.filter("play_event_id IS NOT NULL"), data.games
    )
    has_woba = all_finite("woba_value", "woba_denom")
    numerator, denominator = (
        F.sum(F.when(has_woba, F.col(name))) for name in ("woba_value", "woba_denom")
    )
    return (
        with_labels(outcomes, data.code_labels, event="play_event_id")
        .groupBy(F.expr("batter AS batter_id"), F.expr(SEASON))
        .agg(
            F.expr("count(*) AS event_count"),
            *(
                F.count_if(F.col("event").isin(*labels)).alias(name)
                for name, labels in _COUNTED_EVENTS.items()
            ),
            F.try_divide(numerator, denominator).alias("woba"),
        )
    )


def pitcher_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, whiff count and average speed, spin and movement per pitcher and pitch type."""
    data = Dataset(spark, data_dir)
    movement = F.when(
        all_finite("pfx_x", "pfx_z"), F.expr("sqrt(pfx_x * pfx_x + pfx_z * pfx_z)")
    )
    aggregations = {
        "avg_speed": F.avg(finite("release_speed")),
        "avg_spin": F.avg(finite("release_spin_rate")),
        "avg_movement": F.avg(movement),
        "whiffs": F.count_if(F.col("description").isin(*WHIFFS)),
    }
    usage_share = F.col("pitch_count") / F.sum("pitch_count").over(
        Window.partitionBy("pitcher_id")
    )
    return (
        with_labels(
            data.pitches.filter(HAS_PITCH_TYPE),
            data.code_labels,
            description="play_description_id",
        )
        .groupBy(F.expr("pitcher AS pitcher_id"), "pitch_type_id")
        .agg(
            F.expr("count(*) AS pitch_count"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(
            "pitcher_id",
            "pitch_type_id",
            "pitch_count",
            usage_share.alias("usage_share"),
            *aggregations,
        )
    )


def batter_results_by_speed(
    spark: SparkSession, data_dir: str, *, margin: float = 1.5
) -> DataFrame:
    """Aggregate each batter's results by pitch type and speed band (``slow``, ``usual`` or ``fast``).

    A pitch is slow or fast when it is at least ``margin`` mph below or above the season mean for its type.
    """
    data = Dataset(spark, data_dir)
    valid_pitches = data.pitches.filter(HAS_PITCH_TYPE).filter(
        all_finite("release_speed")
    )
    pitches = valid_pitches.join(data.games.selectExpr("game_id", SEASON), "game_id")
    mean_speeds = pitches.groupBy("season", "pitch_type_id").agg(
        F.expr("avg(release_speed) AS usual_speed")
    )
    # Round to six decimals so that floating-point summation order cannot change the band of a pitch on the boundary.
    speed_delta = F.expr("round(release_speed - usual_speed, 6)")
    speed_band = (
        F.when(speed_delta <= -margin, "slow")
        .when(speed_delta >= margin, "fast")
        .otherwise("usual")
    )
    with_mean_speed = pitches.join(
        materialize(mean_speeds), ["season", "pitch_type_id"]
    )
    return (
        with_labels(
            with_mean_speed,
            data.code_labels,
            description="play_description_id",
            event="play_event_id",
        )
        .groupBy(
            F.expr("batter AS batter_id"),
            "pitch_type_id",
            speed_band.alias("speed_band"),
        )
        .agg(
            F.expr("count(*) AS pitch_count"),
            F.count_if(F.col("description").isin(*WHIFFS)).alias("whiffs"),
            F.expr(f"count_if({IS_IN_PLAY}) AS balls_in_play"),
            F.expr(f"count_if(event = '{HOME_RUN}') AS home_runs"),
        )
    )


def repeat_matchup_effect(
    spark: SparkSession, data_dir: str, *, meetings: int = 3
) -> DataFrame:
    """Compute wOBA by the number of times a batter has faced the same pitcher in a game.

    An increasing wOBA supports replacing pitchers early. The meeting number is capped at ``meetings``, so
    the last bucket includes all later meetings.
    """
    pitches = Dataset(spark, data_dir).pitches
    at_bats = pitches.groupBy(*AT_BAT_KEY).agg(
        *last_pitch_values("pitcher", "batter", "woba_value", "woba_denom")
    )
    window = SplitWindow.fit(
        pitches, ["game_id", "pitcher", "batter"], ["at_bat_number"]
    )
    return (
        window.numbered(at_bats, "meeting")
        .filter(all_finite("woba_value") & (F.col("woba_denom") == 1))
        .groupBy(F.least("meeting", F.lit(meetings)).cast("int").alias("meeting"))
        .agg(F.expr("count(*) AS plays"), F.expr("avg(woba_value) AS woba"))
    )
