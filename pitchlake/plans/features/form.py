"""Point-in-time features for the recent form of pitchers and batters, with no leakage of future data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pitchlake.functions.numbers import finite
from pitchlake.operators.recency import (
    rolling_category_totals_by_day,
    rolling_category_totals_by_period,
    exponentially_weighted_means,
    pack_categories,
)
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import (
    HITS,
    HOME_RUN,
    IS_IN_PLAY,
    HAS_PITCH_TYPE,
    with_game_date,
    with_labels,
)
from pitchlake.schemas import AT_BAT_KEY, PITCH_KEY
from pitchlake.sources.dataset import Dataset

# Slopes below this many mph per game are floating-point noise.
_FLAT_SLOPE_TOLERANCE = 1e-7


def pitcher_running_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pitcher's running mean speed over all classified pitches before each at-bat."""
    speeds = _classified_pitch_speeds(Dataset(spark, data_dir).pitches)
    at_bats = speeds.groupBy("pitcher_id", *AT_BAT_KEY).agg(
        F.expr("count(speed) AS measured"), F.expr("sum(speed) AS speed")
    )
    prior_totals = SplitWindow.fit(speeds, ["pitcher_id"], AT_BAT_KEY).totals(
        at_bats,
        before={"prior_pitches": F.col("measured"), "prior_speed": F.col("speed")},
    )
    return prior_totals.selectExpr(
        "pitcher_id",
        *AT_BAT_KEY,
        "nvl(prior_pitches, 0) AS prior_pitches",
        "try_divide(prior_speed, prior_pitches) AS prior_avg_speed",
    )


def pitcher_weighted_speed(
    spark: SparkSession, data_dir: str, *, decay: float = 0.98
) -> DataFrame:
    """Compute the pitcher's exponentially weighted mean speed before each at-bat, applying ``decay`` per pitch."""
    speeds = _classified_pitch_speeds(Dataset(spark, data_dir).pitches).selectExpr(
        "pitcher_id", *PITCH_KEY, "speed", "nvl2(speed, 1, 0) AS measured"
    )
    window = SplitWindow.fit(speeds, ["pitcher_id"], PITCH_KEY)
    weighted_means = exponentially_weighted_means(
        speeds, window, ["speed"], weight="measured", steps="measured", decay=decay
    )
    return weighted_means.groupBy("pitcher_id", *AT_BAT_KEY).agg(
        F.expr("min_by(speed, pitch_number) AS weighted_speed")
    )


def pitcher_speed_trend(
    spark: SparkSession, data_dir: str, *, games: int = 5
) -> DataFrame:
    """Compute the speed trend for each pitcher and pitch type, in mph per game.

    The trend is the least-squares slope of mean speed over a rolling window that ends with the current game.
    """
    data = Dataset(spark, data_dir)
    speeds = _classified_pitch_speeds(data.pitches).filter("speed IS NOT NULL")
    means = speeds.groupBy("pitcher_id", "pitch_type_id", "game_id").agg(
        F.expr("avg(speed) AS avg_speed")
    )
    outings, window = SplitWindow.fit_stored(
        with_game_date(means, data.games),
        ["pitcher_id", "pitch_type_id"],
        ["game_date", "game_id"],
    )

    def build_trend_columns(window_spec: WindowSpec) -> dict[str, Column]:
        n = F.count("*").over(window_spec.rowsBetween(1 - games, 0))
        mean_lag = (n - 1) / 2
        weighted_sum = sum(
            (mean_lag - lag) * F.lag("avg_speed", lag, 0.0).over(window_spec)
            for lag in range(games)
        )
        return {
            "games_used": n.cast("int"),
            "slope": F.try_divide(weighted_sum * 12, n * (n * n - 1)),
        }

    return window.look_back(outings, games - 1, build_trend_columns).selectExpr(
        *means.columns,
        "games_used",
        f"if(abs(slope) <= {_FLAT_SLOPE_TOLERANCE}, 0, slope) AS speed_slope",
    )


def batter_hot_zones(
    spark: SparkSession, data_dir: str, *, games: int = 5
) -> DataFrame:
    """Compute each batter's rolling hit rate by pitch zone over recent games, excluding the current game."""
    data = Dataset(spark, data_dir)
    in_play = F.expr(IS_IN_PLAY)
    zone_counts = (
        with_labels(data.pitches, data.code_labels, event="play_event_id")
        .groupBy(F.expr("batter AS batter_id"), "game_id", "zone")
        .agg(
            F.expr("count(*) AS pitch_count"),
            F.count_if(in_play).alias("balls_in_play"),
            F.count_if(in_play & F.col("event").isin(*HITS)).alias("hits"),
        )
    )
    appearances = with_game_date(
        pack_categories(zone_counts, ["batter_id", "game_id"], "zone"), data.games
    )
    rolling_totals = rolling_category_totals_by_period(
        appearances, "batter_id", ["game_date", "game_id"], games
    )
    return rolling_totals.selectExpr(
        *zone_counts.columns, "try_divide(hits, balls_in_play) AS hit_rate"
    )


def matchup_form_by_pitch_type(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute the pitcher's recent pitch mix and the batter's results against those pitch types, per matchup.

    Rolling stats are pre-aggregated per player and day, so the cost scales with the number of matchups
    rather than the cross product of the two players' histories.
    """
    data = Dataset(spark, data_dir)
    pitches = data.pitches.withColumnsRenamed(
        {"pitcher": "pitcher_id", "batter": "batter_id"}
    )

    def compute_rolling_totals(
        df: DataFrame, player_key: str, *agg_exprs: str
    ) -> DataFrame:
        daily_groups = with_game_date(df, data.games).groupBy(
            player_key, "game_date", "pitch_type_id"
        )
        packed = pack_categories(
            daily_groups.agg(*map(F.expr, agg_exprs)),
            [player_key, "game_date"],
            "pitch_type_id",
        )
        return rolling_category_totals_by_day(packed, player_key, "game_date", days)

    pitcher_form = compute_rolling_totals(
        pitches.withColumn("speed", finite("release_speed")),
        "pitcher_id",
        "count(*) AS pitcher_pitches",
        "count(speed) AS measured",
        "sum(speed) AS speed",
    )
    batter_form = compute_rolling_totals(
        with_labels(pitches, data.code_labels, event="play_event_id"),
        "batter_id",
        "count(*) AS faced",
        f"count_if(event = '{HOME_RUN}') AS home_runs",
    )
    return (
        with_game_date(
            pitches.select("game_id", "pitcher_id", "batter_id").distinct(), data.games
        )
        .join(pitcher_form, ["pitcher_id", "game_date"])
        .join(batter_form, ["batter_id", "game_date", "pitch_type_id"], "left")
        .selectExpr(
            "game_id",
            "pitcher_id",
            "batter_id",
            "pitch_type_id",
            "pitcher_pitches",
            "try_divide(speed, measured) AS pitcher_avg_speed",
            "nvl(faced, 0) AS batter_pitches",
            "nvl(home_runs, 0) AS batter_home_runs",
        )
    )


def _classified_pitch_speeds(pitches: DataFrame) -> DataFrame:
    """Return the pitches that have a pitch type, with null ``speed`` where it is missing or non-finite."""
    return pitches.filter(HAS_PITCH_TYPE).select(
        F.expr("pitcher AS pitcher_id"),
        *PITCH_KEY,
        "pitch_type_id",
        finite("release_speed").alias("speed"),
    )
