"""Sequence features for pitches and at-bats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import (
    HOME_RUN,
    HAS_PITCH_TYPE,
    OCCUPIED_BASES,
    last_pitch_values,
    with_labels,
)
from pitchlake.schemas import AT_BAT_KEY, CATEGORY_CODES, PITCH_KEY
from pitchlake.sources.dataset import Dataset

_RESULT_LETTERS = ", ".join(
    f"{code}, '{letter}'"
    for letter, code in CATEGORY_CODES["pitch_outcome_type"].items()
)


def pitch_sequences(pitches: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Collect each at-bat's pitches into an ordered ``sequence`` array with nullable ``pitch_type`` and ``result``.

    ``pitcher``, ``batter`` and ``play_event_id`` come from the last pitch.
    """
    pitch_struct = f"struct(pitch_number, pitch_type, decode(pitch_outcome_type, {_RESULT_LETTERS}) AS result)"
    return (
        with_labels(pitches, code_labels, pitch_type="pitch_type_id")
        .groupBy(*AT_BAT_KEY)
        .agg(
            F.expr(f"sort_array(collect_list({pitch_struct})) AS sequence"),
            *last_pitch_values("pitcher", "batter", "play_event_id"),
        )
    )


def at_bat_pitch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each at-bat's pitch types (``FF-SL-CH``) and results (``BSX``), with its players and outcome.

    A null pitch type or result is replaced with the placeholder ``?``.
    """
    data = Dataset(spark, data_dir)
    at_bats = pitch_sequences(data.pitches, data.code_labels)
    return with_labels(at_bats, data.code_labels, event="play_event_id").selectExpr(
        *AT_BAT_KEY,
        "pitcher AS pitcher_id",
        "batter AS batter_id",
        "bigint(size(sequence)) AS pitch_count",
        "array_join(sequence.pitch_type, '-', '?') AS pitch_types",
        "array_join(sequence.result, '', '?') AS results",
        "event",
    )


def pitcher_pitch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each pitcher's classified pitches as a time series, ordered by game id, at-bat and pitch number."""
    classified = Dataset(spark, data_dir).pitches.filter(HAS_PITCH_TYPE)
    numbered = SplitWindow.fit(classified, ["pitcher"], PITCH_KEY).numbered(
        classified.select("pitcher", *PITCH_KEY, "pitch_type_id", "release_speed"),
        "position",
    )
    return numbered.selectExpr(
        "pitcher AS pitcher_id",
        "position",
        *PITCH_KEY,
        "pitch_type_id",
        "release_speed",
    )


def pitch_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's pitch type transition counts and probabilities.

    Only consecutive pitches within an at-bat count: a missing pitch, an unclassified pitch or a pitching
    change breaks the sequence.
    """
    classified = (
        Dataset(spark, data_dir)
        .pitches.filter(HAS_PITCH_TYPE)
        .select(*PITCH_KEY, "pitcher", "pitch_type_id")
    )
    pairs = SplitWindow.fit(
        classified, [*AT_BAT_KEY, "pitcher"], ["pitch_number"]
    ).look_back(
        classified,
        1,
        lambda window_spec: {
            "from_number": F.lag("pitch_number").over(window_spec),
            "from_type_id": F.lag("pitch_type_id").over(window_spec),
        },
    )
    return (
        pairs.filter("pitch_number = from_number + 1")
        .groupBy(
            F.expr("pitcher AS pitcher_id"),
            "from_type_id",
            F.expr("pitch_type_id AS to_type_id"),
        )
        .agg(F.expr("count(*) AS transitions"))
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY pitcher_id, from_type_id) AS share",
        )
    )


def grand_slam_aftermath(
    spark: SparkSession, data_dir: str, *, batters: int = 2
) -> DataFrame:
    """Return the outcomes of the batting team's next at-bats after each grand slam, and whether the pitcher stayed in."""
    data = Dataset(spark, data_dir)
    pitches = data.pitches.withColumn("bases_loaded", F.expr(f"{OCCUPIED_BASES} = 7"))
    is_slam = f"bases_loaded AND event = '{HOME_RUN}'"

    # Grand slams are rare, so semi-join to those games first to reduce the rows that the window sorts.
    slam_pitches = with_labels(pitches, data.code_labels, event="play_event_id").filter(
        is_slam
    )
    at_bats = (
        pitches.groupBy(*AT_BAT_KEY)
        .agg(
            *last_pitch_values(
                "inning_topbot", "batter", "pitcher", "play_event_id", "bases_loaded"
            )
        )
        .join(slam_pitches.select("game_id"), "game_id", "left_semi")
    )
    at_bats = with_labels(at_bats, data.code_labels, event="play_event_id").withColumn(
        "slam", F.expr(f"if({is_slam}, struct(at_bat_number, pitcher), NULL)")
    )

    window = SplitWindow.fit(pitches, ["game_id", "inning_topbot"], ["at_bat_number"])
    with_prior_slams = window.look_back(
        window.shared(at_bats),
        batters,
        lambda window_spec: {
            "earlier": F.array(
                *(F.lag("slam", i + 1).over(window_spec) for i in range(batters))
            )
        },
    )
    return (
        with_prior_slams.selectExpr(
            "* EXCEPT (slam)", "posexplode(earlier) AS (skipped, slam)"
        )
        .filter("slam IS NOT NULL")
        .selectExpr(
            "game_id",
            "slam.at_bat_number AS slam_at_bat",
            "skipped + 1 AS batters_after",
            "at_bat_number",
            "batter AS batter_id",
            "pitcher AS pitcher_id",
            "event",
            "pitcher = slam.pitcher AS same_pitcher",
        )
    )
