"""Row-level lookups of pitches and games."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.numbering import number_rows
from pitchlake.plans.baseball import HAS_PITCH_TYPE, with_labels
from pitchlake.schemas import AT_BAT_KEY, GAMES, PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize_with_metrics

_GAME_ORDER = ("game_date", "game_id")


def filter_by_values(rows: DataFrame, **values: object) -> DataFrame:
    """Filter to rows matching all given column values. Predicates are pushed down so the scan can skip row groups."""
    return reduce(lambda df, name: df.filter(F.col(name) == values[name]), values, rows)


def pitch_preview(spark: SparkSession, data_dir: str, *, rows: int = 100) -> DataFrame:
    """Return the first ``rows`` pitches of the fact table, sorted by key so that the preview is deterministic."""
    columns = (*PITCH_KEY, "pitcher", "batter", "pitch_type_id", "release_speed")
    preview = (
        Dataset(spark, data_dir)
        .pitches.select(*columns)
        .orderBy(*PITCH_KEY)
        .limit(rows)
    )
    sorted_pitches = preview.select(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("pitches")
    )
    return sorted_pitches.select(F.posexplode("pitches")).selectExpr(
        "pos + 1 AS position", "col.*"
    )


def pitch_situation_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    inning: int = 9,
    outs: int = 2,
    balls: int = 3,
    strikes: int = 2,
) -> DataFrame:
    """Return all pitches thrown in a game situation, by default a full count with two outs in the ninth."""
    situation = {
        "inning": inning,
        "outs_when_up": outs,
        "balls": balls,
        "strikes": strikes,
    }
    pitches = filter_by_values(Dataset(spark, data_dir).pitches, **situation)
    return pitches.select(
        *PITCH_KEY,
        "inning_topbot",
        "pitcher",
        "batter",
        "pitch_type_id",
        "play_event_id",
    )


def pitcher_series(spark: SparkSession, data_dir: str, *, pitcher: int) -> DataFrame:
    """Return all columns for a pitcher's pitches that have a pitch type, ordered by game id, at-bat and pitch."""
    return filter_by_values(
        Dataset(spark, data_dir).pitches.filter(HAS_PITCH_TYPE), pitcher=pitcher
    ).orderBy(*PITCH_KEY)


def at_bat_pitches(
    spark: SparkSession, data_dir: str, *, game_id: int, at_bat_number: int
) -> DataFrame:
    """Return all columns for an at-bat's pitches, in the order thrown."""
    return filter_by_values(
        Dataset(spark, data_dir).pitches, game_id=game_id, at_bat_number=at_bat_number
    ).orderBy(*PITCH_KEY)


def team_home_games(
    spark: SparkSession, data_dir: str, *, home_team_id: int
) -> DataFrame:
    """Return all columns for a team's home games, ordered by date."""
    return filter_by_values(
        Dataset(spark, data_dir).as_stored(GAMES), home_team_id=home_team_id
    ).orderBy(*_GAME_ORDER)


def warehouse_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pitcher, at-bat and home-team lookups, each for its most frequent key, and union the results."""
    data = Dataset(spark, data_dir)
    lookups = {
        "pitcher": (
            pitcher_series,
            data.pitches.filter(HAS_PITCH_TYPE),
            ["pitcher"],
            PITCH_KEY,
        ),
        "at_bat": (at_bat_pitches, data.pitches, AT_BAT_KEY, PITCH_KEY),
        "home_games": (team_home_games, data.games, ["home_team_id"], _GAME_ORDER),
    }
    pitch_cols = (
        "at_bat_number",
        "pitch_number",
        "pitcher",
        "batter",
        "pitch_type_id",
        "play_event_id",
        "release_speed",
    )
    results = []
    for name, (lookup, source, key_cols, order_cols) in lookups.items():
        matches = lookup(spark, data_dir, **_most_frequent_key(source, key_cols))
        matches = matches.select(
            *(
                column
                for column in matches.columns
                if column in (*order_cols, *pitch_cols)
            )
        )
        results.append(
            number_rows(matches, order_cols, "position")
            .drop("game_date")
            .withColumn("lookup", F.lit(name))
        )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    return combined.join(data.games, "game_id", "left").select(
        "lookup", "position", *GAMES.columns, *pitch_cols
    )


def rare_outcome_at_bats(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Return all pitches from at-bats with an outcome rarer than one in ``one_in``, with labels and game context.

    Rare outcomes often reveal scoring anomalies and feed errors, so they are worth reviewing pitch by pitch.
    """
    data = Dataset(spark, data_dir)
    outcomes = data.pitches.filter("play_event_id IS NOT NULL")
    event_counts, metrics = materialize_with_metrics(
        outcomes.groupBy("play_event_id").count(),
        F.expr("nvl(sum(count), 0) AS outcomes"),
    )
    rare_events = event_counts.filter(F.col("count") * one_in < metrics["outcomes"])
    rare_at_bats = outcomes.join(rare_events, "play_event_id", "left_semi").select(
        *AT_BAT_KEY
    )

    pitches = with_labels(
        data.pitches.join(rare_at_bats, list(AT_BAT_KEY), "left_semi"),
        data.code_labels,
        pitch_type="pitch_type_id",
        description="play_description_id",
        event="play_event_id",
    )
    home_teams = data.teams.selectExpr("team_id AS home_team_id", "abbrev AS home_team")
    return pitches.join(
        data.games.join(home_teams, "home_team_id", "left"), "game_id", "left"
    ).select(*PITCH_KEY, "pitch_type", "description", "event", "game_date", "home_team")


def _most_frequent_key(rows: DataFrame, key_cols: Sequence[str]) -> dict[str, object]:
    """Return the most frequent key, choosing the lowest on ties. Empty input yields nulls, which match no rows."""
    top_row = (
        rows.groupBy(*key_cols).count().orderBy(F.desc("count"), *key_cols).first()
    )
    return {name: top_row and top_row[name] for name in key_cols}
