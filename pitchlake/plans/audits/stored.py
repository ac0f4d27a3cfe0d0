"""Data quality audits of the warehouse fact and dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.constraints import count_violations
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.plans.baseball import HAS_PITCH_TYPE, last_pitch_values
from pitchlake.plans.loads.batters import latest_names
from pitchlake.plans.loads.repairs import is_repaired
from pitchlake.schemas import (
    AT_BAT_KEY,
    BATTERS,
    CLASSIFIED_GAMES,
    PITCH_KEY,
    PITCHES,
    REPAIRED_PITCHES,
    WAREHOUSE_TABLES,
)
from pitchlake.sources.dataset import Dataset


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, not-null and foreign-key constraint in the warehouse.

    Loads validate only the rows they insert. This audit also covers legacy data, using each table's stored
    schema. Until the batter table exists, the foreign key that references it has null ``row_count`` and ``passed``.
    """
    data = Dataset(spark, data_dir)
    tables = {
        spec.name: data.as_stored(spec)
        for spec in (*WAREHOUSE_TABLES, BATTERS)
        if data.has(spec)
    }
    fact_spec = REPAIRED_PITCHES if is_repaired(tables[PITCHES.name]) else PITCHES
    specs = {
        spec.name: spec
        for spec in (*WAREHOUSE_TABLES, BATTERS, CLASSIFIED_GAMES, fact_spec)
    }
    violations = (
        count_violations(df, specs[name].only(df.columns), parents=tables)
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, violations).withColumn(
        "passed", F.expr("row_count = 0")
    )


def unnamed_player_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classified pitches with a null pitcher name in the dimension or no batter name in ``player_names``."""
    data = Dataset(spark, data_dir)
    classified = data.pitches.filter(HAS_PITCH_TYPE)

    def select_pitches_for_role(role: str) -> DataFrame:
        return classified.selectExpr(
            *PITCH_KEY, f"'{role}' AS player_role", f"{role} AS player_id"
        )

    unnamed_pitchers = data.pitchers.filter("name IS NULL").selectExpr(
        "pitcher_id AS player_id"
    )
    named_batters = (
        latest_names(data.player_names)
        .filter("player_name IS NOT NULL")
        .select("player_id")
    )
    return (
        select_pitches_for_role("pitcher")
        .join(unnamed_pitchers, "player_id", "left_semi")
        .unionByName(
            select_pitches_for_role("batter").join(
                prepare_for_skew_join(named_batters), "player_id", "left_anti"
            )
        )
        .select(*PITCH_KEY, "player_role", "player_id")
    )


def catchers_never_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catchers who never appear as a batter, so their names cannot be looked up in the batter dimension."""
    return (
        Dataset(spark, data_dir)
        .pitches.selectExpr(
            "stack(2, batter, true, fielder_2_1, false) AS (player_id, bats)"
        )
        .filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(F.expr("any(bats) AS bats"))
        .filter("NOT bats")
        .select("player_id")
    )


def pitch_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find at-bats with missing pitches or no outcome, which are unreliable input for sequence models."""
    at_bats = (
        Dataset(spark, data_dir)
        .pitches.groupBy(*AT_BAT_KEY)
        .agg(
            F.expr("count(*) AS pitch_count"),
            F.expr("min(pitch_number) AS first_pitch"),
            F.expr("max(pitch_number) AS last_pitch"),
            *last_pitch_values("play_event_id"),
        )
    )
    return at_bats.selectExpr(
        "* EXCEPT (play_event_id)",
        "first_pitch != 1 OR last_pitch != pitch_count AS has_gap",
        "play_event_id IS NULL AS lacks_event",
    ).filter("has_gap OR lacks_event")
