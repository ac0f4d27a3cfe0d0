"""Load the label, team, pitcher and game dimensions from staged pitches.

All staged rows are used, including those that the fact load rejects. Existing ids never change, and new surrogate
keys are assigned in natural key order, so loads are idempotent and deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import (
    is_missing,
    missing_to_null,
    read_code,
    read_date,
    read_integer,
)
from pitchlake.operators.keyed import (
    filter_new_rows,
    first_per_key,
    nulls_last,
    upsert,
    assign_surrogate_keys,
)
from pitchlake.plans.loads.checked import insert, overwrite
from pitchlake.plans.loads.staged import with_pitch_key
from pitchlake.schemas import (
    CLASSIFIED_GAMES,
    CODE_LABELS,
    GAMES,
    LABEL_SOURCES,
    PITCH_KEY,
    PITCHERS,
    TEAMS,
    TableSpec,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse

# The feed has no time zones, so new teams default to Pacific time.
DEFAULT_TIME_ZONE = 0


def load_labels(warehouse: Warehouse, staged: DataFrame) -> None:
    """Insert the staged game types, pitch types, events and descriptions that have no id yet."""
    labels = (
        staged.select(*LABEL_SOURCES.values())
        .toDF(*LABEL_SOURCES)
        .unpivot([], None, "kind", "label")
        .filter(~is_missing("label"))
        .distinct()
    )
    existing_labels = warehouse.read(CODE_LABELS.name)
    insert(
        warehouse,
        CODE_LABELS,
        assign_surrogate_keys(
            labels, existing_labels, CODE_LABELS.natural_key, "label_id"
        ),
    )


def load_teams(warehouse: Warehouse, staged: DataFrame) -> None:
    """Insert the new home and away teams found in staging."""
    teams = (
        staged.selectExpr(
            "explode(array(home_team, away_team)) AS abbrev",
            f"{DEFAULT_TIME_ZONE} AS time_zone",
        )
        .filter(~is_missing("abbrev"))
        .distinct()
    )
    insert(
        warehouse,
        TEAMS,
        assign_surrogate_keys(
            teams, warehouse.read(TEAMS.name), TEAMS.natural_key, "team_id"
        ),
    )


def load_pitchers(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert each pitcher from their first staged pitch. Only the throwing hand is updated on existing rows."""
    candidates = with_pitch_key(staged).select(
        read_integer("pitcher", "bigint").alias("pitcher_id"),
        "pitch_key.*",
        missing_to_null("player_name").alias("name"),
        missing_to_null("p_throws").alias("hand"),
    )
    deduped_df = first_per_key(
        candidates, PITCHERS.key, nulls_last(*PITCH_KEY, "name", "hand")
    )
    updates = deduped_df.filter("pitcher_id IS NOT NULL").withColumn(
        "throws", read_code("hand", {"R": 0}, default=1)
    )
    overwrite(
        warehouse,
        PITCHERS,
        upsert(warehouse.read(PITCHERS.name), updates, PITCHERS.key, ["throws"]),
    )


def load_games(warehouse: Warehouse, staged: DataFrame) -> None:
    """Insert new games, deduplicated to the earliest row per game. Teams must be loaded first."""
    candidates = staged.select(
        read_integer("game_pk", "bigint").alias("game_id"),
        read_date("game_date").alias("game_date"),
        missing_to_null("home_team").alias("home_team"),
        missing_to_null("away_team").alias("away_team"),
    ).dropna()
    deduped_df = first_per_key(
        candidates, GAMES.key, ["game_date", "home_team", "away_team"]
    )
    games = filter_new_rows(deduped_df, warehouse.read(GAMES.name), GAMES.key)
    teams = warehouse.read(TEAMS.name).select("abbrev", "team_id")
    for team_col in ("home_team", "away_team"):
        games = games.join(teams.toDF(team_col, f"{team_col}_id"), team_col, "left")
    # Until its pitches are loaded, a game has no type and is not valid.
    games = games.withColumns({"game_type_id": F.lit(None), "is_valid": F.lit(False)})
    insert(warehouse, CLASSIFIED_GAMES.only(warehouse.read(GAMES.name).columns), games)


def label_dimensions_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to newly staged labels, and return all labels with an ``is_new`` flag."""
    return _run_load(Dataset(spark, data_dir), warehouse_dir, CODE_LABELS).select(
        "kind", "label", "label_id", "is_new"
    )


def team_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to newly staged teams, and return all teams with an ``is_new`` flag."""
    return _run_load(Dataset(spark, data_dir), warehouse_dir, TEAMS)


def pitcher_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the staged pitchers, and return all pitchers with an ``is_new`` flag.

    Existing names are never overwritten. ``throws`` is 0 for right-handers and 1 otherwise.
    """
    return _run_load(Dataset(spark, data_dir), warehouse_dir, PITCHERS)


def game_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert newly staged teams and then games, and return all games with an ``is_new`` flag."""
    return _run_load(Dataset(spark, data_dir), warehouse_dir, TEAMS, GAMES)


def _run_load(
    dataset: Dataset, warehouse_dir: str | None, *specs: TableSpec
) -> DataFrame:
    """Load the tables in order, publish them, and return the last one with inserted rows flagged ``is_new``."""
    loaders = {
        CODE_LABELS.name: load_labels,
        TEAMS.name: load_teams,
        PITCHERS.name: load_pitchers,
        GAMES.name: load_games,
    }
    warehouse = dataset.open_warehouse(warehouse_dir, *specs)
    target = specs[-1]
    existing_keys = warehouse.read(target.name).selectExpr(
        *target.key, "false AS is_new"
    )
    for spec in specs:
        loaders[spec.name](warehouse, dataset.raw_pitches)
    warehouse.publish()
    flagged_df = (
        warehouse.read(target.name)
        .join(existing_keys, list(target.key), "left")
        .fillna(True, "is_new")
    )
    return flagged_df.select(*target.columns, "is_new")
