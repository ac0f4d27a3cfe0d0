"""Migrations and backfills for existing tables. Each publishes a new version and is idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.numbers import nan_to_null
from pitchlake.operators.constraints import (
    ConstraintError,
    raise_on_violations,
    count_violations,
)
from pitchlake.operators.keyed import filter_new_rows, update_from
from pitchlake.plans.baseball import game_types, game_validity, with_labels
from pitchlake.plans.loads.receipts import fact_row_summary
from pitchlake.schemas import (
    CLASSIFIED_GAMES,
    CODE_LABELS,
    DROPPED_BY_REPAIR,
    GAMES,
    PITCH_KEY,
    PITCHES,
    RENAMED_BY_REPAIR,
    REPAIRED_PITCHES,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Early loads stored the feed's missing-value marker as NaN in these columns.
_NAN_COLUMNS = ("release_spin_rate", "release_extension", "spin_axis")


def is_repaired(pitches: DataFrame) -> bool:
    """Return whether the fact table has the 68-column repaired schema."""
    return pitches.columns == list(REPAIRED_PITCHES.columns)


def repaired(pitches: DataFrame) -> DataFrame:
    """Convert pitches to the repaired schema, replacing NaN with null where it represents a missing value."""
    cleaned_df = pitches.withColumns({name: nan_to_null(name) for name in _NAN_COLUMNS})
    return cleaned_df.drop(*DROPPED_BY_REPAIR).withColumnsRenamed(RENAMED_BY_REPAIR)


def repair_fact(warehouse: Warehouse) -> None:
    """Migrate the fact table to the repaired schema if needed. Output files are range-partitioned by pitch key."""
    fact = warehouse.read(PITCHES.name)

    def check_row_count(written_df: DataFrame) -> None:
        expected_count = fact.count()
        actual_count = written_df.count()
        if expected_count != actual_count:
            raise ConstraintError(
                f"the repair turned {expected_count} pitches into {actual_count}"
            )

    if not is_repaired(fact):
        warehouse.rewrite(
            PITCHES.name, repaired(fact).orderBy(*PITCH_KEY), check=check_row_count
        )


def with_validity(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Set ``is_valid`` from ``pitches``, which must hold complete games. Other games keep it or default to false."""
    return update_from(games, game_validity(pitches), GAMES.key).fillna(
        False, "is_valid"
    )


def with_game_types(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Fill in missing ``game_type_id`` values from each game's pitches."""
    updates = game_types(pitches)
    if "game_type_id" in games.columns:
        updates = filter_new_rows(
            updates, games.filter("game_type_id IS NOT NULL"), GAMES.key
        )
    return update_from(games, updates, GAMES.key)


def classify_games(
    warehouse: Warehouse,
    *,
    types_from: DataFrame | None = None,
    validity_from: DataFrame | None = None,
) -> None:
    """Apply :func:`with_game_types` and :func:`with_validity` to the game table, each only if its input is given."""
    if types_from is None and validity_from is None:
        return
    games = warehouse.read(GAMES.name)
    if types_from is not None:
        games = with_game_types(games, types_from)
    if validity_from is not None:
        games = with_validity(games, validity_from)
    warehouse.replace(GAMES.name, games)


def check_game_types(warehouse: Warehouse, pitches: DataFrame) -> None:
    """Raise if any game type derived from ``pitches`` is missing from the label table."""
    spec = CLASSIFIED_GAMES.only(["game_id", "game_type_id"])
    labels = warehouse.read(CODE_LABELS.name)
    raise_on_violations(
        count_violations(game_types(pitches), spec, parents={CODE_LABELS.name: labels})
    )


def pitch_fact_repair(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace NaN measures with null, drop two columns and rename the player columns. Return a summary of each row.

    The game type is one of the dropped columns, so backfill it to the game table first if it is needed.
    """
    warehouse = Dataset(spark, data_dir).open_warehouse(warehouse_dir, PITCHES)
    repair_fact(warehouse)
    warehouse.publish()
    return fact_row_summary(
        warehouse.read(PITCHES.name), *RENAMED_BY_REPAIR.values(), *_NAN_COLUMNS
    )


def flag_valid_games(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag a game as valid if it has pitches and all have a pitch type, so that models can exclude invalid games."""
    warehouse = Dataset(spark, data_dir).open_warehouse(warehouse_dir, GAMES, PITCHES)
    classify_games(warehouse, validity_from=warehouse.read(PITCHES.name))
    warehouse.publish()
    return warehouse.read(GAMES.name).select(*GAMES.columns, "is_valid")


def game_type_backfill(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill ``game_type_id`` on the game table, and return the games with their type labels.

    Type ids without a label trigger a warning but are kept, since they already exist in the fact table.
    """
    warehouse = Dataset(spark, data_dir).open_warehouse(
        warehouse_dir, GAMES, PITCHES, CODE_LABELS
    )
    fact = warehouse.read(PITCHES.name)
    if (
        not is_repaired(fact)
        or "game_type_id" not in warehouse.read(GAMES.name).columns
    ):
        classify_games(warehouse, types_from=fact)

    labelled_df = with_labels(
        warehouse.read(GAMES.name),
        warehouse.read(CODE_LABELS.name),
        game_type="game_type_id",
    )
    if unlabelled_count := labelled_df.filter(
        "game_type_id IS NOT NULL AND game_type IS NULL"
    ).count():
        log.warning("%d games have a game type without a label", unlabelled_count)
    warehouse.publish()
    return labelled_df.select(*GAMES.columns, "game_type_id", "game_type")
