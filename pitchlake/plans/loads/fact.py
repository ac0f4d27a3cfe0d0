"""Load the pitch fact table from staging: valid rows are cast and appended, and rejected rows are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import row_hash
from pitchlake.plans.loads.batters import add_batters
from pitchlake.plans.loads.checked import insert
from pitchlake.plans.loads.dimensions import load_labels
from pitchlake.plans.loads.receipts import fact_row_summary
from pitchlake.plans.loads.repairs import (
    check_game_types,
    classify_games,
    is_repaired,
    repaired,
)
from pitchlake.plans.loads.screening import ValidationResult, validate_staged_rows
from pitchlake.plans.loads.staged import as_fact_rows
from pitchlake.schemas import (
    BATTERS,
    CODE_LABELS,
    GAMES,
    LABEL_SOURCES,
    PITCHES,
    RAW_PITCHES,
    REPAIRED_PITCHES,
)
from pitchlake.session import run_concurrently
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse

QUARANTINE = "rejected_pitches"
# Key of the warehouse note that lists the batches already loaded into the fact table.
LOADED_DELIVERIES = "loaded_deliveries"

_MAX_BROADCAST_LABEL_BYTES = 8 << 20


def load_pitches(
    warehouse: Warehouse, validation: ValidationResult, batch_id: str
) -> DataFrame:
    """Append accepted rows to the fact table and quarantine rejected rows. Labels must be loaded first.

    Also updates the data derived from the fact table: batters, game types and game validity.
    ``batch_id`` identifies the staged batch, so that reloading it does not quarantine its rows as already stored.
    Returns the new rows with all 70 columns, even if the fact table stores them with the repaired schema.
    """
    new_pitches, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_accepted(warehouse, validation),
        lambda: quarantine_rows(warehouse, validation.rejected, batch_id),
    )
    warehouse.notes[LOADED_DELIVERIES] = sorted(
        {*warehouse.notes.get(LOADED_DELIVERIES, ()), batch_id}
    )
    return new_pitches


def _append_accepted(warehouse: Warehouse, validation: ValidationResult) -> DataFrame:
    new_pitches = as_fact_rows(
        validation.accepted, labels_for_lookup(warehouse.read(CODE_LABELS.name))
    )
    if BATTERS.name in warehouse:
        add_batters(warehouse, new_pitches)
    if is_repaired(warehouse.read(PITCHES.name)):
        insert(
            warehouse,
            REPAIRED_PITCHES,
            repaired(new_pitches),
            near=validation.touched_games,
        )
        check_game_types(warehouse, new_pitches)
    else:
        new_pitches = insert(
            warehouse, PITCHES, new_pitches, near=validation.touched_games
        )

    game_cols = warehouse.read(GAMES.name).columns if GAMES.name in warehouse else ()
    classify_games(
        warehouse,
        types_from=new_pitches if "game_type_id" in game_cols else None,
        validity_from=(
            warehouse.read(PITCHES.name).filter(validation.touched_games)
            if "is_valid" in game_cols
            else None
        ),
    )
    return new_pitches


def labels_for_lookup(code_labels: DataFrame) -> DataFrame:
    """Add a broadcast hint if the label table is small, to avoid shuffling the wide rows in each of four joins."""
    estimated_bytes = code_labels.agg(
        F.expr("nvl(sum(octet_length(label) + 64), 0)")
    ).first()[0]
    return (
        F.broadcast(code_labels)
        if estimated_bytes <= _MAX_BROADCAST_LABEL_BYTES
        else code_labels
    )


def quarantine_rows(
    warehouse: Warehouse, rejected_df: DataFrame, batch_id: str
) -> None:
    """Append rejected rows to the quarantine table, skipping those already there with the same reason."""
    if batch_id in warehouse.notes.get(LOADED_DELIVERIES, ()):
        return
    if QUARANTINE in warehouse:
        digest = row_hash([*RAW_PITCHES.columns, "reason"]).alias("digest")
        existing_digests = warehouse.read(QUARANTINE).select(digest)
        rejected_df = (
            rejected_df.select("*", digest)
            .join(existing_digests, "digest", "left_anti")
            .drop("digest")
        )
    warehouse.append(QUARANTINE, rejected_df)


def pitch_fact_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically append staged pitches to the fact table, and return a reconciliation summary of each new row.

    New labels, fact rows and quarantined rows are published together. The load is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, CODE_LABELS, PITCHES)
    staged = dataset.raw_pitches
    fact = warehouse.read(PITCHES.name)
    _, validation = run_concurrently(
        spark,
        lambda: load_labels(warehouse, staged),
        lambda: validate_staged_rows(staged, fact),
    )
    new_pitches = load_pitches(warehouse, validation, dataset.fingerprint(RAW_PITCHES))
    warehouse.publish()
    label_cols = (f"{kind}_id" for kind in LABEL_SOURCES)
    return fact_row_summary(
        new_pitches,
        "pitcher",
        "batter",
        *label_cols,
        "release_speed",
        "plate_x",
        "release_spin_rate",
    )


def pitch_load_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the full staged rows that fail validation, and return their keys and rejection reasons.

    The fact table is not modified, so this also serves as a dry run. Previously rejected rows stay in quarantine.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, PITCHES)
    rejected_df = validate_staged_rows(
        dataset.raw_pitches, warehouse.read(PITCHES.name)
    ).rejected
    quarantine_rows(warehouse, rejected_df, dataset.fingerprint(RAW_PITCHES))
    warehouse.publish()
    return rejected_df.select(
        "game_pk", "at_bat_number", "pitch_number", "reason", "copies"
    )
