"""Resumable end-to-end load from staging into the dimension and fact tables, published atomically."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.loads.batters import add_batters, distinct_batter_ids
from pitchlake.plans.loads.dimensions import (
    load_games,
    load_labels,
    load_pitchers,
    load_teams,
)
from pitchlake.plans.loads.fact import LOADED_DELIVERIES, load_pitches
from pitchlake.plans.loads.repairs import classify_games, is_repaired, repair_fact
from pitchlake.plans.loads.screening import validate_staged_rows
from pitchlake.schemas import (
    BATTERS,
    CODE_LABELS,
    GAMES,
    LABEL_SOURCES,
    LOADED_PITCHES,
    NEXT_RAW_PITCHES,
    PITCHERS,
    PITCHES,
    RAW_PITCHES,
    TEAMS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from pitchlake.session import run_concurrently
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORTED_TABLES = {
    "team": TEAMS,
    "pitcher": PITCHERS,
    "game": GAMES,
    "pitch": PITCHES,
    "batter": BATTERS,
}


def refresh(
    dataset: Dataset,
    warehouse_dir: str,
    *,
    staging: TableSpec = RAW_PITCHES,
    from_load_run: int | None = None,
    stop_after: str | None = None,
) -> None:
    """Load the dataset's ``staging`` table into the warehouse. A new warehouse is seeded from the dataset's tables.

    The stages are ``dimensions``, ``fact`` and ``repair``. Each validates its new rows and saves a draft as a
    checkpoint, and nothing is published until all stages succeed. After a failure or a ``stop_after``, the next
    call resumes from the last draft, provided that the staging data has not changed.
    """
    staged, batch_id = dataset.read(staging), dataset.fingerprint(staging)
    if from_load_run is not None:
        runs = dataset.read(replace(LOADED_PITCHES, name=staging.name))
        staged, batch_id = (
            runs.filter(runs.load_run >= from_load_run).drop("load_run"),
            f"{batch_id}-{from_load_run}",
        )
    warehouse = dataset.open_warehouse(warehouse_dir, *WAREHOUSE_TABLES)
    stages = {
        "dimensions": lambda: _load_dimensions(warehouse, staged),
        "fact": lambda: _load_fact(warehouse, staged, batch_id),
        "repair": lambda: repair_fact(warehouse),
    }
    if stop_after not in (None, *stages):
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")

    for stage_name, run_stage in stages.items():
        draft_name = f"{stage_name}-{batch_id}"
        if warehouse.resume_draft(draft_name):
            log.info("stage %s was finished by an earlier run", stage_name)
        else:
            run_stage()
            warehouse.save_draft(draft_name)
        if stage_name == stop_after:
            return
    warehouse.publish()


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    from_load_run: int | None = None,
) -> DataFrame:
    """Run all load stages and return each table's before, added and after row counts.

    ``from_load_run`` limits the input to rows that the folder loader staged in that run or later, so that
    a nightly load does not reprocess the full history.

    The load deliberately stops after the dimensions and resumes from their saved draft. This exercises the
    recovery path on every run instead of only after a failure.
    """
    dataset = Dataset(spark, data_dir)
    before = dataset.open_warehouse(warehouse_dir, *WAREHOUSE_TABLES)
    refresh(dataset, before.root, from_load_run=from_load_run, stop_after="dimensions")
    refresh(dataset, before.root, from_load_run=from_load_run)
    return row_count_report(before, before.reopened())


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the next batch into the repaired warehouse, and return a per-game change report.

    The batch is read from ``raw_pitches_next``. The previous batch is loaded first if it has not been loaded yet.
    Existing ids, pitches and game types never change, but late-arriving pitches can change a game's validity.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, PITCHES)
    has_first_batch = dataset.fingerprint(RAW_PITCHES) in warehouse.notes.get(
        LOADED_DELIVERIES, ()
    )
    if not (has_first_batch and is_repaired(warehouse.read(PITCHES.name))):
        refresh(dataset, warehouse.root)
    before = warehouse.reopened()
    refresh(dataset, warehouse.root, staging=NEXT_RAW_PITCHES)
    return game_report(before, warehouse.reopened())


def game_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each game with its previous validity and pitch control totals after a load into a repaired warehouse."""
    existing_folders = before.folders(PITCHES.name)
    new_folders = (
        folder
        for folder in after.folders(PITCHES.name)
        if folder not in existing_folders
    )
    new_pitches = after.spark.read.schema(after.schema(PITCHES.name)).parquet(
        *new_folders
    )
    agg_exprs = {
        "pitch_count": "count(*)",
        "pitches_added": "count(is_added)",
        "label_id_sum": "sum(nvl(pitch_type_id, 0) + nvl(play_event_id, 0) + nvl(play_description_id, 0))",
    }
    game_totals = (
        before.read(PITCHES.name)
        .unionByName(
            new_pitches.withColumn("is_added", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("game_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return (
        after.read(GAMES.name)
        .join(
            before.read(GAMES.name).selectExpr("game_id", "is_valid AS was_valid"),
            "game_id",
            "left",
        )
        .join(game_totals, "game_id", "left")
        .select(*GAMES.columns, "game_type_id", "was_valid", "is_valid", *agg_exprs)
        .fillna(0, list(agg_exprs))
    )


def row_count_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare row counts between two warehouse versions, reporting each label kind as a separate table."""
    all_table_names = F.explode(F.lit([*LABEL_SOURCES, *_REPORTED_TABLES]))
    count_dfs = [
        after.spark.range(1, numPartitions=1).select(
            all_table_names, F.lit(0), F.lit(0)
        ),
        _report_table_names(before).selectExpr("*", "1", "0"),
        _report_table_names(after).selectExpr("*", "0", "1"),
    ]
    return (
        reduce(DataFrame.union, count_dfs)
        .toDF("table_name", "before", "after")
        .groupBy("table_name")
        .agg(
            F.expr("sum(before) AS rows_before"),
            F.expr("sum(after) - sum(before) AS rows_added"),
            F.expr("sum(after) AS rows_after"),
        )
    )


def _load_dimensions(warehouse: Warehouse, staged: DataFrame) -> None:
    loaders = (load_labels, _load_teams_then_games, load_pitchers, _initialize_batters)
    run_concurrently(
        warehouse.spark, *(partial(loader, warehouse, staged) for loader in loaders)
    )


def _load_teams_then_games(warehouse: Warehouse, staged: DataFrame) -> None:
    load_teams(warehouse, staged)
    load_games(warehouse, staged)


def _initialize_batters(warehouse: Warehouse, _: DataFrame) -> None:
    """Seed a new warehouse's batter dimension from its existing pitches. The fact load adds subsequent batters."""
    if BATTERS.name not in warehouse:
        add_batters(warehouse.start_empty(BATTERS), warehouse.read(PITCHES.name))


def _load_fact(warehouse: Warehouse, staged: DataFrame, batch_id: str) -> None:
    """Append the pitches, then run a one-time backfill of the game type and validity columns if they are missing."""
    new_pitches = load_pitches(
        warehouse, validate_staged_rows(staged, warehouse.read(PITCHES.name)), batch_id
    )
    game_cols = warehouse.read(GAMES.name).columns
    fact = warehouse.read(PITCHES.name)
    game_type_source = new_pitches if is_repaired(fact) else fact
    classify_games(
        warehouse,
        types_from=None if "game_type_id" in game_cols else game_type_source,
        validity_from=None if "is_valid" in game_cols else fact,
    )


def _report_table_names(warehouse: Warehouse) -> DataFrame:
    """Map each stored row to the table name it is counted under in the report."""
    tables = {
        name: warehouse.read(spec.name)
        for name, spec in _REPORTED_TABLES.items()
        if spec.name in warehouse
    }
    tables.setdefault("batter", distinct_batter_ids(tables["pitch"]))
    table_name_dfs = (df.select(F.lit(name)) for name, df in tables.items())
    label_kinds = (
        warehouse.read(CODE_LABELS.name)
        .select("kind")
        .filter(F.col("kind").isin(*LABEL_SOURCES))
    )
    return reduce(DataFrame.union, table_name_dfs, label_kinds)
