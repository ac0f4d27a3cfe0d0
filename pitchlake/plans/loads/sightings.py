"""Shared helpers for game document loads: quarantine invalid documents and insert new dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.keyed import filter_new_rows
from pitchlake.plans.loads.checked import insert
from pitchlake.schemas import GAMES, TableSpec
from pitchlake.sources.scratch import materialize
from pitchlake.sources.warehouse import Warehouse

INVALID_DOCUMENTS = "invalid_documents"


def unprocessed_documents(
    warehouse: Warehouse, docs: DataFrame, log_table: str
) -> DataFrame:
    """Return the documents that :func:`validate_documents` has not yet recorded in ``log_table``."""
    return (
        filter_new_rows(docs, warehouse.read(log_table), GAMES.key)
        if log_table in warehouse
        else docs
    )


def validate_documents(
    warehouse: Warehouse, parsed: DataFrame, log_table: str | None = None
) -> DataFrame:
    """Return ``game_id`` and the parsed sections of each stored game. Quarantine invalid documents in full.

    The ids of valid documents are appended to ``log_table``, if given, so later loads can skip parsing them.
    """
    projected = parsed.selectExpr(
        "game_id", "game_data", "is_json", "if(is_json, NULL, body) AS body"
    )
    matched_docs = materialize(
        projected.join(warehouse.read(GAMES.name).select("game_id"), "game_id")
    )
    warehouse.replace(
        INVALID_DOCUMENTS, matched_docs.filter("NOT is_json").select("game_id", "body")
    )
    if log_table:
        warehouse.append(log_table, matched_docs.filter("is_json").select("game_id"))
    return matched_docs.select("game_id", "game_data.*")


def insert_new_dimension_rows(
    warehouse: Warehouse, spec: TableSpec, incoming: DataFrame
) -> DataFrame:
    """Insert rows with new keys, publish the warehouse, and return the table.

    Each row comes from a single document. Later documents neither fill its nulls nor update it.
    """
    existing = warehouse.start_empty(spec).read(spec.name)
    insert(warehouse, spec, filter_new_rows(incoming, existing, spec.key))
    warehouse.publish()
    return warehouse.read(spec.name)
