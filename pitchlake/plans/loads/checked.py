"""Warehouse writes that enforce table constraints.

Rows are written to an unpublished directory and validated there (write-audit-publish). They are computed
only once, and validation runs on exactly the data that readers will see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pitchlake.operators.constraints import raise_on_violations, count_violations
from pitchlake.schemas import TableSpec
from pitchlake.sources.warehouse import Warehouse


def insert(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, *, near: Column | None = None
) -> DataFrame:
    """Atomically append the rows and return them, or raise ``ConstraintError`` and append nothing.

    ``near`` is a key predicate that all new rows must satisfy. Only matching existing rows are checked for conflicts.
    """
    existing_df = (
        warehouse.read(spec.name)
        if near is None
        else warehouse.read(spec.name).filter(near)
    )
    return warehouse.append(
        spec.name,
        spec.conform(df),
        check=lambda new_df: _enforce_constraints(warehouse, spec, new_df, existing_df),
    )


def overwrite(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite the table and return the new rows, or raise ``ConstraintError`` and leave it unchanged."""
    return warehouse.replace(
        spec.name,
        spec.conform(df),
        check=lambda new_df: _enforce_constraints(warehouse, spec, new_df),
    )


def _enforce_constraints(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    existing_df: DataFrame | None = None,
) -> None:
    parent_names = {
        parent.name for parent in spec.foreign_keys.values() if parent.name in warehouse
    }
    raise_on_violations(
        count_violations(
            df,
            spec,
            stored=existing_df,
            parents={name: warehouse.read(name) for name in parent_names},
        )
    )
