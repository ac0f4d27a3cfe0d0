"""Inserts, updates and upserts on keyed tables, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.numbering import number_rows


def nulls_last(*cols: str) -> list[Column]:
    """Build a sort order for :func:`first_per_key` that puts nulls last."""
    return [expr for name in cols for expr in (F.isnull(name), F.col(name))]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order.

    Uses an aggregation, so each task emits one row per key regardless of skew. It also works on
    streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``, i.e. those that ``ON CONFLICT DO NOTHING`` would insert."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def assign_surrogate_keys(
    incoming: DataFrame, existing: DataFrame, natural_key: Sequence[str], id_col: str
) -> DataFrame:
    """Return the new rows with consecutive ids starting after the maximum existing id.

    ``incoming`` must be unique on the natural key. Ids are assigned in natural key order, so they are
    independent of input partitioning and stable across task retries.
    """
    numbered = number_rows(
        filter_new_rows(incoming, existing, natural_key), natural_key, id_col
    )
    max_id = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return numbered.withColumn(id_col, F.col(id_col) + max_id)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching ``target`` rows with the values from ``source``, including nulls.

    ``source`` must be unique on ``keys``. Unmatched rows keep their values and get null in any new columns.
    """
    update_cols = [name for name in source.columns if name not in keys]
    changes = source.select(*keys, F.struct(*update_cols).alias("_change"))

    def resolve_value(name: str) -> Column:
        new_value = F.col(f"_change.{name}")
        return (
            F.when(F.isnull("_change"), F.col(name)).otherwise(new_value)
            if name in target.columns
            else new_value
        )

    output_cols = [
        *target.columns,
        *(name for name in update_cols if name not in target.columns),
    ]
    joined = target.join(changes, list(keys), "left")
    return joined.withColumns(
        {name: resolve_value(name) for name in update_cols}
    ).select(*output_cols)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert incoming rows with new keys, and update only ``update_cols`` for existing keys.

    Both DataFrames must have the same columns and be unique on ``keys``.
    """
    value_cols = [name for name in existing.columns if name not in keys]
    old = existing.select(*keys, F.struct(*value_cols).alias("_old"))
    new = incoming.select(*keys, F.struct(*value_cols).alias("_new"))
    prefer_new = F.coalesce("_new", "_old")
    prefer_old = F.coalesce("_old", "_new")
    merged_cols = (
        (prefer_new if name in update_cols else prefer_old)[name].alias(name)
        for name in value_cols
    )
    return old.join(new, list(keys), "full").select(*keys, *merged_cols)
