"""Queries that validate unique, not-null and foreign key constraints, since Parquet enforces none of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import quote_sql_string
from pitchlake.operators.profiling import count_per_column, value_counts
from pitchlake.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a constraint and must not be published."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    non_null_rows = df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in keys))
    return (
        non_null_rows.groupBy(*keys)
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def find_orphaned_values(
    df: DataFrame, parents: Mapping[str, DataFrame], lookup_key: Column | None = None
) -> DataFrame:
    """Return non-null values with no parent key, as ``column_name``, ``column_value`` and ``row_count``.

    ``parents`` maps each column to a single-column DataFrame of allowed values. All columns are checked
    in one scan and reduced to distinct values before the join. ``lookup_key`` optionally derives the join
    key from ``column_name`` and ``column_value``.
    """
    parent_keys = reduce(
        DataFrame.union,
        (
            keys.toDF("parent_key").withColumn("parent_of", F.lit(name))
            for name, keys in parents.items()
        ),
    )
    lookup_key = F.col("column_value") if lookup_key is None else lookup_key
    has_parent = F.expr("column_name = parent_of") & (lookup_key == F.col("parent_key"))
    distinct_values = value_counts(df, list(parents)).filter("column_value IS NOT NULL")
    return distinct_values.join(parent_keys, has_parent, "left_anti")


def find_unmatched_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return keys present in exactly one of ``tables``, with that table's name as ``found_in``."""
    tagged = (
        df.select(*keys, F.lit(index).alias("side"))
        for index, df in enumerate(tables.values())
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*keys)
        .agg(F.min("side").alias("first_side"), F.max("side").alias("last_side"))
        .filter("first_side = last_side")
        .select(*keys, F.get(F.lit(list(tables)), "first_side").alias("found_in"))
    )


def count_violations(
    df: DataFrame,
    spec: TableSpec,
    *,
    stored: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count violating rows per constraint, as ``table_name``, ``rule``, ``column_name`` and ``row_count``.

    Keys must be unique within ``df`` and must not conflict with ``stored``. Violations confined to ``stored``
    are not counted. Foreign keys are checked against ``parents``, keyed by table name. A foreign key whose
    parent table is missing cannot be checked and has a null ``row_count``.
    """
    null_counts = count_per_column(
        df, spec.not_null, row_count=lambda name: f"{name} IS NULL"
    )
    violations = [
        null_counts.selectExpr("'not_null' AS rule", "column_name", "row_count")
    ]
    default_rows = []
    for keys in filter(None, (spec.key, spec.natural_key)):
        key_values = df.selectExpr(*keys)
        if stored is not None:
            key_values = key_values.union(
                stored.selectExpr(*keys).join(key_values, list(keys), "left_semi")
            )
        label_exprs = ("'unique'", quote_sql_string(", ".join(keys)))
        violations.append(
            find_duplicate_keys(key_values, keys).selectExpr(*label_exprs, "row_count")
        )
        default_rows.append((*label_exprs, "0L"))

    checkable_fks = {
        column: parent
        for column, parent in spec.foreign_keys.items()
        if parent.name in (parents or {})
    }
    if checkable_fks:
        parent_keys = {
            column: parents[parent.name].selectExpr(*parent.key)
            for column, parent in checkable_fks.items()
        }
        violations.append(
            find_orphaned_values(df, parent_keys).selectExpr(
                "'foreign_key'", "column_name", "row_count"
            )
        )
    default_rows.extend(
        (
            "'foreign_key'",
            quote_sql_string(name),
            "0L" if name in checkable_fks else "NULL",
        )
        for name in spec.foreign_keys
    )

    # Key checks that pass return no rows, so add default rows to report them with a count of zero.
    violations.append(
        df.sparkSession.sql(
            "VALUES " + ", ".join(f"({', '.join(row)})" for row in default_rows)
        )
    )
    return (
        reduce(DataFrame.union, violations)
        .groupBy(
            F.expr(f"{quote_sql_string(spec.name)} AS table_name"),
            "rule",
            "column_name",
        )
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def raise_on_violations(violation_counts: DataFrame) -> None:
    """Raise ``ConstraintError`` if :func:`count_violations` reported any violations."""
    failed_checks = violation_counts.filter("row_count > 0").collect()
    if failed_checks:
        raise ConstraintError(
            "; ".join(
                f"{table}: {count} rows break {rule} on {column}"
                for table, rule, column, count in failed_checks
            )
        )
