"""Helpers for double columns in which missing values may appear as NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_sql(column: str) -> str:
    """Return the SQL expression for :func:`finite`."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"CASE WHEN abs(double({column})) < double('inf') THEN {column} END"


def clamp_sql(value: str, lower: float, upper: float) -> str:
    """Return SQL that clamps a value to a range, so that one outlier cannot distort a model fit. Preserves nulls."""
    return f"nvl2({value}, least(greatest({value}, {lower}), {upper}), NULL)"


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null, so that aggregates skip them."""
    return F.expr(finite_sql(column))


def all_finite(*columns: str) -> Column:
    """Return a predicate matching rows in which none of the columns is null, NaN or infinite."""
    return F.expr(
        " AND ".join(f"abs(double({column})) < double('inf')" for column in columns)
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.expr(f"nanvl({column}, NULL)")
