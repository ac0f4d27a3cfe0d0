"""Compact summaries of wide rows, used to reconcile a load with its source.

A summary passes a few columns through and reduces the rest to control values, so that a change in any
stored column can be detected without inspecting seventy or eighty columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.numbers import finite_sql
from pitchlake.functions.text import format_row
from pitchlake.schemas import PITCH_KEY, RAW_PITCHES


def fact_row_summary(pitches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key, ``extra_cols``, all integers as one string, and the count and absolute sum of the doubles."""
    integer_cols = [name for name, dtype in pitches.dtypes if dtype != "double"]
    double_cols = [name for name, dtype in pitches.dtypes if dtype == "double"]
    return pitches.select(
        *PITCH_KEY,
        *extra_cols,
        format_row(integer_cols).alias("integer_values"),
        F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in double_cols)).alias(
            "double_count"
        ),
        F.expr(
            " + ".join(f"nvl(abs({finite_sql(name)}), 0D)" for name in double_cols)
        ).alias("double_sum"),
    )


def staging_row_summary(staged: DataFrame) -> DataFrame:
    """Return each staged row's human-readable identifiers, plus all its columns serialized as ``row_text``."""
    row_text = format_row(RAW_PITCHES.columns).alias("row_text")
    return staged.select(
        "game_pk", "at_bat_number", "pitch_number", "game_date", "player_name", row_text
    )
