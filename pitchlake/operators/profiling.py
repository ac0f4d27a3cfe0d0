"""Column profiling operators that cover multiple columns in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import quote_sql_string


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``column_value`` rows. The columns must share a type."""
    return df.unpivot([], list(columns), "column_name", "column_value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and distinct ``column_value``, including null."""
    return (
        cells(df, columns)
        .groupBy("column_name", "column_value")
        .agg(F.expr("count(*) AS row_count"))
    )


def count_per_column(
    df: DataFrame, columns: Sequence[str], **predicates: Callable[[str], str]
) -> DataFrame:
    """Count the rows matching each named predicate, per column.

    Each predicate maps a column name to a SQL condition. The result has one row per ``column_name``, even
    for an empty table, and includes the total row count as ``table_rows``.
    """

    def build_struct_expr(column: str) -> str:
        counts = ", ".join(
            f"count(if({pred(f'`{column}`')}, 1, NULL)) AS {name}"
            for name, pred in predicates.items()
        )
        return f"struct({quote_sql_string(column)} AS column_name, {counts}, count(*) AS table_rows)"

    return df.selectExpr(
        f"array({', '.join(map(build_struct_expr, columns))}) AS records"
    ).selectExpr("inline(records)")
