"""Validate staged string rows and convert them to pitch fact rows.

The more expensive parsing expressions are applied to arrays of columns. Repeated per column, they would
compile into one method too large for the JVM to optimize, which makes the load several times slower.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import (
    MISSING_MARKER,
    parse_code_sql,
    parse_integer_sql,
    is_missing,
    is_missing_sql,
    round_to_integer_sql,
    parse_number_sql,
    read_date,
    parse_rounded_integer_sql,
)
from pitchlake.schemas import (
    CATEGORY_CODES,
    LABEL_SOURCES,
    PITCH_KEY,
    PITCHES,
    STAGING_COLUMN_NAMES,
)

_LABEL_IDS = {f"{kind}_id": kind for kind in LABEL_SOURCES}
_NUMERIC_COLUMNS = [
    name
    for name in PITCHES.columns
    if name not in _LABEL_IDS and name not in CATEGORY_CODES
]
_DOUBLE_COLUMNS = [
    name for name in _NUMERIC_COLUMNS if PITCHES.columns[name] == "double"
]
# The feed always populates these as plain integers. Its other whole numbers may be formatted like 12.0.
_INTEGER_COLUMNS = [
    name for name in _NUMERIC_COLUMNS if name in (*PITCHES.not_null, "post_away_score")
]
_WHOLE_NUMBER_COLUMNS = [
    name for name in _NUMERIC_COLUMNS if name not in _DOUBLE_COLUMNS + _INTEGER_COLUMNS
]
_INTEGER_TYPES = ("int", "bigint")


def with_pitch_key(staged: DataFrame) -> DataFrame:
    """Add ``pitch_key``, a struct of the fact table's key columns.

    Unparseable fields are null. Struct equality is null-safe for fields, so such keys still match in joins.
    """
    key_fields = ", ".join(
        f"{parse_integer_sql(STAGING_COLUMN_NAMES[name], PITCHES.columns[name])} AS {name}"
        for name in PITCH_KEY
    )
    return staged.selectExpr("*", f"struct({key_fields}) AS pitch_key")


def row_validation_error() -> Column:
    """Return the reason a staged row fails row-level validation, or null if it passes."""
    missing_required_sql = " OR ".join(
        (
            f"{_category_code_sql(name)} IS NULL"
            if name in CATEGORY_CODES
            else is_missing_sql(STAGING_COLUMN_NAMES[name])
        )
        for name in PITCHES.not_null
    )
    is_invalid_game = (
        read_date("game_date").isNull()
        | is_missing("home_team")
        | is_missing("away_team")
    )
    return (
        F.when(
            F.expr(f"if({_all_plain_numbers_sql()}, false, {_any_unparseable_sql()})"),
            "unreadable",
        )
        .when(F.expr(missing_required_sql), "required")
        .when(is_invalid_game, "game")
    )


def cast_staged_columns(staged: DataFrame, *passthrough: str) -> DataFrame:
    """Cast staged columns to the fact table's types, keeping string labels and the ``passthrough`` expressions.

    Missing values and unknown categories become null. Values are undefined for rows that fail validation.
    """
    column_exprs = {name: _category_code_sql(name) for name in CATEGORY_CODES}
    for name in _DOUBLE_COLUMNS + _INTEGER_COLUMNS:
        column_exprs[name] = _null_if_missing_sql(
            STAGING_COLUMN_NAMES[name],
            f"try_cast({STAGING_COLUMN_NAMES[name]} AS {PITCHES.columns[name]})",
        )
    unpack_exprs = []
    for sql_type in _INTEGER_TYPES:
        names = _columns_of_type(_WHOLE_NUMBER_COLUMNS, sql_type)
        column_exprs[f"_{sql_type}s"] = (
            f"transform({_staged_array_sql(names)}, x -> {_null_if_missing_sql('x', round_to_integer_sql('x', sql_type))})"
        )
        unpack_exprs.extend(
            f"_{sql_type}s[{index}] AS {name}" for index, name in enumerate(names)
        )

    typed = staged.selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
        *LABEL_SOURCES.values(),
        *passthrough,
    )
    return typed.selectExpr("* EXCEPT (_ints, _bigints)", *unpack_exprs)


def as_fact_rows(typed: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Join label ids to the output of :func:`cast_staged_columns` and select the fact table's 70 columns."""
    df = typed
    for name, kind in _LABEL_IDS.items():
        labels = code_labels.filter(f"kind = '{kind}' AND label != '{MISSING_MARKER}'")
        label_ids = labels.selectExpr(
            f"label AS {STAGING_COLUMN_NAMES[name]}", f"label_id AS {name}"
        )
        df = df.join(label_ids, STAGING_COLUMN_NAMES[name], "left")
    return df.selectExpr(*PITCHES.columns)


def _any_unparseable_sql() -> str:
    parse_rules = [(_DOUBLE_COLUMNS, parse_number_sql("x"))]
    for sql_type in _INTEGER_TYPES:
        parse_rules.append(
            (
                _columns_of_type(_INTEGER_COLUMNS, sql_type),
                parse_integer_sql("x", sql_type),
            )
        )
        parse_rules.append(
            (
                _columns_of_type(_WHOLE_NUMBER_COLUMNS, sql_type),
                parse_rounded_integer_sql("x", sql_type),
            )
        )
    return " OR ".join(
        f"exists({_staged_array_sql(names)}, x -> NOT {is_missing_sql('x')} AND {value_sql} IS NULL)"
        for names, value_sql in parse_rules
    )


def _all_plain_numbers_sql() -> str:
    """Build a fast-path check that all of a row's numbers are short and plain. Most rows pass and skip a second parse."""

    def all_match_sql(names: Sequence[str], pattern: str) -> str:
        joined_sql = f"concat(array_join({_staged_array_sql(names)}, ',', '{MISSING_MARKER}'), ',')"
        return rf"{joined_sql} RLIKE r'^(?:(?:{pattern}|{MISSING_MARKER}),){{{len(names)}}}+\z'"

    integer_pattern = r"-?+\d{1,9}+"
    decimal_pattern = rf"{integer_pattern}(?:\.\d++)?+"
    return f"{all_match_sql(_INTEGER_COLUMNS, integer_pattern)} AND {all_match_sql(_DOUBLE_COLUMNS + _WHOLE_NUMBER_COLUMNS, decimal_pattern)}"


def _columns_of_type(names: Sequence[str], sql_type: str) -> list[str]:
    return [name for name in names if PITCHES.columns[name] == sql_type]


def _staged_array_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(STAGING_COLUMN_NAMES[name] for name in names)})"


def _category_code_sql(name: str) -> str:
    return parse_code_sql(STAGING_COLUMN_NAMES[name], CATEGORY_CODES[name])


def _null_if_missing_sql(raw_sql: str, value_sql: str) -> str:
    return f"if({raw_sql} != '{MISSING_MARKER}', {value_sql}, NULL)"
