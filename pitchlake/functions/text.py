"""Strict parsers for string columns.

Each takes the name of a string column (or any SQL expression) and returns null for missing or malformed
input. Spark's own casts are more lenient: they accept ``1d``, ``Infinity`` or ``2020-1-1``.
The ``_sql`` variants return SQL strings, for use inside larger expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "NaN"

_INTEGER_PATTERN = r"r'^ *+[+-]?+\d++ *+\z'"
_NUMBER_PATTERN = r"r'^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z'"
_DATE_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\d\z'"
_TIMESTAMP_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z'"
_HEIGHT_PATTERN = r"""^(\d+)\\*'(\d+)"?\z"""


def is_missing_sql(text: str) -> str:
    """Return the SQL expression for :func:`is_missing`."""
    return f"({text} IS NULL OR {text} = '{MISSING_MARKER}')"


def parse_integer_sql(text: str, kind: str = "int") -> str:
    """Return the SQL expression for :func:`read_integer`."""
    return (
        f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS {kind}) END"
    )


def parse_number_sql(text: str) -> str:
    """Return the SQL expression for :func:`read_number`."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} AND abs({value}) < double('inf') THEN {value} END"


def parse_rounded_integer_sql(text: str, kind: str = "int") -> str:
    """Return SQL that parses a number such as ``12.0`` to the nearest integer, rounding half away from zero."""
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {round_to_integer_sql(text, kind)} END"


def round_to_integer_sql(number: str, kind: str) -> str:
    """Return SQL that rounds a validated numeric string to an integer, or yields null if it overflows ``kind``."""
    # Decimals preserve every digit of a 64-bit id. The magnitude checks guard the cast against extreme exponents.
    magnitude = f"abs(try_cast({number} AS double))"
    rounded = f"try_cast(try_cast({number} AS decimal(20, 0)) AS {kind})"
    return f"CASE WHEN {magnitude} < 0.25 THEN cast(0 AS {kind}) WHEN {magnitude} < 1e19 THEN {rounded} END"


def parse_code_sql(
    text: str, codes: Mapping[str, int], default: int | None = None
) -> str:
    """Return the SQL expression for :func:`read_code`."""
    cases = " ".join(
        f"WHEN {quote_sql_string(label)} THEN {code}" for label, code in codes.items()
    )
    return f"CASE {text} {cases} ELSE {'NULL' if default is None else default} END"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing(text: str) -> Column:
    """Return true for null and for the feed's missing-value marker."""
    return F.expr(is_missing_sql(text))


def missing_to_null(text: str) -> Column:
    """Replace the feed's missing-value marker with null."""
    return F.expr(f"nullif({text}, '{MISSING_MARKER}')")


def read_integer(text: str, kind: str = "int") -> Column:
    """Parse an optionally signed integer that fits ``kind``. Surrounding spaces are allowed; ``7.0`` is not."""
    return F.expr(parse_integer_sql(text, kind))


def read_number(text: str) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    return F.expr(parse_number_sql(text))


def read_code(
    text: str, codes: Mapping[str, int], default: int | None = None
) -> Column:
    """Map a category label to its code. Null and unknown labels map to ``default``."""
    return F.expr(parse_code_sql(text, codes, default))


def read_boolean(text: str) -> Column:
    """Parse a boolean, accepting only the exact strings ``true`` and ``false``."""
    return F.expr(f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END")


def read_date(text: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.expr(
        f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({text} AS date) END"
    )


def read_utc_instant(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.expr(
        f"CASE WHEN {text} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast(left({text}, 19) AS timestamp_ntz) END"
    )


def read_height(text: str) -> Column:
    """Parse a height such as ``6' 2"`` into inches. Spaces and an escaped apostrophe are allowed."""
    stripped = F.expr(f"replace({text}, ' ')")
    feet, inches = (
        F.regexp_extract(stripped, _HEIGHT_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return F.when(
        stripped.rlike(_HEIGHT_PATTERN),
        F.try_add(F.try_multiply(feet, F.lit(12)), inches),
    )


def format_row(columns: Iterable[str]) -> Column:
    """Format the columns as a human-readable, ``|``-delimited string, with nulls shown as ``<null>``."""
    values = ", ".join(f"cast(`{name}` AS string)" for name in columns)
    return F.expr(f"array_join(array({values}), '|', '<null>')")


def row_hash(columns: Iterable[str]) -> Column:
    """Hash string columns with SHA-256, so that whole rows can be compared without shuffling or storing them."""
    values = ", ".join(f"`{name}`" for name in columns)
    return F.expr(f"unhex(sha2(to_json(array({values})), 256))")
