"""Numeric casts of raw survey text.

All of them are built-in column expressions, so they stay inside
whole-stage code generation.  Each reads its input once (one regular
expression, then a cast), which keeps generated code small when many
recoders are combined in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.functions.sqltext import ident, literal

# An ASCII decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.
DECIMAL_BODY = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL_BODY}$"

# An optional sign followed by ASCII digits.
INTEGER_BODY = r"[+-]?[0-9]+"
INTEGER_PATTERN = rf"^{INTEGER_BODY}$"

# The body with any Unicode white space around it, captured in group 1.
_PADDED_DECIMAL = rf"(?U)^\s*({DECIMAL_BODY})\s*$"
_PADDED_INTEGER = rf"(?U)^\s*({INTEGER_BODY})\s*$"

# Text that the CSV reader and the quarantine treat as "no value".
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL text of the expressions, over a SQL fragment ``x``.
def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, {literal(_STRIP)}, '')"


def sql_nan_to_null(x: str) -> str:
    return f"nanvl({x}, CAST(NULL AS DOUBLE))"


def sql_decimal_text(x: str) -> str:
    return f"regexp_extract({x}, {literal(_PADDED_DECIMAL)}, 1)"


def sql_coerce(x: str) -> str:
    return f"try_cast({sql_decimal_text(x)} AS DOUBLE)"


def sql_integer_text(x: str) -> str:
    return f"try_cast(regexp_extract(CAST({x} AS STRING), {literal(_PADDED_INTEGER)}, 1) AS BIGINT)"


_STRIP = r"(?U)^\s+|\s+$"


def strip_text(c: str | Column) -> Column:
    """Remove Unicode white space, newlines and tabs included, at both ends."""
    if isinstance(c, str):
        return F.expr(sql_strip(ident(c)))
    return F.regexp_replace(c, _STRIP, "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other double is unchanged."""
    if isinstance(c, str):
        return F.expr(sql_nan_to_null(ident(c)))
    return F.nanvl(c, F.lit(None).cast("double"))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, white space stripped, is an ASCII decimal number."""
    return _col(c).rlike(_PADDED_DECIMAL)


def decimal_text(c: str | Column) -> Column:
    """The stripped ASCII decimal number in the text, or an empty string."""
    return F.regexp_extract(_col(c), _PADDED_DECIMAL, 1)


def cast_coerce(c: str | Column) -> Column:
    """Text to double; anything that is not an ASCII decimal number is NULL.

    ``try_cast`` alone would accept ``5d``, ``NaN`` or ``Infinity``; the
    pattern rejects them, as well as non-ASCII digits.  No match extracts
    an empty string, which ``try_cast`` turns into NULL.
    """
    if isinstance(c, str):
        return F.expr(sql_coerce(ident(c)))
    return decimal_text(c).try_cast("double")


def cast_integer_text(c: str | Column) -> Column:
    """Text that is an optional sign and ASCII digits to a long; else NULL."""
    if isinstance(c, str):
        return F.expr(sql_integer_text(ident(c)))
    return F.regexp_extract(c, _PADDED_INTEGER, 1).try_cast("long")


def cast_strict(c: str | Column) -> Column:
    """Text to double where malformed text is an error instead of a NULL.

    A value that is neither NULL nor a decimal number raises when the job runs.
    """
    c = _col(c)
    return F.when(c.isNull() | is_decimal_text(c), cast_coerce(c)).otherwise(
        F.raise_error(F.concat(F.lit("malformed number: "), c)))


def cast_strict_typed(c: str | Column, is_text: bool) -> Column:
    """``cast_strict`` for text columns, ``nan_to_null`` for numeric ones."""
    return cast_strict(c) if is_text else nan_to_null(c)


def null_sentinel(c: str | Column, value: float = 0.0, enabled: bool = True) -> Column:
    """Treat a sentinel value (age 0) as missing; a switch keeps it."""
    c = _col(c)
    return F.nullif(c, F.lit(value)) if enabled else c


def is_missing_token(c: str | Column) -> Column:
    """True for NULL, blank text and NA, N/A, NaN, null in any case."""
    tokens = F.array(*[F.lit(t.lower()) for t in MISSING_TOKENS])
    return F.coalesce(F.array_contains(tokens, F.lower(strip_text(c))), F.lit(True))
