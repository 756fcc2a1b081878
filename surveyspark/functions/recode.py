"""Recoders from raw survey codes and answers to labelled levels.

A value recoder (a literal map lookup) and a range recoder (a short
``when`` chain) are the building blocks; the study's recoders are presets
over them.  Each references its input at most twice, so many recoders in
one projection still compile to small generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import (
    _col,
    cast_coerce,
    cast_integer_text,
    nan_to_null,
    sql_coerce,
    sql_integer_text,
    sql_nan_to_null,
    sql_strip,
    strip_text,
)
from surveyspark.functions.sqltext import ident, literal, map_literal


def _sql_values(x: str, mapping: Mapping, key_type: str, default=None, missing=None) -> str:
    """SQL text of ``recode_values`` over the SQL fragment ``x``."""
    hit = f"try_element_at({map_literal(mapping, key_type)}, CAST({x} AS {key_type}))"
    parts = [hit]
    if default is not None:
        parts.append(f"CASE WHEN {x} IS NOT NULL THEN {literal(default)} END")
    if missing is not None:
        parts.append(literal(missing))
    return f"coalesce({', '.join(parts)})" if len(parts) > 1 else hit


def _sql_ranges(x: str, ranges, default) -> str:
    branches = []
    for low, high, label in ranges:
        conds = []
        if low is not None:
            conds.append(f"{x} >= {literal(float(low))}")
        if high is not None:
            conds.append(f"{x} <= {literal(float(high))}")
        branches.append(f"WHEN {' AND '.join(conds) or 'TRUE'} THEN {literal(label)}")
    return f"CASE WHEN {x} IS NULL THEN NULL {' '.join(branches)} ELSE {literal(default)} END"


def _map(mapping: Mapping, key_type: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v).cast("string")]
    return F.create_map(*pairs)


def recode_values(c: str | Column, mapping: Mapping, default: str | None = None,
                  missing: str | None = None, key_type: str | None = None) -> Column:
    """Map exact values to labels.

    NULL input gives ``missing``; a value outside the mapping gives ``default``.
    """
    c = _col(c)
    if key_type is None:
        sample = next(iter(mapping))
        key_type = ("string" if isinstance(sample, str) else
                    "double" if isinstance(sample, float) else "long")
    hit = F.try_element_at(_map(mapping, key_type), c.cast(key_type))
    parts = [hit]
    if default is not None:
        parts.append(F.when(c.isNotNull(), F.lit(default)))
    if missing is not None:
        parts.append(F.lit(missing))
    return F.coalesce(*parts) if len(parts) > 1 else hit


def recode_ranges(c: str | Column, ranges: Sequence[tuple[float | None, float | None, str]],
                  default: str | None = None, missing: str | None = None) -> Column:
    """Map closed ranges ``(low, high, label)`` to labels, first match wins.

    A ``None`` bound is open.  Values in no range, such as those in the
    gaps, give ``default``; NULL gives ``missing``.
    """
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(missing).cast("string"))
    for low, high, label in ranges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c <= F.lit(high))
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def recode_education(c: str | Column, missing: str | None = None) -> Column:
    """Education code to four levels: up to 6, 7 to 10, 11, anything else.

    Values in the gaps (6.5, 10.5) and above 11 fall through to the top
    level.  NaN counts as missing; ``missing`` labels it (default NULL).
    """
    if isinstance(c, str):
        body = _sql_ranges(sql_nan_to_null(ident(c)), presets.EDUCATION_RANGES, presets.EDUCATION_TOP)
        return F.expr(body if missing is None else f"coalesce({body}, {literal(missing)})")
    return recode_ranges(nan_to_null(c), presets.EDUCATION_RANGES, default=presets.EDUCATION_TOP, missing=missing)


def recode_race_detailed(c: str | Column, missing: str | None = None) -> Column:
    """Race code to six groups by exact value; other codes are White."""
    if isinstance(c, str):
        return F.expr(_sql_values(sql_nan_to_null(ident(c)), presets.RACE_DETAILED, "DOUBLE",
                                  presets.RACE_DEFAULT, missing))
    return recode_values(nan_to_null(c), presets.RACE_DETAILED,
                         default=presets.RACE_DEFAULT, missing=missing, key_type="double")


def recode_race_collapsed(c: str | Column, default: str | None = presets.RACE_DEFAULT) -> Column:
    """Race code truncated toward zero to four levels; other codes are White.

    NULL and NaN stay NULL.  ``default=None`` makes unlisted codes NULL
    instead of folding them into White.
    """
    if isinstance(c, str):
        code = f"try_cast({sql_nan_to_null(ident(c))} AS BIGINT)"
        return F.expr(_sql_values(code, presets.RACE_COLLAPSED, "BIGINT", default))
    code = nan_to_null(c).try_cast("long")
    return recode_values(code, presets.RACE_COLLAPSED, default=default, key_type="long")


def recode_gender(c: str | Column) -> Column:
    """Numeric 1 and 2, or common words in any case and padding, to Male/Female.

    A decimal number other than 1 or 2 is NULL, as is any other text.  No
    word in the lookup is numeric, so the two lookups never both match.
    """
    words = {w: presets.GENDER_MALE for w in presets.GENDER_MALE_WORDS}
    words.update({w: presets.GENDER_FEMALE for w in presets.GENDER_FEMALE_WORDS})
    if isinstance(c, str):
        x = ident(c)
        number = _sql_values(sql_coerce(x), presets.GENDER_CODES, "DOUBLE")
        word = _sql_values(f"lower({sql_strip(x)})", words, "STRING")
        return F.expr(f"coalesce({number}, {word})")
    by_number = recode_values(cast_coerce(c), presets.GENDER_CODES, key_type="double")
    by_word = recode_values(F.lower(strip_text(c)), words, key_type="string")
    return F.coalesce(by_number, by_word)


def recode_immigration(c: str | Column) -> Column:
    """Integer text 1 or 2 to Non-immigrant or Immigrant; everything else NULL.

    The text ``1.0`` is not an integer and gives NULL.
    """
    if isinstance(c, str):
        return F.expr(_sql_values(sql_integer_text(ident(c)), presets.IMMIGRATION_CODES, "BIGINT"))
    return recode_values(cast_integer_text(_col(c).cast("string")), presets.IMMIGRATION_CODES,
                         key_type="long")


def recode_immigration_numeric(c: str | Column) -> Column:
    """Numeric immigration code truncated toward zero (1.9 reads as 1), then as above."""
    return recode_values(nan_to_null(c).try_cast("long"), presets.IMMIGRATION_CODES,
                         key_type="long")


def level_position(c: str | Column, levels: Iterable[str]) -> Column:
    """1-based position of a label in declared levels, NULL if undeclared."""
    return recode_values(c, {lv: i for i, lv in enumerate(levels, start=1)},
                         key_type="string").cast("int")
