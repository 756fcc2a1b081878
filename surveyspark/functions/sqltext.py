"""SQL text for column expressions.

Building an expression from many small Column calls costs one round trip
to the JVM per call; composing the same expression as SQL text and
parsing it once costs one.  The builders here return SQL fragments over
quoted column names; callers wrap the result in ``F.expr``.
"""

from __future__ import annotations

from collections.abc import Mapping


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A SQL literal for a string, integer, float, boolean or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST({value!r} AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def map_literal(mapping: Mapping, key_type: str) -> str:
    """``map(k1, v1, ...)`` with keys cast to ``key_type`` and string values."""
    parts = []
    for k, v in mapping.items():
        parts += [f"CAST({literal(k)} AS {key_type})", f"CAST({literal(v)} AS STRING)"]
    return f"map({', '.join(parts)})"
