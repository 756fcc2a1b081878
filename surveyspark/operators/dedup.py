"""Keep one row per key by an ordering, as one partial-aggregated shuffle.

The greatest (or smallest) struct of the ordering columns followed by the
rest of the row is kept per key.  Each partition keeps a single candidate
per key before the shuffle, so a repeated key never gathers its rows in
one task and no window sort is needed.  Rows that tie on the ordering are
decided by their other values, so the pick is the same on every run,
including when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    fields.append((F.struct(*[F.col(c) for c in rest]) if rest else F.lit(None)).alias("__row"))
    best = (F.max if latest else F.min)(F.struct(*fields))
    out = df.groupBy(*keys).agg(best.alias("__best"))
    return out.select(*keys, *[F.col("__best.__row")[c].alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key; ties go to the greatest row."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key; ties go to the smallest row."""
    return _pick(df, keys, order, latest=False)
