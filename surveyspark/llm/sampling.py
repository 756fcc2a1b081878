"""Bounded samples that do not depend on how a table is split into tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def about(rows: DataFrame, key: Column, size: int, total: int | None = None) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, chosen by a hash of ``key``.

    Rows with equal keys stay or go together.  ``total`` is the number of keys if
    that is not the number of rows.
    """
    total = rows.count() if total is None else total
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * size / total))
