"""Declared level order and quick previews."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def level_grid(spark: SparkSession, factors: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every combination of declared levels with 1-based ``<factor>_order`` columns.

    Its size is the product of the level counts, fixed by the declaration.
    """
    names = list(factors)
    combos = itertools.product(*[list(enumerate(factors[n], start=1)) for n in names])
    rows = [tuple(x for pos, lv in combo for x in (pos, lv)) for combo in combos]
    schema = ", ".join(f"`{n}_order` int, `{n}` string" for n in names)
    return spark.createDataFrame(rows, schema).coalesce(1)


def order_by_levels(df: DataFrame, factors: Mapping[str, Sequence[str]]) -> DataFrame:
    """Results in declared level order, with a row for every combination.

    Undeclared levels are left out before the join; a combination without
    a result row gets one with NULL measures.  For a grouped result (one
    row per combination) both join sides are then at most the grid, the
    product of the level counts, and adaptive execution broadcasts the
    result side once its real size is known.
    """
    grid = level_grid(df.sparkSession, factors)
    keys = list(factors)
    declared = df
    for k in keys:
        declared = declared.filter(F.col(k).isin(*factors[k]))
    out = grid.join(declared, keys, "left")
    return out.orderBy(*[f"{k}_order" for k in keys])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
