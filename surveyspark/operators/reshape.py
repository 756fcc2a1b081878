"""Reshaping: horizon expansion, long-to-wide pivots, score attachment, means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.casts import cast_coerce


def horizon_column(h: str) -> str:
    """Column name for a horizon label, e.g. ``5 years`` -> ``score_5_years``."""
    return "score_" + h.replace(" ", "_")


def expand_horizons(df: DataFrame, horizons: Sequence[str], column: str = "horizon",
                    order_column: str | None = "horizon_order") -> DataFrame:
    """One row per input row and horizon.

    ``explode`` of a literal array multiplies rows inside the same stage:
    a cross join with a constant, without a shuffle.
    """
    arr = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(i).alias("o"))
                    for i, h in enumerate(horizons, start=1)])
    out = df.withColumn("__hz", F.explode(arr))
    out = out.withColumn(column, F.col("__hz.h"))
    if order_column:
        out = out.withColumn(order_column, F.col("__hz.o").cast("int"))
    return out.drop("__hz")


def pivot_first(df: DataFrame, keys: Sequence[str], column: str, levels: Sequence[str],
                value: str, order: Sequence[str], name=horizon_column,
                drop_empty: bool = True) -> DataFrame:
    """Long to wide, keeping the first non-NULL value per cell by ``order``.

    Rows with a NULL key or pivot value are dropped, and so (with
    ``drop_empty``) are wide rows whose cells are all NULL.  Each cell is a
    conditional ``min_by``, so the pivot is one partial-aggregated shuffle
    on the keys.
    """
    src = df.dropna(subset=[*keys, column])
    ordering = F.struct(*[F.col(c) for c in order])
    cells = []
    for lv in levels:
        hit = (F.col(column) == F.lit(lv)) & F.col(value).isNotNull()
        cells.append(F.min_by(F.col(value), F.when(hit, ordering)).alias(name(lv)))
    wide = src.groupBy(*keys).agg(*cells)
    if drop_empty:
        any_cell = None
        for lv in levels:
            c = F.col(name(lv)).isNotNull()
            any_cell = c if any_cell is None else any_cell | c
        wide = wide.filter(any_cell)
    return wide


def attach_scores(tasks: DataFrame, wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join of tasks to scores; unscored tasks keep NULL scores.

    Plain equality suffices because the wide table has no NULL keys.
    """
    return tasks.join(wide, list(keys), "left")


def group_means(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                coerce: bool = True) -> DataFrame:
    """Unweighted mean of each column per group; a group with no values keeps its row."""
    aggs = [F.avg(cast_coerce(F.col(c)) if coerce else F.col(c)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)
