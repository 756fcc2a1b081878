"""Post-stratification weights and their audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize


class WeightingError(ValueError):
    """Weights cannot be formed or fail their audit."""


def target_shares(targets: DataFrame, factor: str, factor_col: str = "factor",
                  level_col: str = "level_label", share_col: str = "share") -> DataFrame:
    """One factor's population shares as ``(level, share)``, from a long targets table.

    Repeated rows are copies and collapse to one; the job fails if a level has
    two different shares.
    """
    one = F.min(share_col)
    wrong = F.concat(F.lit(f"conflicting target shares for {factor} level "), F.col("level"))
    return (targets.filter(F.col(factor_col) == factor).groupBy(F.col(level_col).alias("level"))
            .agg(F.when(one == F.max(share_col), one).otherwise(F.raise_error(wrong)).alias("share")))


def declared_targets(shares: DataFrame, levels: Sequence[str]) -> dict[str, float]:
    """Shares of declared levels for use as literals.

    If the table has other levels too, one of them is added: no kept row can
    have it, and weighting then fails and names it.
    """
    declared = F.col("level").isin(*levels)
    rows = shares.orderBy(declared.desc(), "level").limit(len(levels) + 1).collect()
    return {r["level"]: float(r["share"]) for r in rows}


def weight_column(column: str, weights: Mapping[str, float]) -> Column:
    """A literal lookup from level to weight; levels without a weight are NULL."""
    expr = None
    for level, w in weights.items():
        cond = F.col(column) == F.lit(level)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return (expr if expr is not None else F.lit(None)).cast("double")


def poststratify_weights(level_counts: Mapping[str, int], targets: Mapping[str, float]) -> dict[str, float]:
    """weight = population share / sample share, for every target level.

    Fails if a target level has no rows.  Weights are not rescaled, so
    their mean equals the sum of the targets.
    """
    missing = [lv for lv in targets if not level_counts.get(lv)]
    if missing:
        raise WeightingError(f"target levels with no rows in the sample: {missing}")
    total = float(sum(level_counts.values()))
    return {lv: targets[lv] / (level_counts[lv] / total) for lv in targets}


def poststratify(df: DataFrame, column: str, targets: Mapping[str, float] | DataFrame,
                 weight: str = "weight") -> DataFrame:
    """Add a post-stratification weight column; levels without a target get NULL.

    ``targets`` is a mapping or a ``(level, share)`` table.  The weight of each
    level goes to a small table first, so Spark knows its size when it picks
    the join, and any number of levels can be weighted.  Fails if a target
    level has no rows.
    """
    spark = df.sparkSession
    if not isinstance(targets, DataFrame):
        targets = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "level string, share double")
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("level")).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    levels = targets.join(counts, "level", "left").crossJoin(F.broadcast(total)).select(
        F.col("level").alias(column), (F.col("share") / (F.col("n") / F.col("total"))).alias(weight))
    levels = materialize(levels, new_work_dir(spark, "weights"))
    missing = [r[0] for r in levels.filter(F.col(weight).isNull()).limit(5).collect()]
    if missing:
        raise WeightingError(f"target levels with no rows in the sample: {missing}")
    return df.join(levels, column, "left").select(*df.columns, weight)


def audit_weights(df: DataFrame, column: str, weight: str = "weight",
                  levels: Sequence[str] | None = None) -> DataFrame:
    """Per level: n, max and mean weight; fails on any NULL or non-positive weight.

    With ``levels`` the output carries ``level_order`` (1-based).  The audit is
    written as a table, so the rows are read once.
    """
    w = F.col(weight)
    audit = materialize(df.groupBy(column).agg(
        F.count(F.lit(1)).alias("n"), F.max(w).alias("max_weight"), F.avg(w).alias("mean_weight"),
        F.count_if(w.isNull() | (w <= 0) | F.isnan(w)).alias("__bad")), new_work_dir(df.sparkSession, "weight_audit"))
    bad = audit.agg(F.sum("__bad")).first()[0]
    if bad:
        raise WeightingError(f"{bad} rows have a missing or non-positive weight")
    out = audit.drop("__bad")
    if levels is not None:
        from surveyspark.functions.recode import level_position
        out = out.select(level_position(F.col(column), levels).alias("level_order"), "*")
    return out
