"""Grouped statistics: profiles, correlations, mean bands and shares.

Every statistic is a declarative Spark aggregate, so it runs as a partial
aggregate on each partition and a final aggregate after one shuffle of
group summaries.  A key that holds a third of all rows therefore costs one
small partial result per partition, never one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.casts import nan_to_null, sql_nan_to_null
from surveyspark.functions.sqltext import ident
from surveyspark.operators.quantiles import exact_quantiles


def _v(c: str | Column) -> Column:
    return nan_to_null(F.col(c) if isinstance(c, str) else c)


def correlation_aggs(x: str, y: str, pairwise: bool = False, prefix: str = "") -> list[Column]:
    """Aggregates behind ``finish_correlation``: n, incomplete pairs and central sums.

    Pearson's r is taken from ``regr_sxy / sqrt(regr_sxx * regr_syy)``,
    which are computed over complete pairs with a numerically stable
    update; ``corr`` would raise on a constant group under ANSI mode.
    """
    xv, yv = sql_nan_to_null(ident(x)), sql_nan_to_null(ident(y))
    exprs = {
        "n": "count(1)",
        "__incomplete": f"count_if({xv} IS NULL OR {yv} IS NULL)",
        "__pairs": f"count_if({xv} IS NOT NULL AND {yv} IS NOT NULL)",
        "__sxy": f"regr_sxy({yv}, {xv})",
        "__sxx": f"regr_sxx({yv}, {xv})",
        "__syy": f"regr_syy({yv}, {xv})",
    }
    return [F.expr(e).alias(f"{prefix}{k}") for k, e in exprs.items()]


def correlation_columns(pairwise: bool = False, prefix: str = "") -> dict[str, Column]:
    """r and se from the ``correlation_aggs`` columns.

    r is NULL for a constant column, fewer than two rows or, unless
    ``pairwise``, any incomplete pair; se = sqrt((1 - r^2)/(n - 2)) is NULL
    for n <= 2.  With ``pairwise`` the count of complete pairs is used.
    """
    p = prefix
    n = ident(f"{p}__pairs" if pairwise else f"{p}n")
    sxx, syy, sxy = ident(f"{p}__sxx"), ident(f"{p}__syy"), ident(f"{p}__sxy")
    ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
    if not pairwise:
        ok += f" AND {ident(p + '__incomplete')} = 0"
    r = f"CASE WHEN {ok} THEN greatest(-1.0D, least(1.0D, {sxy} / sqrt({sxx} * {syy}))) END"
    se = f"CASE WHEN {n} > 2 THEN sqrt((1.0D - ({r}) * ({r})) / ({n} - 2)) END"
    return {f"{p}r": F.expr(r), f"{p}se": F.expr(se)}


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if "__" in c])


def finish_correlation(df: DataFrame, pairwise: bool = False, band: bool = True,
                       prefix: str = "") -> DataFrame:
    """Add r, se and (with ``band``) lower = r - se, upper = r + se."""
    out = df.withColumns(correlation_columns(pairwise, prefix))
    if band:
        r, se = F.col(f"{prefix}r"), F.col(f"{prefix}se")
        out = out.withColumns({f"{prefix}lower": r - se, f"{prefix}upper": r + se})
    return _drop_internal(out)


def group_profile(df: DataFrame, keys: Sequence[str], x: str, y: str,
                  pairwise: bool = False, drop_null_keys: bool = True) -> DataFrame:
    """Per group: n (all rows), mean and SD of x and y, Pearson r and its se.

    Means and sample SDs skip NULL and NaN.  Rows with a NULL key are
    dropped unless ``drop_null_keys`` is False.
    """
    src = df
    if drop_null_keys and keys:
        src = src.dropna(subset=list(keys))
    xv, yv = _v(x), _v(y)
    agg = src.groupBy(*keys).agg(
        *correlation_aggs(x, y, pairwise),
        F.avg(xv).alias(f"mean_{x}"), F.stddev_samp(xv).alias(f"sd_{x}"),
        F.avg(yv).alias(f"mean_{y}"), F.stddev_samp(yv).alias(f"sd_{y}"),
    )
    return finish_correlation(agg, pairwise, band=False)


def group_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str,
                      pairwise: bool = False, drop_null_keys: bool = True) -> DataFrame:
    """Per group: n, r, se and the band r -/+ se."""
    src = df.dropna(subset=list(keys)) if (drop_null_keys and keys) else df
    agg = src.groupBy(*keys).agg(*correlation_aggs(x, y, pairwise))
    return finish_correlation(agg, pairwise, band=True)


def overall_correlation(df: DataFrame, x: str, y: str, pairwise: bool = False) -> DataFrame:
    """The correlation of the whole table as one row: n, r, se, lower, upper."""
    return finish_correlation(df.agg(*correlation_aggs(x, y, pairwise)), pairwise, band=True)


def mean_band_aggs(c: str | Column, prefix: str = "") -> list[Column]:
    v = _v(c)
    return [F.avg(v).alias(f"{prefix}mean"), F.stddev_samp(v).alias(f"{prefix}sd")]


def group_mean_band(df: DataFrame, keys: Sequence[str], column: str,
                    drop_null_keys: bool = True) -> DataFrame:
    """Per group: n (all rows), mean and sample SD skipping NULLs, mean -/+ SD."""
    src = df.dropna(subset=list(keys)) if (drop_null_keys and keys) else df
    agg = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *mean_band_aggs(column))
    return agg.withColumns({"lower": F.col("mean") - F.col("sd"),
                            "upper": F.col("mean") + F.col("sd")})


def share_above(c: str | Column, threshold: float) -> Column:
    """Fraction of rows strictly above a threshold; NULL and NaN count as not above."""
    return F.avg(F.when(_v(c) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))


def group_share_above(df: DataFrame, keys: Sequence[str], column: str, threshold: float,
                      drop_null_keys: bool = True) -> DataFrame:
    """Per group: n (all rows) and the share strictly above the threshold."""
    src = df.dropna(subset=list(keys)) if (drop_null_keys and keys) else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                  share_above(column, threshold).alias("share"))


def stratified_correlation(df: DataFrame, stratum: str, levels: Sequence[str], key: str,
                           x: str, y: str) -> DataFrame:
    """Correlation by an inner key within each declared level of a stratum."""
    return group_correlation(df.filter(F.col(stratum).isin(*levels)), [stratum, key], x, y)


def stratified_mean_band(df: DataFrame, stratum: str, levels: Sequence[str], key: str,
                         column: str) -> DataFrame:
    """Mean band by an inner key within each declared level of a stratum."""
    return group_mean_band(df.filter(F.col(stratum).isin(*levels)), [stratum, key], column)


def stratified_share_above(df: DataFrame, stratum: str, levels: Sequence[str], key: str,
                           column: str, threshold: float) -> DataFrame:
    """Share above a threshold by an inner key within each declared stratum level."""
    return group_share_above(df.filter(F.col(stratum).isin(*levels)), [stratum, key],
                             column, threshold)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: numbers, mean, sample SD, min, exact quartiles (linear interpolation) and max.

    NULL and NaN are left out.  ``df`` is read a few times, whatever the number of
    columns or different values.
    """
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    row = df.agg(*[f(_v(F.col(ident(c)).cast("double"))).alias(f"{k}{i}") for i, c in enumerate(columns)
                   for k, f in (("n", F.count), ("m", F.avg), ("s", F.stddev_samp), ("a", F.min), ("z", F.max))]).first()
    return df.sparkSession.createDataFrame(
        [(c, *[row[f"{k}{i}"] for k in "nmsa"], *quartiles[c], row[f"z{i}"]) for i, c in enumerate(columns)],
        "column string, count long, mean double, sd double, min double, q1 double, median double, q3 double, max double")


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """``describe_columns`` of one column, without its name."""
    return describe_columns(df, [column]).drop("column")


def approx_quartiles(df: DataFrame, keys: Sequence[str], column: str,
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact n of non-NULL values and approximate q1, median, q3.

    ``percentile_approx`` returns actual values whose rank error is at most
    n / accuracy, from mergeable sketches built per partition.
    """
    v = _v(column)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(*keys).agg(F.count(v).alias("n"), q.alias("__q"))
    return out.select(*keys, "n", F.col("__q")[0].alias("q1"),
                      F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


def level_shares(df: DataFrame, column: str) -> DataFrame:
    """Each level's count and share of the rows with a non-NULL level."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("share", F.col("n") / F.col("__total")).drop("__total"))


def _grouped_only(n: int, i: int) -> int:
    """Spark's grouping_id when only the i-th of n grouping columns is grouped.

    The first grouping column is the most significant bit, and a bit is set
    when its column is not grouped.
    """
    return (1 << n) - 1 - (1 << (n - 1 - i))


def _varies(value: Column, weight: Column) -> Column:
    """Whether a group holds two different values; rounding in its sums cannot tell."""
    counted = F.when(weight != 0, value)
    return F.min(counted) < F.max(counted)


def weighted_factor_profiles(df: DataFrame, factors: dict[str, Sequence[str]], x: str, y: str,
                             weight: str) -> DataFrame:
    """Weighted means of x and y and their weighted correlation per level of each factor.

    One grouping-sets aggregate computes every factor's levels, so the
    table is scanned once and one shuffle carries the partial sums of
    each partition; a level holding a third of all rows costs one partial
    row per partition.  Rows missing x, y or the weight are left out, as
    are NULL and undeclared levels.

    Per level: n, weight_sum, Kish's effective_n = (sum w)^2 / sum w^2,
    the weighted means of x and y, and the weighted Pearson r from the
    weighted central sums S_ab = sum w*a*b - (sum w*a)(sum w*b) / sum w.
    The sums are raw moments, which is accurate for standardized inputs
    whose means are near zero.  r is NULL for fewer than two rows or a
    column that is constant among the rows with weight.
    """
    names = list(factors)
    src = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(weight).isNotNull()
                    & ~F.isnan(x) & ~F.isnan(y) & ~F.isnan(weight))
    w, xv, yv = F.col(weight), F.col(x), F.col(y)
    agg = src.groupingSets([[f] for f in names], *names).agg(
        F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("weight_sum"), F.sum(w * w).alias("__sww"),
        F.sum(w * xv).alias("__swx"), F.sum(w * yv).alias("__swy"),
        F.sum(w * xv * xv).alias("__swxx"), F.sum(w * yv * yv).alias("__swyy"),
        F.sum(w * xv * yv).alias("__swxy"), (_varies(xv, w) & _varies(yv, w)).alias("__varies"))
    factor, level, order = None, None, None
    for i, name in enumerate(names):
        cond = F.col("__gid") == _grouped_only(len(names), i)
        pos = F.array_position(F.array(*[F.lit(v) for v in factors[name]]), F.col(name))
        factor = (F.when(cond, F.lit(name)) if factor is None else factor.when(cond, F.lit(name)))
        level = (F.when(cond, F.col(name)) if level is None else level.when(cond, F.col(name)))
        order = (F.when(cond, pos) if order is None else order.when(cond, pos))
    out = agg.select(factor.alias("factor"), order.cast("int").alias("level_order"),
                     level.alias("level"), "*")
    out = out.filter(F.col("level").isNotNull() & (F.col("level_order") > 0))
    sw = F.col("weight_sum")
    sxx = F.col("__swxx") - F.col("__swx") * F.col("__swx") / sw
    syy = F.col("__swyy") - F.col("__swy") * F.col("__swy") / sw
    sxy = F.col("__swxy") - F.col("__swx") * F.col("__swy") / sw
    r = F.when(F.col("__varies") & (sxx > 0) & (syy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    return out.select(
        "factor", "level_order", "level", "n", "weight_sum",
        (sw * sw / F.col("__sww")).alias("effective_n"),
        (F.col("__swx") / sw).alias(f"mean_{x}"), (F.col("__swy") / sw).alias(f"mean_{y}"),
        r.alias("r"))
