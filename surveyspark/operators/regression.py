"""Weighted least squares with HC1 errors, fitted from sums that Spark aggregates.

Numeric columns and the response enter the sums centred and scaled, so a
predictor such as a calendar year keeps its digits.  A design row is then a
fixed linear map (the selector) of a few items: products of scaled columns
and, depending on the method, factor-level indicators.

* ``cells`` sums, for each combination of factor levels, the power products
  that every model needs.  The data is read once for any number of models;
  one row per combination reaches the Spark driver.
* ``terms`` sums products of whole design columns, then reads the data again
  for the residual sums.  What reaches the driver does not depend on the
  number of levels combined, so it suits factors with many levels.

The Spark driver solves each model by the singular values of small factors
of the summed matrices, never by inverting X'WX.  All models fitted together
share one complete-case sample.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.distributions import (
    chi2_2_upper_p,
    f_upper_p,
    normal_two_sided_p,
    omnibus,
)
from surveyspark.operators.design import Factor, ModelSpec, Term, intercept, interaction, numeric, treatment
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

# Relative size below which a singular value of the scaled design counts as zero.
RCOND = 1e-10
# Relative size of rounding noise in a matrix of sums.
NOISE = 1e-13


class UnknownTermError(KeyError):
    """A tested or combined term is not in the model."""


@dataclass
class Fit:
    """One fitted model: coefficients, HC1 covariance and summary sums."""

    spec: ModelSpec
    n: int
    rank: int
    beta: np.ndarray
    cov: np.ndarray
    determined: np.ndarray  # whether the rows determine each coefficient
    condition: float        # of the weighted design
    ssr: float
    tss: float
    sum_log_w: float
    u_moments: tuple

    @property
    def names(self) -> list[str]:
        return self.spec.names

    @property
    def k(self) -> int:
        return len(self.spec.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.rank

    def index(self, term: str) -> int:
        try:
            return self.names.index(term)
        except ValueError:
            raise UnknownTermError(
                f"term {term!r} is not in model {self.spec.model}; terms are {self.names}") from None

    def se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))


def column_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and SD of each column, from one aggregate; a constant or empty column gets SD 1."""
    row = df.agg(*[f(F.col(c)).alias(f"{k}{i}") for i, c in enumerate(columns)
                   for k, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    return {c: (float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 1.0)) for i, c in enumerate(columns)}


def fit_models(df: DataFrame, specs: list[ModelSpec], weight: str, method: str = "cells",
               scales: Mapping[str, tuple[float, float]] | None = None) -> dict[int, Fit]:
    """Fit every spec by WLS with HC1 covariance, scaled by n / (n - rank).

    The rows used are those with a non-NULL response, weight, numeric and
    factor column of any spec, so all fits share one sample.  ``method`` is
    ``cells`` or ``terms`` (see the module's text); both give the same fits.
    ``scales`` states the mean and SD of the numeric columns and the response
    where they are known, which saves the aggregate that finds them.
    """
    if not specs:
        return {}
    if method == "cells":
        return fit_models_by(df, specs, weight, None, scales)[None]
    if method == "terms":
        return _fit_terms(_Sums.of(df, specs, weight, scales, False))
    raise ValueError(f"unknown method {method!r}; use 'cells' or 'terms'")


@dataclass(frozen=True)
class _Sums:
    """What to sum: scaled data, items, and how design rows follow from items.

    An item is a product of scaled columns (their positions) times an optional
    (factor column, level) indicator.  The response is the last scaled column.
    """

    data: DataFrame | None
    specs: list
    scales: list
    numerics: list
    keys: list
    items: list

    @classmethod
    def of(cls, df: DataFrame, specs: list[ModelSpec], weight: str,
           scales: Mapping[str, tuple[float, float]] | None, by_cell: bool, by: str | None = None) -> _Sums:
        if len({s.response for s in specs}) != 1:
            raise ValueError("models fitted together must share one response")
        terms = list(dict.fromkeys(t for s in specs for t in s.terms))
        numerics = sorted({c for t in terms for c in t.numerics})
        factors = sorted({t.factor.column for t in terms if t.factor is not None})
        columns = [*numerics, specs[0].response]
        data = df.dropna(subset=sorted({*columns, *factors, weight}))
        known = scales or column_scales(data, columns)
        pairs = [known[c] for c in columns]
        # SQL text: one call into the JVM per expression.
        data = data.select(
            *([F.col(by).alias("__by")] if by else []), *[F.col(f) for f in factors], F.col(weight).alias("__w"),
            *[F.expr(f"(`{c}` - ({m!r}D)) / {sd!r}D").alias(f"__z{i}") for i, (c, (m, sd)) in enumerate(zip(columns, pairs))])
        items: dict = {((), None): None}
        for t in terms:
            own = None if by_cell or t.factor is None else (t.factor.column, t.level)
            at = [numerics.index(c) for c in t.numerics]
            for size in range(len(at) + 1):
                for some in itertools.combinations(at, size):
                    items[(tuple(sorted(some)), own)] = None
        return cls(data, specs, pairs, numerics, factors if by_cell else [], list(items))

    def selector(self, spec: ModelSpec, cell: Mapping[str, str]) -> np.ndarray:
        """Terms x items: the design row of ``spec`` in a cell as a map of its items."""
        out = np.zeros((len(spec.terms), len(self.items)))
        for i, t in enumerate(spec.terms):
            own = None
            if t.factor is not None:
                if not self.keys:
                    own = (t.factor.column, t.level)
                elif cell[t.factor.column] != t.level:
                    continue
            at = [self.numerics.index(c) for c in t.numerics]
            for picked in itertools.product((False, True), repeat=len(at)):
                coef = math.prod(self.scales[a][int(p)] for a, p in zip(at, picked))
                some = tuple(sorted(a for a, p in zip(at, picked) if p))
                out[i, self.items.index((some, own))] += coef
        return out

    @property
    def target(self) -> np.ndarray:
        """The response as a map of the items and its own scaled column."""
        mean, sd = self.scales[-1]
        return np.array([mean, *[0.0] * (len(self.items) - 1), sd])


@dataclass
class _Solution:
    beta: np.ndarray
    root: np.ndarray  # K with K K' = inverse of X'WX
    rank: int
    determined: np.ndarray
    condition: float


def _solve(parts: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, k: int,
           noise: Sequence[float] | None = None) -> _Solution:
    """Least squares from (selector, summed products of items and response) per cell.

    Each matrix of sums is M = F'F for a small factor F; stacking F times the
    selectors gives a short design with the same X'WX as the whole data.  A
    model whose terms are collinear gets the coefficients of smallest norm.
    """
    rows, goal = [np.zeros((k, k))], [np.zeros(k)]
    for (sel, m), least in zip(parts, noise or [NOISE] * len(parts)):
        size, axes = np.linalg.eigh(m)
        some = size > least * max(size[-1], 0.0)
        f = np.sqrt(size[some])[:, None] * axes[:, some].T
        rows.append(f[:, :-1] @ sel.T)
        goal.append(f @ target)
    a, b = np.vstack(rows), np.concatenate(goal)
    norm = np.linalg.norm(a, axis=0)
    norm[norm == 0] = 1.0
    u, s, vt = np.linalg.svd(a / norm, full_matrices=False)
    rank = int((s > RCOND * s[0]).sum())
    determined = (np.abs(vt[rank:]) < 1e-6).all(axis=0)
    condition = math.inf
    if rank == k:
        root = vt.T / s / norm[:, None]
        raw = np.linalg.svd(a, compute_uv=False)
        condition = float(raw[0] / raw[-1]) if raw[-1] > 0 else math.inf
    else:
        u, s, vt = np.linalg.svd(a, full_matrices=False)
        root = vt[:rank].T / s[:rank]
    return _Solution(root @ (u[:, :root.shape[1]].T @ b), root, rank, determined, condition)


def _finish(spec: ModelSpec, solved: _Solution, n: int, parts: list[tuple[np.ndarray, np.ndarray]],
            moments: Sequence[float], tss: float, sum_log_w: float) -> Fit:
    """The fit, given (selector, sums of w^2 e^2 times item products) per cell and the sums of u^1..4."""
    size = solved.root.shape[1]
    meat = np.zeros((size, size))
    for sel, h in parts:
        t = solved.root.T @ sel
        meat += t @ h @ t.T
    scale = n / (n - solved.rank) if n > solved.rank else math.nan
    return Fit(spec, n, solved.rank, solved.beta, scale * (solved.root @ meat @ solved.root.T), solved.determined,
               solved.condition, moments[1], tss, sum_log_w, tuple(moments))


def _spread_of_response(matrices: list[np.ndarray], sd: float) -> float:
    """Weighted sum of squares of the response around its weighted mean."""
    sw, swv, swvv = (sum(float(m[i]) for m in matrices) for i in ((0, 0), (0, -1), (-1, -1)))
    return sd * sd * (swvv - (swv * swv / sw if sw else 0.0))


@functools.lru_cache(maxsize=None)
def _vec_add(*vs: tuple) -> tuple:
    return tuple(sum(x) for x in zip(*vs))


def _sums_of(items: list[tuple], count: int) -> set[tuple]:
    return {_vec_add(*combo) for combo in itertools.combinations_with_replacement(items, count)}


def _poly_mul(a: dict, b: dict) -> dict:
    out: dict = {}
    for ea, ca in a.items():
        for eb, cb in b.items():
            e = _vec_add(ea, eb)
            out[e] = out.get(e, 0.0) + ca * cb
    return out


def fit_models_by(df: DataFrame, specs: list[ModelSpec], weight: str, by: str | None,
                  scales: Mapping[str, tuple[float, float]] | None = None) -> dict:
    """The ``cells`` fits of every spec for each value of ``by`` apart: ``{value: {model: Fit}}``.

    For a few groups, whose fits the caller wants as objects: one row per group and
    combination of levels reaches the Spark driver.  ``fit_groups`` solves any
    number of groups on the executors.  Without ``by`` there is one group, None.
    """
    sums = _Sums.of(df, specs, weight, scales, True, by)
    needed = _CellSums.of(sums)
    groups: dict = {} if by else {None: []}
    for r in needed.aggregate(sums.data, ["__by"] if by else []).collect():
        groups.setdefault(r["__by"] if by else None, []).append(needed.cell(r))
    return {value: needed.fits(cells) for value, cells in groups.items()}


def fit_groups(df: DataFrame, specs: list[ModelSpec], weight: str, by: str,
               rows_of: Callable[[object, dict[int, Fit]], Iterable[tuple]], schema: str,
               scales: Mapping[str, tuple[float, float]] | None = None, leave_out: bool = False) -> DataFrame:
    """Fit every spec to each group's rows on the executors, for any number of groups.

    ``rows_of(group, {model: fit})`` turns a group's fits into rows of ``schema``.
    With ``leave_out`` each group is fitted to all rows but its own, from the sums of
    all rows less the group's, and rows without a group belong to every fit.  What a
    task holds of a group is one row of sums per combination of factor levels, however
    many rows the group has.  Groups in which all rows lack a value have no fit.
    """
    sums = _Sums.of(df, specs, weight, scales, True, by)
    needed = _CellSums.of(sums)
    cells = needed.aggregate(sums.data, ["__by"])
    everything: dict | None = None
    if leave_out:
        cells = materialize(cells, new_work_dir(df.sparkSession, "group_sums"))
        merged = cells.groupBy(*sums.keys).agg(F.sum("n").alias("n"), F.sum("slw").alias("slw"), F.array(*[
            F.sum(F.col("sums")[i]) for i in range(len(needed.names))]).alias("sums"))
        everything = {c.key: c for c in map(needed.cell, merged.collect())}
        cells = cells.where("__by IS NOT NULL")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for value, own in zip(batch["__by"], batch["cells"]):
                group = [needed.cell(c) for c in own]
                if everything is not None:
                    group = _without(everything, group)
                out += rows_of(value, needed.fits(group))
            yield pd.DataFrame(out, columns=names)

    names = df.sparkSession.createDataFrame([], schema).columns
    grouped = cells.groupBy("__by").agg(F.collect_list(F.struct(*[c for c in cells.columns if c != "__by"])).alias("cells"))
    return grouped.repartition(df.sparkSession.sparkContext.defaultParallelism).mapInPandas(solve, schema)


@dataclass(frozen=True)
class _Cell:
    """Sums over the rows of one combination of factor levels."""

    key: tuple
    n: int
    slw: float
    sums: np.ndarray
    noise: float = NOISE  # relative size of rounding noise in the sums


def _without(everything: Mapping[tuple, _Cell], group: list[_Cell]) -> list[_Cell]:
    """The cells of all rows less those of a group; noise grows where little is left."""
    left = dict(everything)
    for own in group:
        whole = everything[own.key]
        if whole.n == own.n:
            del left[own.key]
        else:
            left[own.key] = _Cell(own.key, whole.n - own.n, whole.slw - own.slw, whole.sums - own.sums,
                                  NOISE * whole.n / (whole.n - own.n))
    return list(left.values())


@dataclass(frozen=True)
class _CellSums:
    """The sums that fits need from each combination of factor levels, and the fits from them.

    Every one is a sum of w^p times a product of powers of the scaled columns: X'WX
    and X'Wy need products of two items with w; HC1 needs w^2 e^2 m_a m_b, which
    expands into products of four with w^2; the residual moments need w^(p/2) e^p.
    One aggregate serves all models and groups.
    """

    plan: _Sums  # without its data, so that it can travel to executors
    mono: list
    names: dict  # (power of w, exponents): position among the sums

    @classmethod
    def of(cls, sums: _Sums) -> _CellSums:
        width = len(sums.scales)
        mono = [tuple(at.count(i) for i in range(width)) for at, _ in [*sums.items, ((width - 1,), None)]]
        wanted = [(count / 2, e) for count in (1, 2, 3, 4) for e in sorted(_sums_of(mono, count))]
        return cls(replace(sums, data=None), mono, {key: i for i, key in enumerate(wanted)})

    def aggregate(self, data: DataFrame, by: list[str]) -> DataFrame:
        weights = {0.5: "sqrt(__w)", 1.0: "__w", 1.5: "__w * sqrt(__w)", 2.0: "__w * __w"}
        aggs = []
        for power, e in self.names:
            factors = [weights[power], *[f"__z{i}" for i, times in enumerate(e) for _ in range(times)]]
            aggs.append(f"sum({' * '.join(factors)})")
        return data.groupBy(*by, *self.plan.keys).agg(
            F.expr("count(1)").alias("n"), F.expr("sum(ln(__w))").alias("slw"), F.expr(f"array({', '.join(aggs)})").alias("sums"))

    def cell(self, row: Mapping) -> _Cell:
        """A cell from a row of ``aggregate``; sums without a value count as 0."""
        return _Cell(tuple(row[k] for k in self.plan.keys), int(row["n"]), float(row["slw"] or 0.0),
                     np.nan_to_num(np.array(row["sums"], dtype=float)))

    def fits(self, cells: list[_Cell]) -> dict[int, Fit]:
        plan, mono, names = self.plan, self.mono, self.names
        second = np.array([[names[1.0, _vec_add(a, b)] for b in mono] for a in mono])
        matrices = [c.sums[second] for c in cells]
        n, slw = sum(c.n for c in cells), sum(c.slw for c in cells)
        tss = _spread_of_response(matrices, plan.scales[-1][1])
        out = {}
        for spec in plan.specs:
            selectors = [plan.selector(spec, dict(zip(plan.keys, c.key))) for c in cells]
            solved = _solve(list(zip(selectors, matrices)), plan.target, len(spec.terms), [c.noise for c in cells])
            meat, moments = [], [0.0] * 4
            for sel, c in zip(selectors, cells):
                error = dict(zip(mono, plan.target - np.append(sel.T @ solved.beta, 0.0)))
                powers = {1: error}
                for p in (2, 3, 4):
                    powers[p] = _poly_mul(powers[p - 1], error)
                for p in powers:
                    moments[p - 1] += sum(x * c.sums[names[p / 2, e]] for e, x in powers[p].items())
                h = np.zeros((len(plan.items),) * 2)
                for a, b in itertools.combinations_with_replacement(range(len(plan.items)), 2):
                    ab = _vec_add(mono[a], mono[b])
                    h[a, b] = h[b, a] = sum(x * c.sums[names[2.0, _vec_add(e, ab)]] for e, x in powers[2].items())
                meat.append((sel, h))
            out[spec.model] = _finish(spec, solved, n, meat, moments, tss, slw)
        return out


def _fit_terms(sums: _Sums) -> dict[int, Fit]:
    """The ``terms`` fits: one aggregate of item products, one of each model's residual products."""
    def text(item: tuple) -> str:
        at, level = item
        product = " * ".join(f"__z{i}" for i in at) or "1D"
        if level is None:
            return product
        name, quoted = level[0], str(level[1]).replace("\\", "\\\\").replace("'", "\\'")
        return f"if(`{name}` = '{quoted}', {product}, 0D)"

    count = len(sums.items)
    columns = [f"__m{i}" for i in range(count)] + [f"__z{len(sums.scales) - 1}"]
    data = sums.data.select("*", *[F.expr(text(item)).alias(c) for item, c in zip(sums.items, columns)])
    pairs = list(itertools.combinations_with_replacement(range(count + 1), 2))
    row = data.agg(F.count("*").alias("n"), F.expr("sum(ln(__w))").alias("slw"), *[
        F.expr(f"sum(__w * {columns[a]} * {columns[b]})").alias(f"p{a}_{b}") for a, b in pairs]).first()
    matrix = np.zeros((count + 1, count + 1))
    for a, b in pairs:
        matrix[a, b] = matrix[b, a] = row[f"p{a}_{b}"] or 0.0

    selectors = {s.model: sums.selector(s, {}) for s in sums.specs}
    solved = {s.model: _solve([(selectors[s.model], matrix)], sums.target, len(s.terms)) for s in sums.specs}
    used = {m: np.flatnonzero(sel.any(axis=0)).tolist() for m, sel in selectors.items()}
    errors, aggs = [], []
    for m, found in solved.items():
        coefs = sums.target - np.append(selectors[m].T @ found.beta, 0.0)
        total = " + ".join(f"({float(c)!r}D) * {name}" for c, name in zip(coefs, columns) if c)
        errors.append(F.expr(f"sqrt(__w) * ({total or '0D'})").alias(f"__u{m}"))
        aggs += [F.expr(f"sum({' * '.join([f'__u{m}'] * p)})").alias(f"u{m}_{p}") for p in (1, 2, 3, 4)]
        aggs += [F.expr(f"sum(__w * __u{m} * __u{m} * {columns[a]} * {columns[b]})").alias(f"h{m}_{a}_{b}")
                 for a, b in itertools.combinations_with_replacement(used[m], 2)]
    second = data.select("*", *errors).agg(*aggs).first()
    tss = _spread_of_response([matrix], sums.scales[-1][1])
    fits = {}
    for s in sums.specs:
        h = np.zeros((count, count))
        for a, b in itertools.combinations_with_replacement(used[s.model], 2):
            h[a, b] = h[b, a] = second[f"h{s.model}_{a}_{b}"] or 0.0
        moments = [second[f"u{s.model}_{p}"] or 0.0 for p in (1, 2, 3, 4)]
        fits[s.model] = _finish(s, solved[s.model], int(row["n"]), [(selectors[s.model], h)], moments, tss,
                                float(row["slw"] or 0.0))
    return fits


def compare_adjustment(df: DataFrame, y: str, x: str, factors: Sequence[Factor], controls: Sequence[Term],
                       weight: str, z: float = 1.96,
                       scales: Mapping[str, tuple[float, float]] | None = None) -> list[tuple]:
    """Slopes of ``y`` on ``x`` per level of each factor, without and with controls.

    The unadjusted model is ``x + x*factor``; the adjusted one adds ``controls``
    and the factor's own levels.  Rows are (factor, adjusted, level, slope, se,
    lower, upper, f, df_num, df_denom, p); the last four test that the slopes do
    not differ between the levels.  All models share one sample and aggregate.
    """
    specs, made = [], []
    for factor in factors:
        for adjusted in (False, True):
            extra = list(dict.fromkeys([*controls, *treatment(factor)])) if adjusted else []
            specs.append(ModelSpec(len(specs), y, (intercept(), numeric(x, "x"), *extra, *interaction(x, "x", factor))))
            made.append((factor, adjusted))
    fits = fit_models(df, specs, weight, scales=scales)
    rows = []
    for spec, (factor, adjusted) in zip(specs, made):
        test = wald_test(fits[spec.model], [f"x*{factor.name}:{lv}" for lv in factor.contrasts()])
        rows += [(factor.name, adjusted, *slope, *test) for slope in group_slopes(fits[spec.model], "x", factor, z)]
    return rows


def wald_test(fit: Fit, terms: list[str]) -> tuple[float, int, int, float | None]:
    """Robust Wald F that the given terms are all zero: (f, df_num, df_denom, p)."""
    idx = [fit.index(t) for t in terms]
    b = fit.beta[idx]
    v = fit.cov[np.ix_(idx, idx)]
    q = len(idx)
    f = float(b @ np.linalg.pinv(v, rcond=RCOND, hermitian=True) @ b) / q
    df_denom = fit.n - fit.k
    return f, q, df_denom, f_upper_p(f, q, df_denom)


def combine_terms(fit: Fit, base: str, interaction: str | None = None) -> tuple[float, float]:
    """beta_base + beta_interaction and its se sqrt(V_aa + V_bb + 2 V_ab)."""
    a = fit.index(base)
    if interaction is None:
        return float(fit.beta[a]), float(math.sqrt(max(fit.cov[a, a], 0.0)))
    b = fit.index(interaction)
    est = fit.beta[a] + fit.beta[b]
    var = fit.cov[a, a] + fit.cov[b, b] + 2.0 * fit.cov[a, b]
    return float(est), float(math.sqrt(max(var, 0.0)))


def group_slopes(fit: Fit, x: str, factor: Factor, z: float) -> list[tuple]:
    """Per declared level: (level, slope, se, lower, upper) from the x interactions.

    The baseline level gets the slope of ``x``; another level L gets
    x plus ``x*<factor>:L``.
    """
    out = []
    for lv in factor.levels:
        inter = None if lv == factor.baseline else f"{x}*{factor.name}:{lv}"
        slope, se = combine_terms(fit, x, inter)
        out.append((lv, slope, se, slope - z * se, slope + z * se))
    return out


def coefficient_rows(fit: Fit, z_mult: float) -> list[tuple]:
    """(model, term, estimate, se, z, p, lower, upper) per term."""
    se = fit.se()
    rows = []
    for i, name in enumerate(fit.names):
        est, s = float(fit.beta[i]), float(se[i])
        z = est / s if s > 0 else float("nan")
        rows.append((fit.spec.model, name, est, s, z, normal_two_sided_p(z),
                     est - z_mult * s, est + z_mult * s))
    return rows


def covariance_rows(fit: Fit) -> list[tuple]:
    """(model, term_a, term_b, covariance) for every ordered pair of terms."""
    return [(fit.spec.model, a, b, float(fit.cov[i, j]))
            for i, a in enumerate(fit.names) for j, b in enumerate(fit.names)]


def fit_statistic_row(fit: Fit) -> tuple:
    """(model, n, df_model, df_resid, r2, adj_r2, f_stat, p_f, loglik, aic, bic)."""
    n, r = fit.n, fit.rank
    df_model, df_resid = r - 1, n - r
    r2 = 1.0 - fit.ssr / fit.tss if fit.tss else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    others = [t for t in fit.names if t != "intercept"]
    f_stat = p_f = None
    if others:
        idx = [fit.index(t) for t in others]
        b = fit.beta[idx]
        v = fit.cov[np.ix_(idx, idx)]
        f_stat = float(b @ np.linalg.pinv(v, rcond=RCOND, hermitian=True) @ b) / max(df_model, 1)
        p_f = f_upper_p(f_stat, df_model, df_resid)
    loglik = -(n / 2.0) * (math.log(2 * math.pi * fit.ssr / n) + 1.0) + 0.5 * fit.sum_log_w
    aic = 2 * r - 2 * loglik
    bic = r * math.log(n) - 2 * loglik
    return (fit.spec.model, n, df_model, df_resid, r2, adj, f_stat, p_f, loglik, aic, bic)


def residual_diagnostic_row(fit: Fit) -> tuple:
    """(model, skew, kurtosis, jarque_bera, p_jb, omnibus, p_omnibus, condition_number)."""
    n = float(fit.n)
    s1, s2, s3, s4 = fit.u_moments
    mu = s1 / n
    m2 = s2 / n - mu * mu
    m3 = s3 / n - 3 * mu * s2 / n + 2 * mu ** 3
    m4 = s4 / n - 4 * mu * s3 / n + 6 * mu * mu * s2 / n - 3 * mu ** 4
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / (m2 * m2) if m2 > 0 else float("nan")
    jb = (n / 6.0) * (skew * skew + (kurt - 3.0) ** 2 / 4.0)
    omni = omnibus(skew, kurt, n)
    return (fit.spec.model, skew, kurt, jb, chi2_2_upper_p(jb), omni, chi2_2_upper_p(omni), fit.condition)


def durbin_watson(df: DataFrame, fits: dict[int, Fit], weight: str, order: Sequence[str],
                  chunk_bits: int = 20) -> dict[int, float]:
    """Durbin-Watson of u = sqrt(w) e per model, in input order.

    ``order`` names two columns: the source of a row (such as its file)
    and its position within that source; rows are ordered by source, then
    position.  Each source is cut into buckets of 2**chunk_bits positions.
    ``lag`` runs inside each bucket; the steps between consecutive buckets
    come from each bucket's first and last u, a table with one row per
    bucket, so no task ever holds more than one bucket of rows.
    """
    from pyspark.sql import Window

    specs = [f.spec for f in fits.values()]
    y = F.col(specs[0].response)
    w = F.col(weight)
    cols = {}
    for s in specs:
        fitted = None
        for coef, t in zip(fits[s.model].beta, s.terms):
            term = F.lit(float(coef)) * t.expr()
            fitted = term if fitted is None else fitted + term
        cols[f"u_{s.model}"] = F.sqrt(w) * (y - fitted)
    source, pos = order
    data = df.withColumns(cols).withColumns({
        "__s": F.col(source), "__c": F.shiftright(F.col(pos), chunk_bits), "__p": F.col(pos)})
    win = Window.partitionBy("__s", "__c").orderBy("__p")
    ucols = [f"u_{s.model}" for s in specs]
    stepped = data.select("__s", "__c", "__p", *ucols, *[
        (F.col(u) - F.lag(u).over(win)).alias(f"d_{u}") for u in ucols])
    per_bucket = stepped.groupBy("__s", "__c").agg(
        *[F.sum(F.col(f"d_{u}") * F.col(f"d_{u}")).alias(f"dd_{u}") for u in ucols],
        *[F.sum(F.col(u) * F.col(u)).alias(f"uu_{u}") for u in ucols],
        *[F.min_by(u, "__p").alias(f"first_{u}") for u in ucols],
        *[F.max_by(u, "__p").alias(f"last_{u}") for u in ucols])
    bwin = Window.orderBy("__s", "__c")
    edges = per_bucket.select("__s", "__c", *[c for u in ucols for c in (f"dd_{u}", f"uu_{u}")], *[
        (F.col(f"first_{u}") - F.lag(f"last_{u}").over(bwin)).alias(f"edge_{u}") for u in ucols])
    tot = edges.agg(*[F.sum(f"dd_{u}").alias(f"dd_{u}") for u in ucols],
                    *[F.sum(F.col(f"edge_{u}") * F.col(f"edge_{u}")).alias(f"ee_{u}") for u in ucols],
                    *[F.sum(f"uu_{u}").alias(f"uu_{u}") for u in ucols]).collect()[0]
    out = {}
    for s in specs:
        u = f"u_{s.model}"
        num = (tot[f"dd_{u}"] or 0.0) + (tot[f"ee_{u}"] or 0.0)
        den = tot[f"uu_{u}"]
        out[s.model] = num / den if den else None
    return out
