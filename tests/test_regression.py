"""Weighted least squares, HC1 errors, tests and their distributions."""

import math

import numpy as np
import pytest

from surveyspark.functions.distributions import f_upper_p, normal_two_sided_p, omnibus
from surveyspark.operators import regression as R
from surveyspark.operators.design import Factor, ModelSpec, intercept, interaction, numeric, product, treatment


def simple(spark, w=(1.0, 1.0, 1.0)):
    rows = [(1.0, 1.0, w[0]), (2.0, 3.0, w[1]), (3.0, 2.0, w[2])]
    return spark.createDataFrame(rows, "x double, y double, w double")


def test_simple_fit(spark):
    spec = ModelSpec(1, "y", (intercept(), numeric("x")))
    fit = R.fit_models(simple(spark), [spec], "w")[1]
    assert np.allclose(fit.beta, [1.0, 0.5])
    assert math.isclose(fit.se()[1], 0.612372, rel_tol=1e-6)


def test_distributions():
    assert math.isclose(normal_two_sided_p(1.96), 0.049996, abs_tol=1e-6)
    assert math.isclose(f_upper_p(3.0, 2, 10), 0.095367, abs_tol=1e-6)
    assert math.isclose(f_upper_p(1.0, 1, 1), 0.5, abs_tol=1e-12)
    assert omnibus(0.0, 3.0, 10.0) is not None


def random_frame(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    g = rng.choice(["a", "b", "c"], n)
    h = rng.choice(["u", "v"], n)
    x = rng.normal(size=n)
    age = rng.normal(size=n)
    y = 0.3 * x + 0.2 * (g == "b") * x - 0.1 * (h == "v") + rng.normal(size=n)
    w = rng.uniform(0.5, 2.0, n)
    rows = list(zip(g.tolist(), h.tolist(), x.tolist(), age.tolist(), y.tolist(), w.tolist()))
    return spark.createDataFrame(rows, "g string, h string, x double, age double, y double, w double"), rows


G = Factor("g", ("a", "b", "c"), "a")
H = Factor("h", ("u", "v"), "u")
SPECS = [
    ModelSpec(1, "y", (intercept(), numeric("x"), numeric("age"), *treatment(H), *interaction("x", "x", G))),
    ModelSpec(2, "y", (intercept(), numeric("x"), *interaction("x", "x", G))),
]


def dense(rows, spec):
    cols = {"g": 0, "h": 1, "x": 2, "age": 3}
    X = np.zeros((len(rows), len(spec.terms)))
    for j, t in enumerate(spec.terms):
        v = np.ones(len(rows))
        for c in t.numerics:
            v = v * np.array([r[cols[c]] for r in rows])
        if t.factor is not None:
            v = v * np.array([r[cols[t.factor.column]] == t.level for r in rows])
        X[:, j] = v
    y = np.array([r[4] for r in rows])
    w = np.array([r[5] for r in rows])
    Gm = X.T @ (X * w[:, None])
    beta = np.linalg.solve(Gm, X.T @ (w * y))
    e = y - X @ beta
    n, k = X.shape
    Gi = np.linalg.inv(Gm)
    V = n / (n - k) * Gi @ (X.T @ (X * (w * w * e * e)[:, None])) @ Gi
    return beta, V


@pytest.mark.parametrize("method", ["cells", "terms"])
def test_fit_matches_dense_algebra(spark, method):
    df, rows = random_frame(spark)
    fits = R.fit_models(df, SPECS, "w", method)
    for spec in SPECS:
        beta, V = dense(rows, spec)
        assert np.allclose(fits[spec.model].beta, beta, atol=1e-10)
        assert np.allclose(fits[spec.model].cov, V, atol=1e-12)


@pytest.mark.parametrize("method", ["cells", "terms"])
def test_calendar_years_and_their_interactions_keep_their_digits(spark, method):
    rng = np.random.default_rng(3)
    n = 500
    year, age = 2000 + rng.integers(0, 12, n).astype(float), rng.uniform(18, 90, n)
    g, h = rng.choice(["a", "b", "c"], n), rng.choice(["u", "v"], n)
    y = 3.0 * year - 0.2 * age + (g == "b") * year * 0.1 + rng.normal(size=n)
    w = rng.uniform(0.5, 2.0, n)
    rows = list(zip(g.tolist(), h.tolist(), year.tolist(), age.tolist(), y.tolist(), w.tolist()))
    df = spark.createDataFrame(rows, "g string, h string, x double, age double, y double, w double")
    specs = [ModelSpec(1, "y", (intercept(), numeric("x"))),
             ModelSpec(2, "y", (intercept(), numeric("x"), numeric("age"), product(("x", "age"), "x*age"),
                                *treatment(G), *interaction("x", "x", G)))]
    fits = R.fit_models(df, specs, "w", method)
    for spec in specs:
        X = np.column_stack([np.prod([{"x": year, "age": age}[c] for c in t.numerics], axis=0) * np.ones(n)
                             * (1.0 if t.factor is None else g == t.level) for t in spec.terms])
        q, r = np.linalg.qr(X * np.sqrt(w)[:, None])
        beta = np.linalg.solve(r, q.T @ (np.sqrt(w) * y))
        e = y - X @ beta
        half = np.linalg.solve(r, (q * (np.sqrt(w) * e)[:, None]).T)
        se = np.sqrt(np.diag(half @ half.T) * n / (n - len(beta)))
        fit = fits[spec.model]
        assert fit.rank == len(beta)
        assert np.allclose(fit.beta, beta, rtol=1e-8, atol=0) and np.allclose(fit.se(), se, rtol=1e-8, atol=0)
        centred = y - (w @ y) / w.sum()
        assert math.isclose(R.fit_statistic_row(fit)[4], 1 - (w @ e ** 2) / (w @ centred ** 2), rel_tol=1e-9)


def test_groups_are_fitted_apart_and_undetermined_slopes_are_marked(spark):
    df, rows = random_frame(spark)
    # Of group v only one row is left: it cannot determine a slope.
    first = next(r for r in rows if r[1] == "v")
    small = spark.createDataFrame([r for r in rows if r[1] == "u"] + [first], df.schema)
    spec = ModelSpec(1, "y", (intercept(), numeric("x"), *interaction("x", "x", G)))
    fits = R.fit_models_by(small, [spec], "w", "h")
    beta, V = dense([r for r in rows if r[1] == "u"], spec)
    assert np.allclose(fits["u"][1].beta, beta) and np.allclose(fits["u"][1].cov, V)
    assert fits["u"][1].determined.all() and fits["v"][1].rank == 1 and not fits["v"][1].determined[1]


def slopes(group, fits):
    return [(group, m, fit.n, float(fit.beta[fit.index("x")]), float(fit.se()[fit.index("x")]),
             bool(fit.determined[fit.index("x")])) for m, fit in fits.items()]


SLOPES = "group string, model int, n long, slope double, se double, determined boolean"


def test_group_fits_on_executors_match_fits_of_their_rows(spark):
    frame, rows = random_frame(spark)
    named = spark.createDataFrame([(*r, None if n % 9 == 0 else f"o{n % 4}") for n, r in enumerate(rows)],
                                  "g string, h string, x double, age double, y double, w double, o string")
    for leave_out in (False, True):
        got = R.fit_groups(named, SPECS, "w", "o", slopes, SLOPES, leave_out=leave_out).collect()
        assert {r["group"] for r in got} == {"o0", "o1", "o2", "o3"} | (set() if leave_out else {None})
        for r in got:
            own = named["o"].eqNullSafe(r["group"])
            want = R.fit_models(named.where(~own if leave_out else own), SPECS, "w")[r["model"]]
            i = want.index("x")
            assert r["n"] == want.n and r["determined"]
            assert math.isclose(r["slope"], want.beta[i], rel_tol=1e-9) and math.isclose(r["se"], want.se()[i], rel_tol=1e-9)


def test_leaving_out_the_only_varying_group_leaves_no_slope(spark):
    rows = [("a", float(n), 2.0 * n, 1.0) for n in range(50)] + [("b", 3.0, 1.0, 1.0), ("b", 3.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "o string, x double, y double, w double")
    spec = ModelSpec(1, "y", (intercept(), numeric("x")))
    got = {r["group"]: r for r in R.fit_groups(df, [spec], "w", "o", slopes, SLOPES, leave_out=True).collect()}
    assert not got["a"]["determined"] and math.isclose(got["b"]["slope"], 2.0, rel_tol=1e-9)


def test_a_hundred_thousand_groups(spark):
    df = spark.range(400_000).selectExpr("id % 100000 AS o", "CAST(id DIV 100000 AS DOUBLE) AS x", "1D AS w").selectExpr(
        "CAST(o AS STRING) AS o", "x", "w", "x * o + 1 AS y")
    spec = ModelSpec(1, "y", (intercept(), numeric("x")))
    got = R.fit_groups(df, [spec], "w", "o", slopes, SLOPES)
    n, worst = got.selectExpr("count(*)", "max(abs(slope - CAST(group AS DOUBLE)))").first()
    assert n == 100_000 and worst < 1e-4


def test_adjustment_comparison_matches_dense_algebra(spark):
    df, rows = random_frame(spark)
    got = {r[:3]: r[3:] for r in R.compare_adjustment(df, "y", "x", [G], [numeric("age"), *treatment(H)], "w")}
    full = ModelSpec(1, "y", (intercept(), numeric("x"), numeric("age"), *treatment(H), *treatment(G),
                              *interaction("x", "x", G)))
    for adjusted, spec in ((False, ModelSpec(0, "y", (intercept(), numeric("x"), *interaction("x", "x", G)))), (True, full)):
        beta, V = dense(rows, spec)
        b = spec.names.index("x*g:b")
        slope, se = got[("g", adjusted, "b")][:2]
        assert math.isclose(slope, beta[1] + beta[b]) and math.isclose(se, math.sqrt(V[1, 1] + V[b, b] + 2 * V[1, b]))
        both = [b, spec.names.index("x*g:c")]
        f = beta[both] @ np.linalg.inv(V[np.ix_(both, both)]) @ beta[both] / 2
        assert math.isclose(got[("g", adjusted, "a")][4], f, rel_tol=1e-9)


def test_weight_scale_invariance_and_wald_equals_z_squared(spark):
    df, _ = random_frame(spark)
    base = R.fit_models(df, SPECS, "w")[2]
    scaled = R.fit_models(df.withColumn("w", df["w"] * 3.0), SPECS, "w")[2]
    assert np.allclose(base.beta, scaled.beta) and np.allclose(base.cov, scaled.cov)
    term = "x*g:b"
    f, q, d, p = R.wald_test(base, [term])
    z = base.beta[base.index(term)] / base.se()[base.index(term)]
    assert q == 1 and math.isclose(f, z * z, rel_tol=1e-9)
    with pytest.raises(R.UnknownTermError):
        R.wald_test(base, ["nope"])


def test_group_slopes_do_not_depend_on_baseline(spark):
    df, _ = random_frame(spark)
    g2 = Factor("g", ("a", "b", "c"), "c")
    s1 = ModelSpec(1, "y", (intercept(), numeric("x"), *interaction("x", "x", G)))
    s2 = ModelSpec(2, "y", (intercept(), numeric("x"), *interaction("x", "x", g2)))
    fits = R.fit_models(df, [s1, s2], "w")
    a = {r[0]: r[1:3] for r in R.group_slopes(fits[1], "x", G, 1.96)}
    b = {r[0]: r[1:3] for r in R.group_slopes(fits[2], "x", g2, 1.96)}
    for lv in a:
        assert np.allclose(a[lv], b[lv])
