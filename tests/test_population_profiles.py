"""Weighted group profiles and the occupation-level familiarity correlation, against brute force."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from surveyspark import presets
from surveyspark.operators.stats import weighted_factor_profiles
from surveyspark.plans import responses, scores


def brute_profiles(pdf, factors, x, y, w):
    """Per factor level, the same statistics computed row by row with NumPy."""
    ok = pdf[[x, y, w]].notna().all(axis=1) & ~pdf[[x, y, w]].isin([np.inf, -np.inf]).any(axis=1)
    pdf = pdf[ok]
    out = {}
    for f, levels in factors.items():
        for i, lv in enumerate(levels, start=1):
            g = pdf[pdf[f] == lv]
            if g.empty:
                continue
            wv, xv, yv = g[w].to_numpy(), g[x].to_numpy(), g[y].to_numpy()
            sw = wv.sum()
            mx, my = (wv * xv).sum() / sw, (wv * yv).sum() / sw
            sxx = (wv * (xv - mx) ** 2).sum()
            syy = (wv * (yv - my) ** 2).sum()
            sxy = (wv * (xv - mx) * (yv - my)).sum()
            r = sxy / math.sqrt(sxx * syy) if len(g) >= 2 and sxx > 1e-12 and syy > 1e-12 else None
            out[(f, lv)] = dict(level_order=i, n=len(g), weight_sum=sw,
                                effective_n=sw * sw / (wv * wv).sum(), mean_x=mx, mean_y=my, r=r)
    return out


def assert_profiles_match(got_rows, want, x, y):
    got = {(r["factor"], r["level"]): r for r in got_rows}
    assert set(got) == set(want)
    for k, e in want.items():
        g = got[k]
        assert g["level_order"] == e["level_order"] and g["n"] == e["n"]
        for a, b in [("weight_sum", "weight_sum"), ("effective_n", "effective_n"),
                     (f"mean_{x}", "mean_x"), (f"mean_{y}", "mean_y")]:
            assert math.isclose(g[a], e[b], rel_tol=1e-9, abs_tol=1e-12), (k, a)
        if e["r"] is None:
            assert g["r"] is None, k
        else:
            assert math.isclose(g["r"], e["r"], rel_tol=1e-9, abs_tol=1e-12), k


def test_weighted_profiles_odd_rows(spark):
    # Made-up rows: a level with one row, a constant level, NULL and NaN values,
    # a NULL level and an undeclared level.
    rows = [
        ("a", "u", 1.0, 2.0, 1.0), ("a", "u", 2.0, 1.0, 3.0), ("a", "v", 3.0, 5.0, 0.5),
        ("a", "v", 4.0, 4.0, 2.0), ("b", "u", 1.0, 1.0, 1.0), ("b", "v", 1.0, 3.0, 2.0),
        ("b", "v", 1.0, 2.0, 1.0), ("c", "u", 2.0, 2.0, 1.5), ("a", None, 5.0, 1.0, 1.0),
        ("zz", "v", 1.0, 1.0, 1.0), (None, "u", 0.5, 0.5, 1.0), ("a", "u", None, 1.0, 1.0),
        ("b", "u", 1.0, float("nan"), 1.0), ("c", "v", 1.0, 2.0, None),
    ]
    df = spark.createDataFrame(rows, "g string, h string, x double, y double, w double")
    factors = {"g": ("a", "b", "c"), "h": ("u", "v")}
    got = weighted_factor_profiles(df, factors, "x", "y", "w").collect()
    pdf = pd.DataFrame(rows, columns=["g", "h", "x", "y", "w"])
    want = brute_profiles(pdf, factors, "x", "y", "w")
    assert_profiles_match(got, want, "x", "y")
    by = {(r["factor"], r["level"]): r for r in got}
    assert by[("g", "b")]["r"] is None and by[("g", "c")]["n"] == 1


def test_constant_column_has_no_correlation(spark):
    rows = [("a", 0.1, float(n % 7), 0.3 + n / 10) for n in range(40)]
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    assert weighted_factor_profiles(df, {"g": ("a",)}, "x", "y", "w").first()["r"] is None


def test_unit_weights_give_pearson(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    g = np.where(rng.random(200) < 0.7, "hot", "cold")
    df = spark.createDataFrame([(str(a), float(b), float(c), 1.0) for a, b, c in zip(g, x, y)],
                               "g string, x double, y double, w double")
    got = {r["level"]: r for r in weighted_factor_profiles(df, {"g": ("hot", "cold")}, "x", "y", "w")
           .collect()}
    for lv in ("hot", "cold"):
        m = g == lv
        assert math.isclose(got[lv]["r"], np.corrcoef(x[m], y[m])[0, 1], rel_tol=1e-9)
        assert math.isclose(got[lv]["effective_n"], m.sum(), rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weighted_group_profile_matches_sample(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = responses.weighted_group_profile(spark, root).collect()
    pdf = responses.analytic_sample(spark, root).toPandas()
    factors = {"race": presets.RACE_LEVELS, "gender": presets.GENDER_LEVELS,
               "education": presets.EDUCATION_LEVELS, "immigration": presets.IMMIGRATION_LEVELS}
    want = brute_profiles(pdf, factors, "objective_z", "subjective_z", "weight")
    assert_profiles_match(got, want, "objective_z", "subjective_z")
    race_total = sum(r["weight_sum"] for r in got if r["factor"] == "race")
    assert math.isclose(race_total, sum(r["weight_sum"] for r in got if r["factor"] == "gender"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_occupation_familiarity_correlation(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["horizon"]: r for r in scores.occupation_familiarity_correlation(spark, root).collect()}
    table = scores.occupation_score_table(spark, root).toPandas()
    for i, h in enumerate(presets.HORIZONS, start=1):
        col = "score_" + h.replace(" ", "_")
        pair = table[["familiarity", col]].dropna()
        if pair.empty:
            assert h not in got
            continue
        g = got[h]
        assert g["horizon_order"] == i and g["n"] == len(pair)
        if len(pair) >= 2 and pair.std().min() > 0:
            r = np.corrcoef(pair["familiarity"], pair[col])[0, 1]
            assert math.isclose(g["r"], r, rel_tol=1e-9, abs_tol=1e-12)
            se = math.sqrt((1 - r * r) / (len(pair) - 2))
            assert math.isclose(g["se"], se, rel_tol=1e-9)
            assert math.isclose(g["lower"], g["r"] - g["se"]) and math.isclose(g["upper"], g["r"] + g["se"])


_value = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False))
_row = st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None, "zz"]),
                 _value, _value, st.one_of(st.none(), st.floats(0.1, 3.0)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, min_size=1, max_size=40))
def test_weighted_profiles_property(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    factors = {"g": ("a", "b", "c")}
    got = weighted_factor_profiles(df, factors, "x", "y", "w").collect()
    pdf = pd.DataFrame(rows, columns=["g", "x", "y", "w"])
    want = brute_profiles(pdf, factors, "x", "y", "w")
    got_rows = {(r["factor"], r["level"]): r for r in got}
    assert set(got_rows) == set(want)
    for k, e in want.items():
        g = got_rows[k]
        assert g["n"] == e["n"] and math.isclose(g["weight_sum"], e["weight_sum"], rel_tol=1e-9)
        assert math.isclose(g["mean_x"], e["mean_x"], rel_tol=1e-7, abs_tol=1e-9)
        if e["r"] is not None and g["r"] is not None:
            assert math.isclose(g["r"], e["r"], rel_tol=1e-6, abs_tol=1e-6)
