"""Parts of the gap in perceived risk against dense least squares."""

import numpy as np
import pytest

from surveyspark import presets
from surveyspark.plans.models import occupation_influence, perception_gap_decomposition
from surveyspark.plans.responses import analytic_sample


def test_parts_match_least_squares(spark, sf0001):
    got = {(r["race"], r["factor"]): r for r in perception_gap_decomposition(spark, sf0001).collect()}
    s = analytic_sample(spark, sf0001).toPandas()
    columns = {"objective": [s["objective_z"]], "age": [s["age_z"]], "immigration": [s["immigration"] == "Immigrant"],
               "gender": [s["gender"] == "Female"], "education": [s["education"] == lv for lv in presets.EDUCATION_LEVELS[1:]]}
    names = [k for k, v in columns.items() for _ in v]
    x = np.column_stack([np.ones(len(s)), *[np.asarray(c, float) for v in columns.values() for c in v]])
    white, y = (s["race"] == "White").to_numpy(), s["subjective_z"].to_numpy()
    b = np.linalg.lstsq(x[white], y[white])[0]
    for race in ("Asian", "Hispanic or Latino", "Black or African American"):
        own = (s["race"] == race).to_numpy()
        part = b[1:] * (x[own].mean(axis=0) - x[white].mean(axis=0))[1:]
        gap = y[own].mean() - y[white].mean()
        for name in columns:
            assert got[race, name]["contribution"] == pytest.approx(sum(p for p, n in zip(part, names) if n == name), abs=1e-9)
        assert got[race, "unexplained"]["contribution"] == pytest.approx(gap - part.sum(), abs=1e-9)
        assert got[race, "age"]["gap"] == pytest.approx(gap, abs=1e-9)


def test_every_occupation_is_left_out_once(spark, sf0001):
    got = occupation_influence(spark, sf0001).toPandas()
    assert not got.duplicated(["occupation_code", "race"]).any() and got.groupby("occupation_code").size().eq(4).all()
    assert got.groupby("race")["slope_all"].nunique().eq(1).all() and (got["slope"] - got["slope_all"]).abs().max() < 0.5
