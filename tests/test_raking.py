"""Raked weights: every target met at once, and impossible targets refused."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators.raking import cell_weights, rake
from surveyspark.operators.weights import WeightingError
from surveyspark.plans.responses import raked_weights

TARGETS = {"a": {"x": 0.3, "y": 0.7}, "b": {"p": 1.0, "q": 1.0, "r": 2.0}}


def test_all_targets_are_met_by_products_of_factors(spark):
    rng = np.random.default_rng(1)
    rows = [(int(n), str(rng.choice(["x", "y"], p=[0.8, 0.2])), str(rng.choice(["p", "q", "r"])), 5.0) for n in range(900)]
    got = rake(spark.createDataFrame(rows, "id long, a string, b string, weight double"), TARGETS).toPandas()
    assert list(got.columns) == ["id", "a", "b", "weight"] and len(got) == 900
    assert abs(got["weight"].mean() - 1) < 1e-12
    for column, shares in TARGETS.items():
        part = got.groupby(column)["weight"].sum() / 900
        for level, share in shares.items():
            assert abs(part[level] - share / sum(shares.values())) < 1e-9
    cell = got.groupby(["a", "b"])["weight"].agg(["min", "max"])
    assert (cell["min"] == cell["max"]).all()
    ratio = np.log(cell["min"].unstack("b").to_numpy())
    assert np.allclose(ratio[0] - ratio[1], (ratio[0] - ratio[1])[0])  # one factor per level


@pytest.mark.parametrize("cells, targets, reason", [
    ([("x", "p"), ("y", "q")], {"a": {"x": 0.3, "y": 0.7}, "b": {"p": 0.5, "q": 0.5}}, "no positive weights"),
    # met only if nobody is both x and q, though one such row exists
    ([("x", "p"), ("x", "q"), ("y", "q")], {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 0.5, "q": 0.5}}, "no positive weights"),
    ([("x", "p"), (None, "q")], {"a": {"x": 1.0}, "b": {"p": 0.5, "q": 0.5}}, "without a target"),
    ([("x", "p")], {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 1.0}}, "without a row"),
    ([("x", "p"), ("y", "p")], {"a": {"x": 1.0, "y": 0.0}, "b": {"p": 1.0}}, "no positive target"),
])
def test_impossible_targets_fail(cells, targets, reason):
    with pytest.raises(WeightingError, match=reason):
        cell_weights(cells, [10] * len(cells), targets)


def test_slowly_fitted_targets_are_met():
    # nearly all rows lie on the diagonal, where proportional fitting alone crawls
    cells, counts = [("x", "p"), ("x", "q"), ("y", "p"), ("y", "q")], [10 ** 6, 1, 1, 10 ** 6]
    targets = {"a": {"x": 0.6, "y": 0.4}, "b": {"p": 0.4, "q": 0.6}}
    w = cell_weights(cells, counts, targets) * counts / sum(counts)
    assert abs(w[0] + w[1] - 0.6) < 1e-9 and abs(w[0] + w[2] - 0.4) < 1e-9


def test_weights_of_the_analytic_sample(spark, sf0001):
    got = raked_weights(spark, sf0001)
    assert got.columns == ["respondent_id", "race", "gender", "education", "weight"]
    total, n = got.agg(F.sum("weight"), F.count("*")).first()
    assert abs(total / n - 1) < 1e-9
    shares = {r["gender"]: r["s"] / total for r in got.groupBy("gender").agg(F.sum("weight").alias("s")).collect()}
    people = spark.read.parquet(f"{sf0001}/survey_profiles.parquet").toPandas()["gender"].str.strip().str.lower()
    female, male = people.isin(["2", "f", "woman", "2.0", "female"]).sum(), people.isin(["1", "m", "1.0", "male"]).sum()
    assert abs(shares["Female"] - female / (female + male)) < 1e-6
