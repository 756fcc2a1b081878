"""Grouped statistics, standardization and weights."""

import math

import pytest

from surveyspark.operators import stats
from surveyspark.operators.columns import MissingColumnsError, select_required, standardize
from surveyspark.operators.weights import WeightingError, audit_weights, poststratify


def test_correlation_and_se(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", 3.0, 2.0)], "g string, x double, y double")
    r = stats.group_correlation(df, ["g"], "x", "y").collect()[0]
    assert r["n"] == 3 and math.isclose(r["r"], 0.5) and math.isclose(r["se"], 0.866025, rel_tol=1e-6)
    assert math.isclose(r["lower"], 0.5 - r["se"]) and math.isclose(r["upper"], 0.5 + r["se"])


def test_correlation_degenerate_groups(spark):
    rows = [("const", 1.0, 1.0), ("const", 1.0, 2.0), ("const", 1.0, 3.0),
            ("one", 1.0, 2.0), ("gap", 1.0, 1.0), ("gap", 2.0, None), ("gap", 3.0, 2.0), ("gap", 4.0, 5.0),
            (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in stats.group_correlation(df, ["g"], "x", "y").collect()}
    assert set(got) == {"const", "one", "gap"}
    for g in got:
        assert got[g]["r"] is None and got[g]["se"] is None
    assert got["gap"]["n"] == 4
    pair = {r["g"]: r for r in stats.group_correlation(df, ["g"], "x", "y", pairwise=True).collect()}
    assert pair["gap"]["r"] is not None


def test_share_above_counts_missing(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 4.0), ("a", None), ("a", 7.0), ("a", float("nan"))],
                               "g string, v double")
    r = stats.group_share_above(df, ["g"], "v", 4.0).collect()[0]
    assert r["n"] == 5 and math.isclose(r["share"], 0.4)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "age double")
    r = stats.describe_column(df, "age").collect()[0]
    assert r["count"] == 4 and (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert r["min"] == 1.0 and r["max"] == 4.0


def test_standardize(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, None, None)],
                               "i int, a double, b double")
    got = standardize(df, ["a", "b"]).orderBy("i").collect()
    assert [r["a_z"] for r in got] == [-1.0, 0.0, 1.0, None]
    assert all(r["b_z"] is None for r in got)
    single = standardize(spark.createDataFrame([(1.0,)], "a double"), ["a"]).collect()[0]
    assert single["a_z"] is None


def test_select_required_names_missing_and_available(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(MissingColumnsError, match=r"\['c'\].*\['a', 'b'\]"):
        select_required(df, ["a", "c"])
    assert select_required(df, ["b", "a"]).columns == ["b", "a"]


def test_poststratify_weights(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "g string")
    w = sorted(set(r["weight"] for r in poststratify(df, "g", {"a": 0.5, "b": 0.5}).collect()))
    assert math.isclose(w[0], 2 / 3) and math.isclose(w[1], 2.0)
    with pytest.raises(WeightingError):
        poststratify(df, "g", {"a": 0.5, "c": 0.5})


def test_poststratify_any_number_of_levels(spark):
    df = spark.range(24_000).selectExpr("cast(id % 12000 AS string) AS g")
    targets = spark.range(12_000).selectExpr("cast(id AS string) AS level", "1D / 12000 AS share")
    r = poststratify(df, "g", targets).agg({"weight": "min", "*": "count"}).first()
    assert math.isclose(r["min(weight)"], 1.0) and r["count(1)"] == 24_000


def test_audit_fails_on_bad_weight(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "g string, weight double")
    with pytest.raises(WeightingError):
        audit_weights(df, "g")
    ok = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "g string, weight double")
    r = audit_weights(ok, "g", levels=["a"]).collect()[0]
    assert r["level_order"] == 1 and r["n"] == 2 and r["max_weight"] == 1.0
