"""Exact quantiles and column profiles against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import quantiles
from surveyspark.plans.monitoring import profile_columns, survey_export_profile

PARTS = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.mark.parametrize("at_once", [1, 50, 10_000])
def test_quantiles_match_numpy(spark, monkeypatch, at_once):
    monkeypatch.setattr(quantiles, "READ_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    columns = {"spread": rng.normal(size=3000) * 10.0 ** rng.integers(-200, 200, 3000), "tied": rng.choice([1.0, 2.0, 7.5], 3000, p=[0.01, 0.98, 0.01]),
               "few": np.where(np.arange(3000) < 2, [3.0, 4.0] * 1500, np.nan), "none": np.full(3000, np.nan),
               "edge": np.where(np.arange(3000) < 1, 1.0, 2.0)}
    df = spark.createDataFrame(list(zip(*[v.tolist() for v in columns.values()])), ", ".join(f"{c} double" for c in columns))
    got = quantiles.exact_quantiles(df, list(columns), PARTS)
    assert got.pop("none") == [None] * len(PARTS)
    for c, values in got.items():
        assert np.allclose(values, np.nanquantile(columns[c], PARTS), rtol=1e-12, atol=0), c


def test_profile_of_odd_columns(spark):
    rows = [("a", 1.0), ("A", float("nan")), ("", None), (None, 3.0), ("a", 3.0)]
    df = spark.createDataFrame(rows, "t string, v double")
    got = {r["column"]: r[1:] for r in profile_columns(df, {"v": df["v"]}).collect()}
    assert got == {"t": (1, 3, 0, *[None] * 7), "v": (2, 2, 3, pytest.approx(7 / 3), pytest.approx(np.std([1, 3, 3], ddof=1)), 1.0, 2.0, 3.0, 3.0, 3.0)}
    none = {r["column"]: r[1:5] for r in profile_columns(df.where("false"), {"v": df["v"]}).collect()}
    assert none == {"t": (0, 0, 0, None), "v": (0, 0, 0, None)}


def test_profile_of_the_survey(spark, sf0001):
    got = survey_export_profile(spark, sf0001).toPandas().set_index("column")
    raw = spark.read.parquet(f"{sf0001}/survey_responses.parquet").toPandas()
    hours = (raw["received_at"] - raw["submitted_at"]).dt.total_seconds() / 3600
    assert got.loc["delay_hours", ["q1", "median", "q3"]].tolist() == pytest.approx(hours.quantile([0.25, 0.5, 0.75]).tolist())
    for c in raw:
        assert (got.loc[c, "missing"], got.loc[c, "distinct_values"]) == (raw[c].isna().sum(), raw[c].nunique())


def test_a_profile_spreads_the_rows_of_one_file(spark, monkeypatch):
    monkeypatch.setattr("surveyspark.plans.monitoring.ROWS_PER_TASK", 10)
    df = spark.range(200).withColumnRenamed("id", "v").coalesce(1)
    row = profile_columns(df, {"v": F.spark_partition_id()}).first()
    assert (row["distinct_values"], row["numbers"]) == (200, 200) and row["max"] > 0
