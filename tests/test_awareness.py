"""Perceived risk against occupation scores, and deterministic latest picks, against brute force."""

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from surveyspark import presets
from surveyspark.operators.dedup import first_per_key, latest_per_key
from surveyspark.plans import awareness, scores

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


def parse(text):
    if text is None:
        return None
    m = NUMBER.match(text)
    return float(m.group(1)) if m else None


def null_low(v):
    """Sort key where NULL is below every value, as in Spark's struct ordering."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0,)
    return (1, v)


def test_latest_ties_resolve_by_row_values(spark):
    # Made-up rows: respondent 1 has two responses with the same timestamps.
    rows = [(1, "b", 2, 5), (1, "a", 2, 5), (1, "z", 1, 9), (2, None, 3, 1), (2, "c", 3, 1),
            (3, "q", 1, 1)]
    df = spark.createDataFrame(rows, "id long, v string, t1 int, t2 int")
    latest = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], ["t1", "t2"]).collect()}
    first = {r["id"]: r["v"] for r in first_per_key(df, ["id"], ["t1", "t2"]).collect()}
    assert latest == {1: "b", 2: "c", 3: "q"}
    assert first == {1: "z", 2: None, 3: "q"}
    for _ in range(3):
        again = latest_per_key(df.repartition(3), ["id"], ["t1", "t2"]).collect()
        assert {r["id"]: r["v"] for r in again} == latest


def brute_awareness(root, score_table):
    cols = ["respondent_id", "occupation_code", "subjective", "received_at", "submitted_at"]
    raw = pd.read_parquet(os.path.join(root, "survey_responses.parquet"), columns=cols)
    raw = raw.astype(object).where(raw.notna(), None)
    best = {}
    for rec in raw.itertuples(index=False):
        rest = (rec.occupation_code, rec.subjective, rec.received_at, rec.submitted_at)
        k = (null_low(rec.received_at), null_low(rec.submitted_at), tuple(null_low(v) for v in rest))
        if rec.respondent_id not in best or k > best[rec.respondent_id][0]:
            best[rec.respondent_id] = (k, rec.occupation_code, parse(rec.subjective))
    resp = pd.DataFrame([(o, y) for _, o, y in best.values() if o is not None and y is not None],
                        columns=["occupation_code", "y"])
    joined = resp.merge(score_table, on="occupation_code")
    out = {}
    for i, h in enumerate(presets.HORIZONS, start=1):
        col = "score_" + h.replace(" ", "_")
        pair = joined[["occupation_code", "y", col]].dropna()
        out[h] = (i, pair["occupation_code"].nunique(), len(pair), pair["y"].to_numpy(),
                  pair[col].to_numpy())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_occupation_risk_awareness(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["horizon"]: r for r in awareness.occupation_risk_awareness(spark, root).collect()}
    table = scores.occupation_score_table(spark, root).toPandas()
    want = brute_awareness(root, table)
    for h, (order, occupations, n, y, x) in want.items():
        if n == 0:
            assert h not in got
            continue
        g = got[h]
        assert (g["horizon_order"], g["occupations"], g["n"]) == (order, occupations, n)
        if n >= 3 and x.std() > 0 and y.std() > 0:
            r = np.corrcoef(x, y)[0, 1]
            assert math.isclose(g["r"], r, rel_tol=1e-7, abs_tol=1e-9)
            assert math.isclose(g["se"], math.sqrt((1 - r * r) / (n - 2)), rel_tol=1e-7)
            assert math.isclose(g["lower"], g["r"] - g["se"]) and math.isclose(g["upper"], g["r"] + g["se"])
