"""Model summary tables and monitoring jobs against brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import regression as R
from surveyspark.plans import models, monitoring, responses


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    sample, fits = models.fit_study(spark, sf001, (*responses.INPUT_ORDER, "panel"))
    pdf = sample.toPandas().sort_values(["source_file", "source_row"]).reset_index(drop=True)
    return sample, fits, pdf


def dense_design(pdf, spec):
    X = np.zeros((len(pdf), len(spec.terms)))
    for j, t in enumerate(spec.terms):
        v = np.ones(len(pdf))
        for c in t.numerics:
            v = v * pdf[c].to_numpy()
        if t.factor is not None:
            v = v * (pdf[t.factor.column].to_numpy() == t.level)
        X[:, j] = v
    return X


def test_fit_statistics_and_diagnostics(fitted):
    _, fits, pdf = fitted
    y, w = pdf["subjective_z"].to_numpy(), pdf["weight"].to_numpy()
    for m, fit in fits.items():
        X = dense_design(pdf, fit.spec)
        beta = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * y))
        e = y - X @ beta
        u = np.sqrt(w) * e
        n, k = X.shape
        ssr = float(np.sum(w * e * e))
        ybar = np.sum(w * y) / np.sum(w)
        tss = float(np.sum(w * (y - ybar) ** 2))
        row = R.fit_statistic_row(fit)
        assert row[1] == n and row[2] == k - 1 and row[3] == n - k
        assert math.isclose(row[4], 1 - ssr / tss, rel_tol=1e-10)
        ll = -(n / 2) * (math.log(2 * math.pi * ssr / n) + 1) + 0.5 * np.sum(np.log(w))
        assert math.isclose(row[8], ll, rel_tol=1e-10)
        d = u - u.mean()
        skew = np.mean(d ** 3) / np.mean(d ** 2) ** 1.5
        kurt = np.mean(d ** 4) / np.mean(d ** 2) ** 2
        diag = R.residual_diagnostic_row(fit)
        assert math.isclose(diag[1], skew, rel_tol=1e-8, abs_tol=1e-10)
        assert math.isclose(diag[2], kurt, rel_tol=1e-10)
        eig = np.linalg.eigvalsh(X.T @ (X * w[:, None]))
        assert math.isclose(diag[7], math.sqrt(eig.max() / eig.min()), rel_tol=1e-8)


def test_durbin_watson_in_file_order(fitted):
    sample, fits, pdf = fitted
    dw = R.durbin_watson(sample, fits, "weight", ("source_file", "source_row"))
    y, w = pdf["subjective_z"].to_numpy(), pdf["weight"].to_numpy()
    for m, fit in fits.items():
        u = np.sqrt(w) * (y - dense_design(pdf, fit.spec) @ fit.beta)
        assert math.isclose(dw[m], np.sum(np.diff(u) ** 2) / np.sum(u * u), rel_tol=1e-10)


def test_durbin_watson_across_sources_and_small_buckets(fitted):
    sample, fits, pdf = fitted
    # Pretend every third row came from a second file named before the first, and cut each
    # file into buckets of 8 positions, so most steps cross a bucket edge.
    moved = F.col("source_row") % 3 == 0
    split = sample.withColumn("source_file", F.when(moved, F.lit("a-first")).otherwise(F.col("source_file")))
    dw = R.durbin_watson(split, fits, "weight", ("source_file", "source_row"), chunk_bits=3)
    ordered = pdf.assign(source_file=np.where(pdf["source_row"] % 3 == 0, "a-first", pdf["source_file"]))
    ordered = ordered.sort_values(["source_file", "source_row"]).reset_index(drop=True)
    y, w = ordered["subjective_z"].to_numpy(), ordered["weight"].to_numpy()
    for m, fit in fits.items():
        u = np.sqrt(w) * (y - dense_design(ordered, fit.spec) @ fit.beta)
        assert math.isclose(dw[m], np.sum(np.diff(u) ** 2) / np.sum(u * u), rel_tol=1e-10)


def test_design_matrix_matches_model_three(spark, sf001, fitted):
    dm = models.design_matrix(spark, sf001).toPandas()
    assert len(dm.columns) == 22 and dm.columns[0] == "respondent_id"
    spec = models.MODELS[2]
    beta = fitted[1][3].beta
    names = {t.name: i for i, t in enumerate(spec.terms)}
    from surveyspark.operators.design import column_name
    order = [column_name(t.name) for t in spec.terms]
    X = dm[order].to_numpy()
    w, y = dm["weight"].to_numpy(), dm["y"].to_numpy()
    solved = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * y))
    assert np.allclose(solved, beta, atol=1e-10) and len(names) == 19


def test_panels_match_fits_on_their_own_rows(spark, sf001, fitted):
    pdf = fitted[2]
    got = {(r["panel"], r["model"]): r for r in models.weighted_regression_by_panel(spark, sf001).collect()}
    assert {p for p, _ in got} == set(pdf["panel"]) and len(got) == 9 * pdf["panel"].nunique()
    for (panel, m), r in got.items():
        own = pdf[pdf["panel"] == panel]
        X, w = dense_design(own, models.MODELS[m - 1]), own["weight"].to_numpy()
        assert r["n"] == len(own)
        root = np.sqrt(w)
        if np.linalg.matrix_rank(X) < X.shape[1]:
            continue
        inverse = np.linalg.pinv(X * root[:, None])
        beta = inverse @ (root * own["subjective_z"].to_numpy())
        half = inverse * (root * (own["subjective_z"].to_numpy() - X @ beta))
        assert math.isclose(r["slope"], beta[1], rel_tol=1e-8, abs_tol=1e-10)
        if len(own) > X.shape[1]:
            se = math.sqrt((half[1] @ half[1]) * len(own) / (len(own) - X.shape[1]))
            assert math.isclose(r["se"], se, rel_tol=1e-7)


def test_parental_education_slopes(spark, sf001):
    rows = models.parental_education_adjustment(spark, sf001).collect()
    assert len(rows) == 16
    from surveyspark import presets
    pdf = spark.read.parquet(f"{sf001}/survey_profiles.parquet").toPandas()
    used = ["objective", "subjective", "race", "gender", "education", "education_mother", "education_father"]
    pdf = pdf[pdf["gender"] != "3"].dropna(subset=used)  # code 3 is neither declared gender
    race = pdf["race"].astype(int).map(presets.RACE_COLLAPSED).fillna(presets.RACE_DEFAULT)
    shares = spark.read.parquet(f"{sf001}/population_targets.parquet").filter("factor = 'race'").toPandas()
    share = dict(zip(shares["level_label"], shares["share"]))
    w = race.map(lambda r: share[r] / (race == r).mean()).to_numpy()
    x, y = ((pdf[c] - pdf[c].mean()) / pdf[c].std() for c in ("objective", "subjective"))
    code = pdf["education_mother"].to_numpy()
    level = np.where(code <= 6, 0, np.where((code >= 7) & (code <= 10), 1, np.where(code == 11, 2, 3)))
    X = np.column_stack([np.ones(len(x)), x, *[x * (level == k) for k in (1, 2, 3)]])
    beta = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * y.to_numpy()))
    got = {r["level"]: r["slope"] for r in rows if r["parent"] == "mother" and not r["adjusted"]}
    want = [beta[1], *(beta[1] + beta[2:])]
    assert np.allclose([got[lv] for lv in presets.EDUCATION_LEVELS], want, atol=1e-9)


def test_approximate_monitoring_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet").toPandas()
    counts = monitoring.approx_respondents_per_panel(spark, sf001).toPandas()
    exact = raw.groupby(["panel", raw["occupation_code"].fillna("<null>")]).agg(
        rows=("respondent_id", "size"), respondents=("respondent_id", "nunique")).reset_index()
    got = counts.assign(occupation_code=counts["occupation_code"].fillna("<null>")).merge(
        exact, on=["panel", "occupation_code"], suffixes=("", "_exact"))
    assert len(got) == len(exact) == len(counts)
    assert (got["rows"] == got["rows_exact"]).all()
    rel = (got["respondents"] - got["respondents_exact"]).abs() / got["respondents_exact"]
    assert (rel <= 0.05).mean() >= 0.95
    ages = responses.coerced(spark.read.parquet(f"{sf001}/survey_responses.parquet")).select(
        "panel", "age").toPandas().dropna()
    for r in monitoring.approx_age_quartiles(spark, sf001).collect():
        vals = np.sort(ages.loc[ages["panel"] == r["panel"], "age"].to_numpy())
        assert r["n"] == len(vals)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = np.flatnonzero(vals == q)
            assert len(ranks) and np.min(np.abs(ranks - p * len(vals))) <= 0.01 * len(vals) + 1


def test_latest_response_per_respondent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet").toPandas()
    got = monitoring.latest_response_per_respondent(spark, sf001).toPandas()
    assert len(got) == raw["respondent_id"].nunique() == got["respondent_id"].nunique()
    best = raw.sort_values(["received_at", "submitted_at"]).groupby("respondent_id").tail(1)
    merged = got.merge(best[["respondent_id", "received_at", "submitted_at"]], on="respondent_id",
                       suffixes=("", "_want"))
    assert (merged["received_at"] == merged["received_at_want"]).all()
    assert (merged["submitted_at"] == merged["submitted_at_want"]).all()
