"""The analytic sample, its attrition and the model tables on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from surveyspark.plans import models, profiles, responses, scores
from surveyspark.plans.responses import EmptySampleError, SamplePreset


def test_attrition_never_increases_and_matches_sample(spark, sf001):
    stages = responses.attrition_report(spark, sf001).orderBy("stage_order").collect()
    counts = [r["n_rows"] for r in stages]
    assert [r["stage"] for r in stages] == ["loaded", "recoded", "race", "gender", "education",
                                            "immigration", "complete", "final"]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == spark.read.parquet(f"{sf001}/survey_responses.parquet").count()
    sample = responses.analytic_sample(spark, sf001)
    assert sample.count() == counts[-1]
    mean_w = sample.agg(F.avg("weight")).collect()[0][0]
    assert math.isclose(mean_w, 0.979, rel_tol=1e-9)


def test_empty_sample_fails(spark, sf001):
    preset = SamplePreset(race_levels=("nobody",))
    with pytest.raises(EmptySampleError):
        responses.build_sample(spark, sf001, preset, targets_from_data=False)


def test_weights_constant_within_level(spark, sf001):
    for r in responses.weight_audit(spark, sf001).collect():
        assert math.isclose(r["max_weight"], r["mean_weight"], rel_tol=1e-12)


def test_model_tables_are_consistent(spark, sf001):
    coefs = {(r["model"], r["term"]): r for r in models.regression_coefficients(spark, sf001).collect()}
    cov = {(r["model"], r["term_a"], r["term_b"]): r["covariance"]
           for r in models.regression_covariance(spark, sf001).collect()}
    assert len({m for m, _ in coefs}) == 9
    for (m, t), r in coefs.items():
        assert math.isclose(r["se"] ** 2, cov[(m, t, t)], rel_tol=1e-9)
        assert math.isclose(r["p"], math.erfc(abs(r["z"]) / math.sqrt(2)), rel_tol=1e-9)
    sizes = {m: sum(1 for mm, _ in coefs if mm == m) for m in range(1, 10)}
    assert sizes == {1: 2, 2: 11, 3: 19, 4: 5, 5: 14, 6: 3, 7: 12, 8: 5, 9: 14}
    slopes = {(r["model"], r["level"]): r for r in models.group_slopes(spark, sf001).collect()}
    b = coefs[(4, "x")]["estimate"] + coefs[(4, "x*race:Asian")]["estimate"]
    assert math.isclose(slopes[(4, "Asian")]["slope"], b, rel_tol=1e-12)
    assert math.isclose(slopes[(4, "White")]["slope"], coefs[(4, "x")]["estimate"], rel_tol=1e-12)


def test_grid_has_every_cell_in_order(spark, sf001):
    rows = profiles.race_education_grid(spark, sf001).collect()
    assert [(r["race_order"], r["education_order"]) for r in rows] == [
        (i, j) for i in range(1, 7) for j in range(1, 5)]


def test_descriptive_report_writes_race_education_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    report = profiles.descriptive_report(spark, sf001, out_dir=out)
    csv = spark.read.option("header", "true").csv(f"{out}/race_education_csv")
    assert csv.count() == report.filter(F.col("grouping") == "race_education").count()
    assert set(r["grouping"] for r in report.collect()) == {"race", "gender", "education", "race_education"}


def test_wide_preview_is_first_five(spark, sf001):
    wide = scores.task_score_wide(spark, sf001).orderBy("task_id", "task").limit(5).collect()
    assert scores.wide_score_preview(spark, sf001).collect() == wide
