"""Physical plans of the jobs, and results that do not depend on partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import regression as R
from surveyspark.operators import stats
from surveyspark.operators.dedup import latest_per_key
from surveyspark.operators.reshape import pivot_first
from surveyspark.plans import awareness, cells, models, monitoring, profiles, responses, scores
from tests.compare import assert_same_rows

# Jobs whose returned DataFrame carries the row-level work.  Scoring and
# workbook ingest are left out: they run user code in Python on purpose.
JOBS = {
    "race_correlation": profiles.race_correlation,
    "occupation_correlation": profiles.occupation_correlation,
    "race_education_grid": profiles.race_education_grid,
    "figure_tables": profiles.figure_tables,
    "standardize_columns": profiles.standardize_columns,
    "strict_cast": profiles.strict_cast,
    "coerce_cast": responses.coerce_cast,
    "keep_declared_levels": responses.declared_levels,
    "poststratify_weights": responses.poststratified_respondents,
    "analytic_sample": responses.analytic_sample,
    "weighted_group_profile": responses.weighted_group_profile,
    "design_matrix": models.design_matrix,
    "task_score_wide": scores.task_score_wide,
    "objective_scores": scores.objective_scores,
    "occupation_score_table": scores.occupation_score_table,
    "occupation_familiarity_correlation": scores.occupation_familiarity_correlation,
    "unscored_task_cells": scores.unscored_task_cells,
    "score_log_quality": scores.score_log_quality,
    "task_prompts": scores.task_prompts,
    "score_extraction": scores.score_extraction,
    "score_cell_upsert": cells.score_cell_upsert,
    "occupation_risk_awareness": awareness.occupation_risk_awareness,
    "latest_response_per_respondent": monitoring.latest_response_per_respondent,
    "late_responses_by_panel": monitoring.late_responses_by_panel,
    "approx_age_quartiles": monitoring.approx_age_quartiles,
    "approx_respondents_per_panel": monitoring.approx_respondents_per_panel,
    "survey_quarantine": monitoring.survey_quarantine,
}

PYTHON_NODES = ("Python", "Pandas", "InArrow")


def plan_nodes(node):
    out, stack = [], [node]
    while stack:
        n = stack.pop()
        out.append(n)
        kids = n.children()
        stack.extend(kids.apply(i) for i in range(kids.size()))
    return out


def name(node) -> str:
    return node.getClass().getSimpleName()


def aggregated_below(node) -> bool:
    """Every path from ``node`` down to a leaf passes an aggregate first."""
    kids = node.children()
    if kids.size() == 0:
        return False
    for i in range(kids.size()):
        kid = kids.apply(i)
        if "Aggregate" not in name(kid) and not aggregated_below(kid):
            return False
    return True


@pytest.mark.parametrize("job", sorted(JOBS))
def test_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, sf0001, job):
    df = JOBS[job](spark, sf0001)
    plan = df._jdf.queryExecution().sparkPlan()
    nodes = plan_nodes(plan)
    python = [name(n) for n in nodes if any(p in name(n) for p in PYTHON_NODES)]
    assert not python, python
    for n in nodes:
        if name(n) == "WindowExec" and n.partitionSpec().isEmpty():
            assert aggregated_below(n), f"{job}: an unpartitioned window over row-level data"


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    levels = ["a", "b", "c", None]
    rows = [(int(i % 97), levels[int(rng.integers(0, 4))], float(rng.normal()),
             float(rng.normal()) if i % 11 else None, float(rng.uniform(0.5, 2.0)), int(rng.integers(0, 5)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k long, g string, x double, y double, w double, t int")
    outs = []
    for parts in (1, 4, 13):
        src = df.repartition(parts)
        outs.append([
            stats.group_correlation(src, ["g"], "x", "y", pairwise=True).toPandas(),
            stats.weighted_factor_profiles(src, {"g": ("a", "b", "c")}, "x", "y", "w").toPandas(),
            latest_per_key(src, ["k"], ["t"]).toPandas(),
            pivot_first(src.withColumn("h", F.concat(F.lit("h"), (F.col("t") % 2).cast("string")))
                        .withColumn("v", F.col("x").cast("string")),
                        ["k"], "h", ["h0", "h1"], "v", ["t", "x"]).toPandas(),
        ])
    for other in outs[1:]:
        for a, b in zip(outs[0], other):
            assert_same_rows(a, b, rel=1e-9, abs_tol=1e-9)


def test_fit_does_not_depend_on_shuffle_partitions(spark, sf0001):
    sample = responses.build_sample(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    fits = []
    try:
        for parts in ("1", "8", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            fits.append(R.fit_models(sample.repartition(int(parts)), models.MODELS, models.WEIGHT))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for other in fits[1:]:
        for m, fit in fits[0].items():
            assert np.allclose(fit.beta, other[m].beta, rtol=1e-10, atol=1e-12)
            assert np.allclose(fit.cov, other[m].cov, rtol=1e-9, atol=1e-14)
    assert all(math.isfinite(v) for fit in fits[0].values() for v in fit.beta)


def test_plan_checks_catch_python_and_global_windows(spark):
    from pyspark.sql import Window
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    udf_plan = df.select(F.udf(lambda v: v + 1, "long")("v"))._jdf.queryExecution().sparkPlan()
    assert any("Python" in name(n) for n in plan_nodes(udf_plan))
    global_window = df.select(F.lag("v").over(Window.orderBy("id")))
    windows = [n for n in plan_nodes(global_window._jdf.queryExecution().sparkPlan())
               if name(n) == "WindowExec"]
    assert windows and not aggregated_below(windows[0])
    over_groups = df.groupBy((F.col("id") % 3).alias("b")).agg(F.sum("v").alias("s")).select(
        F.lag("s").over(Window.orderBy("b")))
    windows = [n for n in plan_nodes(over_groups._jdf.queryExecution().sparkPlan())
               if name(n) == "WindowExec"]
    assert windows and aggregated_below(windows[0])
