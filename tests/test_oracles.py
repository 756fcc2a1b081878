"""Jobs against the DuckDB statements that state their results."""

import pytest

from surveyspark.plans import awareness, cells, monitoring, profiles, responses, scores
from surveyspark.plans.sql import oracle_queries

JOBS = {
    "race_correlation": profiles.race_correlation,
    "overall_correlation": profiles.overall_correlation,
    "race_familiarity_share": profiles.race_familiarity_share,
    "occupation_correlation": profiles.occupation_correlation,
    "late_responses_by_panel": monitoring.late_responses_by_panel,
    "unscored_task_cells": scores.unscored_task_cells,
    "task_score_wide": scores.task_score_wide,
    "objective_scores": scores.objective_scores,
    "expand_horizons": scores.expand_task_horizons,
    "familiarity_scores": scores.familiarity_scores,
    "coerce_cast": responses.coerce_cast,
    "complete_cases": responses.complete_cases,
    "age_sentinel": responses.age_sentinel,
    "describe_age": responses.describe_age,
    "recode_gender": responses.recode_gender_answers,
    "recode_immigration": responses.recode_immigration_answers,
    "recode_race_collapsed": responses.recode_race_levels,
    "recode_race_detailed": profiles.recode_race_groups,
    "recode_education": profiles.recode_education_levels,
    "keep_declared_levels": responses.declared_levels,
    "poststratify_weights": responses.poststratified_respondents,
    "analytic_sample": responses.analytic_sample,
    "attrition_report": responses.attrition_report,
    "race_level_shares": responses.race_level_shares,
    "weight_audit": responses.weight_audit,
    "score_log_quality": scores.score_log_quality,
    "survey_quarantine": monitoring.survey_quarantine,
    "score_cell_upsert": cells.score_cell_upsert,
    "occupation_horizon_means": scores.occupation_horizon_means,
    "attach_task_scores": scores.attach_task_scores,
    "race_education_correlation": profiles.race_education_correlation,
    "race_education_grid": profiles.race_education_grid,
    "race_education_familiarity_share": profiles.race_education_familiarity_share,
    "familiarity_percent_labels": profiles.familiarity_percent_labels,
    "race_mean_band": profiles.race_mean_band,
    "race_education_mean_band": profiles.race_education_mean_band,
    "standardize_columns": profiles.standardize_columns,
    "figure_tables": profiles.figure_tables,
    "descriptive_report": profiles.descriptive_report,
    "strict_cast": profiles.strict_cast,
    "required_columns": responses.required_columns,
    "wide_score_preview": scores.wide_score_preview,
    "weighted_group_profile": responses.weighted_group_profile,
    "occupation_familiarity_correlation": scores.occupation_familiarity_correlation,
    "occupation_risk_awareness": awareness.occupation_risk_awareness,
}


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)
