"""The study's nine weighted models and the tables derived from their fits.

The response is the standardized subjective rating and ``x`` the
standardized objective rating.  Every model has an intercept, race
post-stratification weights and HC1 errors.  "Controls" are standardized
age and treatment indicators of immigration, race, gender and education.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.distributions import normal_two_sided_p
from surveyspark.functions.recode import recode_education, recode_gender, recode_race_collapsed
from surveyspark.functions.text import format_test
from surveyspark.operators import regression as R
from surveyspark.operators.columns import standardize
from surveyspark.operators.design import (
    Factor,
    ModelSpec,
    column_name,
    intercept,
    interaction,
    numeric,
    product,
    treatment,
)
from surveyspark.operators.ordinal import fit_ordered
from surveyspark.operators.weights import poststratify, target_shares
from surveyspark.plans.responses import INPUT_ORDER, TARGETS, study_sample
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table

X, Y, AGE, WEIGHT = "objective_z", "subjective_z", "age_z", "weight"

# The sample's numeric columns are standardized.
STANDARD = {c: (0.0, 1.0) for c in (X, Y, AGE)}

RACE = Factor("race", presets.RACE_LEVELS, presets.RACE_BASELINE)
GENDER = Factor("gender", presets.GENDER_LEVELS, presets.GENDER_BASELINE)
EDUCATION = Factor("education", presets.EDUCATION_LEVELS, presets.EDUCATION_BASELINE)
IMMIGRATION = Factor("immigration", presets.IMMIGRATION_LEVELS, presets.IMMIGRATION_BASELINE)

_I = [intercept()]
_X = [numeric(X, "x")]
CONTROLS = [numeric(AGE), *treatment(IMMIGRATION), *treatment(RACE), *treatment(GENDER),
            *treatment(EDUCATION)]
X_RACE = interaction(X, "x", RACE)
X_GENDER = interaction(X, "x", GENDER)
X_EDUCATION = interaction(X, "x", EDUCATION)
X_AGE = [product((X, AGE), "x*age_z")]


def _spec(model: int, *parts) -> ModelSpec:
    return ModelSpec(model, Y, tuple(t for part in parts for t in part))


MODELS = [
    _spec(1, _I, _X),
    _spec(2, _I, _X, CONTROLS),
    _spec(3, _I, _X, CONTROLS, X_RACE, X_GENDER, X_EDUCATION, X_AGE),
    _spec(4, _I, _X, X_RACE),
    _spec(5, _I, _X, CONTROLS, X_RACE),
    _spec(6, _I, _X, X_GENDER),
    _spec(7, _I, _X, CONTROLS, X_GENDER),
    _spec(8, _I, _X, X_EDUCATION),
    _spec(9, _I, _X, CONTROLS, X_EDUCATION),
]

# Interaction tests: model -> (factor, adjusted).  Each pair compares the
# unadjusted and the adjusted model of one factor.
TESTS = {4: (RACE, False), 5: (RACE, True), 6: (GENDER, False), 7: (GENDER, True),
         8: (EDUCATION, False), 9: (EDUCATION, True)}


def _py(rows: list[tuple]) -> list[tuple]:
    """Plain Python values (numpy scalars and NaN become float and NULL)."""
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, np.generic):
                v = v.item()
            if isinstance(v, float) and math.isnan(v):
                v = None
            vals.append(v)
        out.append(tuple(vals))
    return out


def fit_study(spark: SparkSession, root: str, carry: Sequence[str] = ()) -> tuple[DataFrame, dict[int, R.Fit]]:
    """The analytic sample and the nine fits on it."""
    sample = study_sample(spark, root, carry)
    return sample, R.fit_models(sample, MODELS, WEIGHT, scales=STANDARD)


def regression_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Estimate, robust se, z, p and 95% interval of every term of the nine models."""
    _, fits = fit_study(spark, root)
    rows = [r for m in sorted(fits) for r in R.coefficient_rows(fits[m], presets.COEF_Z)]
    return spark.createDataFrame(_py(rows), "model int, term string, estimate double, se double, "
                                       "z double, p double, lower double, upper double")


def regression_covariance(spark: SparkSession, root: str) -> DataFrame:
    """The HC1 covariance matrix of each model, one row per ordered pair of terms."""
    _, fits = fit_study(spark, root)
    rows = [r for m in sorted(fits) for r in R.covariance_rows(fits[m])]
    return spark.createDataFrame(_py(rows), "model int, term_a string, term_b string, covariance double")


def fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, R-squared, robust overall F, likelihood and information criteria per model."""
    _, fits = fit_study(spark, root)
    rows = [R.fit_statistic_row(fits[m]) for m in sorted(fits)]
    return spark.createDataFrame(
        _py(rows), "model int, n long, df_model long, df_resid long, r2 double, adj_r2 double, "
              "f_stat double, p_f double, loglik double, aic double, bic double")


def residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and omnibus tests of sqrt(w) e; condition number of G."""
    _, fits = fit_study(spark, root)
    rows = [R.residual_diagnostic_row(fits[m]) for m in sorted(fits)]
    return spark.createDataFrame(
        _py(rows), "model int, skew double, kurtosis double, jarque_bera double, p_jb double, "
              "omnibus double, p_omnibus double, condition_number double")


def durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson of each model's weighted residuals in input order (file, then row)."""
    sample, fits = fit_study(spark, root, INPUT_ORDER)
    dw = R.durbin_watson(sample, fits, WEIGHT, INPUT_ORDER)
    return spark.createDataFrame(_py([(m, dw[m]) for m in sorted(dw)]), "model int, durbin_watson double")


def _tests(fits: dict[int, R.Fit]) -> list[tuple]:
    rows = []
    for model, (factor, adjusted) in TESTS.items():
        terms = [f"x*{factor.name}:{lv}" for lv in factor.contrasts()]
        f, q, d, p = R.wald_test(fits[model], terms)
        rows.append((model, factor.name, adjusted, f, q, d, p))
    return rows


WALD_SCHEMA = ("model int, factor string, adjusted boolean, f double, df_num long, "
               "df_denom long, p double")


def wald_tests(spark: SparkSession, root: str) -> DataFrame:
    """Joint robust tests that x's interaction with race, gender or education is zero."""
    _, fits = fit_study(spark, root)
    return spark.createDataFrame(_py(_tests(fits)), WALD_SCHEMA)


def wald_test_labels(spark: SparkSession, root: str) -> DataFrame:
    """A legend line per interaction test, e.g. ``Adjusted: F(3, 120) = 4.20, p = 0.007``."""
    tests = wald_tests(spark, root)
    prefix = F.when(F.col("adjusted"), F.lit("Adjusted")).otherwise(F.lit("Unadjusted"))
    return tests.select("model", format_test(prefix, "f", "df_num", "df_denom", "p").alias("label"))


def _slopes(fits: dict[int, R.Fit]) -> list[tuple]:
    rows = []
    for model, (factor, _) in TESTS.items():
        for lv, slope, se, lo, hi in R.group_slopes(fits[model], "x", factor, presets.SLOPE_Z):
            rows.append((model, factor.name, lv, slope, se, lo, hi))
    return rows


def group_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Slope of the subjective on the objective rating per level, from models 4 to 9."""
    _, fits = fit_study(spark, root)
    return spark.createDataFrame(_py(_slopes(fits)), "model int, factor string, level string, "
                                                "slope double, se double, lower double, upper double")


ADJUSTMENT_SCHEMA = ("factor string, adjusted boolean, level string, slope double, se double, lower double, "
                     "upper double, f double, df_num long, df_denom long, p double")


def adjustment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Group slopes and interaction tests without and with controls, side by side."""
    rows = R.compare_adjustment(study_sample(spark, root), Y, X, (RACE, GENDER, EDUCATION), CONTROLS, WEIGHT,
                                presets.SLOPE_Z, STANDARD)
    return spark.createDataFrame(_py(rows), ADJUSTMENT_SCHEMA)


def weighted_regression_by_panel(spark: SparkSession, root: str) -> DataFrame:
    """Slope on the objective rating in the nine models, fitted to each recruiting panel's rows.

    Shows whether the awareness estimate depends on the channel.  A slope that
    a panel's rows do not determine is NULL.
    """
    def rows(panel: str, fits: dict[int, R.Fit]) -> list[tuple]:
        out = []
        for m, fit in fits.items():
            slope, se = _determined(fit, "x")
            half = presets.COEF_Z * se
            out.append((panel, m, fit.n, slope, se, slope - half, slope + half))
        return _py(out)

    return R.fit_groups(study_sample(spark, root, ("panel",)), MODELS, WEIGHT, "panel", rows,
                        "panel string, model int, n long, slope double, se double, lower double, upper double", STANDARD)


def _determined(fit: R.Fit, *terms: str) -> tuple[float, float]:
    """Sum of coefficients and its robust se; NaN if the rows do not determine one of them."""
    if not all(fit.determined[fit.index(t)] for t in terms):
        return math.nan, math.nan
    return R.combine_terms(fit, *terms)


def occupation_influence(spark: SparkSession, root: str) -> DataFrame:
    """The adjusted slope of each race level without each occupation in turn, next to that of all rows.

    Shows whether a group's awareness estimate hangs on one occupation.  Rows without
    an occupation belong to every fit.  A slope that the rows do not determine is NULL.
    """
    adjusted = [m for m in MODELS if m.model == 5]
    terms = {lv: ["x"] if lv == RACE.baseline else ["x", f"x*race:{lv}"] for lv in RACE.levels}
    sample = materialize(study_sample(spark, root, ("occupation_code",)), new_work_dir(spark, "occupation_sample"))
    whole = R.fit_models(sample, adjusted, WEIGHT, scales=STANDARD)[5]
    slopes = {lv: _determined(whole, *t)[0] for lv, t in terms.items()}

    def rows(code: str, fits: dict[int, R.Fit]) -> list[tuple]:
        fit = fits[5]
        return _py([(code, lv, whole.n - fit.n, _determined(fit, *t)[0], slopes[lv]) for lv, t in terms.items()])

    return R.fit_groups(sample, adjusted, WEIGHT, "occupation_code", rows,
                        "occupation_code string, race string, left_out long, slope double, slope_all double",
                        STANDARD, leave_out=True)


#: Parts of the gap in perceived risk, by the terms that make them up.
GAP_PARTS = {"objective": _X, "age": [numeric(AGE)], "immigration": treatment(IMMIGRATION), "gender": treatment(GENDER),
             "education": treatment(EDUCATION)}


def perception_gap_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """How far each race group's perceived risk differs from that of White respondents, and why.

    Each part is the difference in mean characteristics, valued by the coefficients of
    the White respondents; the rest of the gap is unexplained.  The parts are NULL if
    those respondents do not determine every coefficient.
    """
    sample = materialize(study_sample(spark, root), new_work_dir(spark, "gap_sample"))
    terms = [t for part in GAP_PARTS.values() for t in part]
    spec = ModelSpec(1, Y, (*_I, *terms))
    fit = R.fit_models(sample.where(F.col("race") == RACE.baseline), [spec], WEIGHT, scales=STANDARD)[1]
    means = {r["race"]: r for r in sample.groupBy("race").agg(
        F.avg(Y).alias("y"), *[F.avg(t.expr()).alias(t.name) for t in terms]).collect()}
    white, rows = means[RACE.baseline], []
    for level in RACE.contrasts():
        own = means[level]
        gap = own["y"] - white["y"]
        parts = {name: sum(fit.beta[fit.index(t.name)] * (own[t.name] - white[t.name]) for t in part)
                 for name, part in GAP_PARTS.items()}
        parts["unexplained"] = gap - sum(parts.values())
        rows += [(level, name, gap, value if fit.determined.all() else None) for name, value in parts.items()]
    return spark.createDataFrame(_py(rows), "race string, factor string, gap double, contribution double")


def ordered_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """The adjusted race model with perceived risk as an ordered answer from 1 to 7.

    Shows whether differences in awareness rest on treating the scale's steps as equal.
    """
    terms = [t for m in MODELS if m.model == 5 for t in m.terms if t.name != "intercept"]
    sample = study_sample(spark, root, ("subjective",)).where("subjective BETWEEN 1 AND 7 AND subjective = floor(subjective)")
    rows = materialize(sample.select("subjective", WEIGHT, *[t.expr().alias(t.name) for t in terms]), new_work_dir(spark, "ordered"))
    fit = fit_ordered(rows, "subjective", [t.name for t in terms], WEIGHT)
    out = [(name, b, se, b / se, normal_two_sided_p(b / se)) for name, b, se in zip(fit.names, fit.estimate, fit.se())]
    return spark.createDataFrame(_py(out), "term string, estimate double, se double, z double, p double")


PARENTS = tuple(Factor(f"education_{p}", presets.EDUCATION_LEVELS, presets.EDUCATION_BASELINE, p)
                for p in ("mother", "father"))


def parental_education_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Slopes by mother's and by father's education, without and with demographic controls."""
    labels = {"race": recode_race_collapsed("race"), "gender": recode_gender("gender"),
              **{c: recode_education(c) for c in ("education", *(p.column for p in PARENTS))}}
    people = read_table(spark, root, "survey_profiles").select(
        "objective", "subjective", *[c.alias(name) for name, c in labels.items()]).dropna()
    people = standardize(people, ["objective", "subjective"]).dropna()
    people = poststratify(people, "race", target_shares(read_table(spark, root, TARGETS), "race"), WEIGHT)
    controls = [*treatment(RACE), *treatment(GENDER), *treatment(EDUCATION)]
    rows = R.compare_adjustment(people, Y, X, PARENTS, controls, WEIGHT, presets.SLOPE_Z, STANDARD)
    return spark.createDataFrame(_py(rows), ADJUSTMENT_SCHEMA).withColumnRenamed("factor", "parent").select(
        "parent", "adjusted", "level", "slope", "se", "lower", "upper", "f", "df_num", "df_denom", "p")


# Column order of the row-level design of the fullest model.
DESIGN_ORDER = ("intercept", "x", "age_z", "immigration:Immigrant", "race:Asian",
                "race:Black or African American", "race:Hispanic or Latino", "gender:Female",
                "education:Some college or associate degree", "education:Bachelor's degree",
                "education:Master's degree or higher", "x*race:Asian",
                "x*race:Black or African American", "x*race:Hispanic or Latino",
                "x*gender:Female", "x*education:Some college or associate degree",
                "x*education:Bachelor's degree", "x*education:Master's degree or higher",
                "x*age_z")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Row-level design of model 3 for every analytic-sample row, with y and weight."""
    sample = study_sample(spark, root)
    terms = {t.name: t for t in MODELS[2].terms}
    cols = [terms[name].expr().alias(column_name(name)) for name in DESIGN_ORDER]
    return sample.select("respondent_id", F.col(Y).alias("y"), WEIGHT, *cols)
