"""Descriptive-survey jobs: recoding, group correlations, bands, shares, reports.

The descriptive survey (``survey_profiles``) holds numeric ratings, race
and education codes, a gender answer and a familiarity-with-AI score.
Groups use the study's six-level race and four-level education labels,
with missing race counted as White and missing education as the top level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import cast_strict_typed, nan_to_null
from surveyspark.functions.recode import recode_education, recode_race_detailed
from surveyspark.functions.text import format_percent
from surveyspark.operators import stats
from surveyspark.operators.columns import rename_columns, standardize
from surveyspark.operators.ordering import order_by_levels
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table, write_table

PROFILES = "survey_profiles"


def load_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILES)


def labelled_profiles(df: DataFrame) -> DataFrame:
    """Ratings with NaN as NULL, six-level race and four-level education (preset labels)."""
    df = rename_columns(df, {"familarity": "familiarity"})
    labels = {
        "objective": nan_to_null("objective"),
        "subjective": nan_to_null("subjective"),
        "familiarity": nan_to_null("familiarity"),
        "race": recode_race_detailed("race", missing=presets.RACE_DEFAULT),
        "education": recode_education("education", missing=presets.EDUCATION_TOP),
    }
    return df.withColumns({k: v for k, v in labels.items() if k in df.columns})


# Raw columns each labelled column is made from.
_SOURCES = {"familiarity": "familarity"}


def _profiles(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Labelled profile columns, projected at the scan."""
    raw = load_profiles(spark, root)
    if cols:
        raw = raw.select(*[_SOURCES.get(c, c) for c in cols])
    df = labelled_profiles(raw)
    return df.select(*cols) if cols else df


def race_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely perceived risk tracks assessed risk in each race group."""
    df = _profiles(spark, root, "race", "objective", "subjective")
    return stats.group_correlation(df, ["race"], "objective", "subjective").select(
        "race", "n", "r", "se", "lower", "upper")


def overall_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The correlation over all respondents: the line groups are compared with."""
    df = _profiles(spark, root, "objective", "subjective")
    return stats.overall_correlation(df, "objective", "subjective").select(
        "n", "r", "se", "lower", "upper")


def race_education_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation by education within each race group."""
    df = _profiles(spark, root, "race", "education", "objective", "subjective")
    return stats.stratified_correlation(
        df, "race", presets.RACE_DETAILED_LEVELS, "education", "objective", "subjective"
    ).select("race", "education", "n", "r", "se", "lower", "upper")


def occupation_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per-occupation rating profile and correlation; NULL codes are dropped.

    A code holding a large share of rows costs only one partial aggregate
    per partition, so the hot key does not land in one task.
    """
    df = _profiles(spark, root, "occupation_code", "objective", "subjective")
    return stats.group_profile(df, ["occupation_code"], "objective", "subjective").select(
        "occupation_code", "n", "mean_objective", "sd_objective",
        "mean_subjective", "sd_subjective", "r", "se")


def _z_profiles(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    df = _profiles(spark, root, *keys, "objective", "subjective")
    return standardize(df, ["objective", "subjective"]).drop("objective", "subjective")


def _mean_bands(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean bands of both standardized ratings, one aggregate, unpivoted after."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *stats.mean_band_aggs("objective_z", "o_"), *stats.mean_band_aggs("subjective_z", "s_"))
    rows = F.explode(F.array(
        F.struct(F.lit("objective_z").alias("variable"), F.col("o_mean").alias("mean"),
                 F.col("o_sd").alias("sd")),
        F.struct(F.lit("subjective_z").alias("variable"), F.col("s_mean").alias("mean"),
                 F.col("s_sd").alias("sd"))))
    out = agg.select(*keys, "n", rows.alias("v")).select(*keys, "v.variable", "n", "v.mean", "v.sd")
    return out.withColumns({"lower": F.col("mean") - F.col("sd"),
                            "upper": F.col("mean") + F.col("sd")})


def race_mean_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean standardized ratings per race with a one-SD band."""
    return _mean_bands(_z_profiles(spark, root, "race"), ["race"]).select(
        "race", "variable", "n", "mean", "sd", "lower", "upper")


def race_education_mean_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean standardized ratings by education within each race group."""
    return _mean_bands(_z_profiles(spark, root, "race", "education"), ["race", "education"]).select(
        "race", "education", "variable", "n", "mean", "sd", "lower", "upper")


def race_familiarity_share(spark: SparkSession, root: str) -> DataFrame:
    """Share familiar with AI (score above 4) per race group."""
    df = _profiles(spark, root, "race", "familiarity")
    return stats.group_share_above(df, ["race"], "familiarity", presets.FAMILIAR_THRESHOLD)


def race_education_familiarity_share(spark: SparkSession, root: str) -> DataFrame:
    """Share familiar with AI by education within each race group."""
    df = _profiles(spark, root, "race", "education", "familiarity")
    return stats.stratified_share_above(df, "race", presets.RACE_DETAILED_LEVELS, "education",
                                        "familiarity", presets.FAMILIAR_THRESHOLD)


def familiarity_percent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each race group's familiar-with-AI share as a one-decimal percentage label."""
    shares = race_familiarity_share(spark, root)
    return shares.select("race", "share", format_percent("share").alias("label"))


def race_education_grid(spark: SparkSession, root: str) -> DataFrame:
    """The full race by education correlation grid in declared order; empty cells kept."""
    cells = race_education_correlation(spark, root).select("race", "education", "n", "r", "se")
    grid = order_by_levels(cells, {"race": presets.RACE_DETAILED_LEVELS,
                                   "education": presets.EDUCATION_LEVELS})
    return grid.select("race_order", "education_order", "race", "education",
                       F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r", "se")


def standardize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of both ratings over the whole table."""
    df = load_profiles(spark, root).select("respondent_id", "objective", "subjective")
    return standardize(df, ["objective", "subjective"]).select(
        "respondent_id", "objective_z", "subjective_z")


def strict_cast(spark: SparkSession, root: str) -> DataFrame:
    """Ratings as doubles where malformed text fails the job; NaN becomes NULL."""
    df = load_profiles(spark, root)
    types = dict(df.dtypes)
    return df.select(
        "respondent_id",
        *[cast_strict_typed(c, types[c] == "string").alias(c) for c in ("objective", "subjective")])


def recode_education_levels(spark: SparkSession, root: str) -> DataFrame:
    """Education of the respondent and both parents as labelled levels."""
    df = load_profiles(spark, root)
    return df.select(
        "respondent_id",
        recode_education("education").alias("education"),
        recode_education("education", missing=presets.EDUCATION_TOP).alias("education_preset"),
        recode_education("education_mother").alias("education_mother"),
        recode_education("education_father").alias("education_father"))


def recode_race_groups(spark: SparkSession, root: str) -> DataFrame:
    """Race codes as six labelled groups, with and without the White fall-through."""
    df = load_profiles(spark, root)
    return df.select(
        "respondent_id",
        recode_race_detailed("race").alias("race"),
        recode_race_detailed("race", missing=presets.RACE_DEFAULT).alias("race_preset"))


# Canonical names of the descriptive survey's raw columns.  The last entry
# names a column that the export may lack; it is ignored when absent.
PROFILE_RENAMES = {
    "familarity": "familiarity",
    "objective": "self_objective",
    "subjective": "self_subjective",
    "Self-Objective": "self_objective_raw",
}


def canonical_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw descriptive-survey columns under canonical names."""
    return rename_columns(load_profiles(spark, root), PROFILE_RENAMES)


# Grouping sets of the descriptive report and the label of each.  Bit i of
# Spark's grouping_id is set when the i-th of (race, gender, education) is
# not grouped.
REPORT_GROUPINGS = {3: "race", 5: "gender", 6: "education", 2: "race_education"}


def descriptive_table(df: DataFrame) -> DataFrame:
    """Group profiles under four grouping sets in one aggregate.

    The race, gender (raw answer), education and race by education groups
    share one scan and one shuffle.  A NULL gender is dropped from the
    gender grouping only.
    """
    agg = df.groupingSets(
        [["race"], ["gender"], ["education"], ["race", "education"]],
        "race", "gender", "education",
    ).agg(
        F.grouping_id().alias("__gid"),
        *stats.correlation_aggs("objective", "subjective"),
        F.avg("objective").alias("mean_objective"), F.stddev_samp("objective").alias("sd_objective"),
        F.avg("subjective").alias("mean_subjective"), F.stddev_samp("subjective").alias("sd_subjective"),
    )
    label = None
    for gid, name in REPORT_GROUPINGS.items():
        cond = F.col("__gid") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    agg = agg.withColumn("grouping", label)
    agg = agg.filter(~((F.col("grouping") == "gender") & F.col("gender").isNull()))
    out = stats.finish_correlation(agg, band=False)
    return out.select("grouping", "race", "gender", "education", "n", "mean_objective",
                      "sd_objective", "mean_subjective", "sd_subjective", "r", "se")


def descriptive_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profiles under four groupings; the race by education rows are saved as CSV."""
    df = _profiles(spark, root, "race", "gender", "education", "objective", "subjective")
    base = out_dir or new_work_dir(spark, "descriptive_report")
    report = materialize(descriptive_table(df), f"{base}/report")
    write_table(report.filter(F.col("grouping") == "race_education")
                .drop("grouping", "gender").coalesce(1), f"{base}/race_education_csv", fmt="csv")
    return report


def figure_tables(spark: SparkSession, root: str) -> DataFrame:
    """The numbers behind the report figures as one tidy table.

    Ratings are standardized over all rows first.  One rollup over race and
    education yields every group; only the correlation keeps the grand total.
    """
    df = _profiles(spark, root, "race", "education", "objective", "subjective", "familiarity")
    df = standardize(df, ["objective", "subjective"])
    agg = df.rollup("race", "education").agg(
        F.grouping_id().alias("__gid"),
        *stats.correlation_aggs("objective", "subjective"),
        stats.share_above("familiarity", presets.FAMILIAR_THRESHOLD).alias("share"),
        *stats.mean_band_aggs("objective_z", "o_"), *stats.mean_band_aggs("subjective_z", "s_"),
    )
    agg = stats.finish_correlation(agg.withColumn("gid", F.col("__gid")), band=True)
    figs = F.array(
        F.struct(F.lit("correlation").alias("figure"), F.col("r").alias("estimate"),
                 F.col("lower").alias("lower"), F.col("upper").alias("upper")),
        F.struct(F.lit("familiar_share").alias("figure"), F.col("share").alias("estimate"),
                 F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")),
        F.struct(F.lit("objective_z_mean").alias("figure"), F.col("o_mean").alias("estimate"),
                 (F.col("o_mean") - F.col("o_sd")).alias("lower"),
                 (F.col("o_mean") + F.col("o_sd")).alias("upper")),
        F.struct(F.lit("subjective_z_mean").alias("figure"), F.col("s_mean").alias("estimate"),
                 (F.col("s_mean") - F.col("s_sd")).alias("lower"),
                 (F.col("s_mean") + F.col("s_sd")).alias("upper")),
    )
    rows = agg.select("race", "education", "n", "gid", F.explode(figs).alias("f"))
    rows = rows.filter((F.col("gid") != 3) | (F.col("f.figure") == "correlation"))
    return rows.select("f.figure", "race", "education", "n", "f.estimate", "f.lower", "f.upper")
