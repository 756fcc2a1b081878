"""Regression-survey jobs: coercion, recoding, filters, the analytic sample.

``survey_responses`` holds raw text ratings and answers.  The analytic
sample is its weighted complete-case subset with standardized ratings and
age, shared by every regression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from surveyspark import presets
from surveyspark.functions.casts import cast_coerce, null_sentinel
from surveyspark.functions.recode import (
    recode_education,
    recode_gender,
    recode_immigration,
    recode_race_collapsed,
)
from surveyspark.operators.columns import (
    drop_incomplete,
    keep_levels,
    rename_columns,
    require_columns,
    select_required,
)
from surveyspark.operators.raking import rake
from surveyspark.operators.weights import (
    WeightingError,
    audit_weights,
    declared_targets,
    poststratify,
    poststratify_weights,
    target_shares,
    weight_column,
)
from surveyspark.session import new_work_dir
from surveyspark.sources.csv import read_csv
from surveyspark.sources.tables import materialize, read_table

RESPONSES = "survey_responses"
PROFILES = "survey_profiles"
TARGETS = "population_targets"

# Columns the regression survey must have, in the order they are projected.
REQUIRED_COLUMNS = ("objective", "subjective", "race", "education", "gender", "age",
                    "immigration_status")


class EmptySampleError(ValueError):
    """No respondent survives the cleaning filters."""


@dataclass(frozen=True)
class SamplePreset:
    """Levels, targets and switches of the analytic sample."""

    race_levels: tuple = presets.RACE_LEVELS
    gender_levels: tuple = presets.GENDER_LEVELS
    education_levels: tuple = presets.EDUCATION_LEVELS
    immigration_levels: tuple = presets.IMMIGRATION_LEVELS
    age_zero_missing: bool = True
    targets: dict = field(default_factory=lambda: dict(presets.RACE_TARGETS))


STUDY = SamplePreset()


def load_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESPONSES)


def coerced(df: DataFrame, age_zero_missing: bool = True) -> DataFrame:
    """Numeric ratings and age from raw text; age 0 is missing when switched on."""
    return df.withColumns({
        "objective": cast_coerce("objective"),
        "subjective": cast_coerce("subjective"),
        "age": null_sentinel(cast_coerce("age"), presets.AGE_MISSING_VALUE, age_zero_missing),
    })


def recoded(df: DataFrame) -> DataFrame:
    """Collapsed race, gender, education and immigration labels."""
    return df.withColumns({
        "race": recode_race_collapsed("race"),
        "gender": recode_gender("gender"),
        "education": recode_education("education"),
        "immigration": recode_immigration("immigration_status"),
    })


# Columns that give each response's place in the input: its file and its
# row index within that file.
INPUT_ORDER = ("source_file", "source_row")


def with_input_order(df: DataFrame) -> DataFrame:
    """Add ``INPUT_ORDER`` to a scan of Parquet files.

    The position is the file path and the row index within the file, so the
    order does not depend on how the files are split into tasks.
    """
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row"))


def cleaned(df: DataFrame, preset: SamplePreset = STUDY, carry: Sequence[str] = ()) -> DataFrame:
    """Coerced and recoded responses, with the ``carry`` columns as they are.

    Callers write or aggregate the result; filters go on the written table,
    where they reach the Parquet scan instead of re-running the parsing.
    """
    require_columns(df.columns, ["respondent_id", *REQUIRED_COLUMNS, *carry], RESPONSES)
    names = dict.fromkeys(["respondent_id", *REQUIRED_COLUMNS, *carry])
    return recoded(coerced(df.select(*names), preset.age_zero_missing))


def level_filters(preset: SamplePreset = STUDY) -> list[tuple[str, F.Column]]:
    """The cleaning stages in order, each with its own predicate."""
    return [
        ("race", F.col("race").isin(*preset.race_levels)),
        ("gender", F.col("gender").isin(*preset.gender_levels)),
        ("education", F.col("education").isin(*preset.education_levels)),
        ("immigration", F.col("immigration").isin(*preset.immigration_levels)),
        ("complete", F.col("objective").isNotNull() & F.col("subjective").isNotNull()
         & F.col("age").isNotNull()),
    ]


def complete_case(df: DataFrame, preset: SamplePreset = STUDY) -> DataFrame:
    """Rows that pass every level filter and have both ratings and age."""
    cond = None
    for _, c in level_filters(preset):
        cond = c if cond is None else cond & c
    return df.filter(cond)


@dataclass(frozen=True)
class SampleSummary:
    """The small summary that turns complete cases into the analytic sample."""

    n: int
    level_counts: dict
    means: dict
    sds: dict

    def degenerate(self) -> bool:
        return any(sd is None or sd == 0 for sd in self.sds.values())


STANDARDIZED = ("objective", "subjective", "age")


def summarize(complete: DataFrame) -> SampleSummary:
    """One rollup over race gives the level counts and the global means and SDs.

    At most one row per race level plus the total reaches the Spark driver.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")]
    for c in STANDARDIZED:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    rows = complete.rollup("race").agg(*aggs).collect()
    total = [r for r in rows if r["gid"] == 1]
    n = int(total[0]["n"]) if total else 0
    counts = {r["race"]: int(r["n"]) for r in rows if r["gid"] == 0}
    means = {c: (total[0][f"mean_{c}"] if total else None) for c in STANDARDIZED}
    sds = {c: (total[0][f"sd_{c}"] if total else None) for c in STANDARDIZED}
    return SampleSummary(n, counts, means, sds)


def weighted_sample(complete: DataFrame, summary: SampleSummary,
                    preset: SamplePreset = STUDY) -> DataFrame:
    """Standardize with the summary's literals, then weight by race.

    A zero or undefined SD makes that z column NULL, which drops every row,
    and weighting then fails because the target levels have no rows.
    """
    if summary.n == 0:
        raise EmptySampleError("no respondent is left after the cleaning filters")
    z = {}
    for c in STANDARDIZED:
        sd, mean = summary.sds[c], summary.means[c]
        z[f"{c}_z"] = ((F.col(c) - F.lit(mean)) / F.lit(sd)) if sd else F.lit(None).cast("double")
    out = complete.withColumns(z)
    counts = summary.level_counts
    if summary.degenerate():
        out = out.filter(F.lit(False))
        counts = {}
    weights = poststratify_weights(counts, preset.targets)
    return out.withColumn("weight", weight_column("race", weights))


SAMPLE_COLUMNS = ("respondent_id", "race", "gender", "education", "immigration",
                  "objective_z", "subjective_z", "age_z", "weight")


def prepare_sample(responses: DataFrame, preset: SamplePreset = STUDY, columns: Mapping[str, str] | None = None,
                   carry: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """The analytic sample of any table of raw responses.

    ``columns`` maps the table's headings to the declared names and ``carry``
    names further columns to keep (a rating or age as the number it was read as);
    others are ignored.  Steps: check the
    required columns, coerce, null age 0, recode, keep declared levels, drop
    incomplete rows, fail if none remain, standardize, weight by race, audit
    the weights.  The raw responses are parsed once, into a cleaned table at
    ``path``; the sample is a filter and projection of that table, which
    reach the Parquet scan.
    """
    spark = responses.sparkSession
    parsed = cleaned(rename_columns(responses, columns or {}), preset, carry).select(*dict.fromkeys(
        ["respondent_id", "race", "gender", "education", "immigration", *STANDARDIZED, *carry]))
    complete = complete_case(materialize(parsed, path or new_work_dir(spark, "cleaned_responses")), preset)
    summary = summarize(complete)
    sample = weighted_sample(complete, summary, preset)
    check_weights(summary, preset)
    return sample.select(*SAMPLE_COLUMNS, *carry)


def with_population_targets(targets: DataFrame, preset: SamplePreset = STUDY) -> SamplePreset:
    """``preset`` with the race shares of a population targets table."""
    return replace(preset, targets=declared_targets(target_shares(targets, "race"), preset.race_levels))


def study_sample(spark: SparkSession, root: str, carry: Sequence[str] = (), preset: SamplePreset = STUDY,
                 targets_from_data: bool = True) -> DataFrame:
    """The analytic sample of a data folder's responses, weighted to its population targets."""
    if targets_from_data:
        preset = with_population_targets(read_table(spark, root, TARGETS), preset)
    responses = load_responses(spark, root)
    return prepare_sample(with_input_order(responses) if set(INPUT_ORDER) & set(carry) else responses, preset, carry=carry)


# Types that the cleaning steps expect of each column; ratings and answers stay text.
RESPONSE_TYPES = {"respondent_id": LongType(), "race": DoubleType(), "education": DoubleType()}


def sample_from_csv(spark: SparkSession, path: str, headings: Mapping[str, str] | None = None,
                    carry: Sequence[str] = (), preset: SamplePreset = STUDY, out_path: str | None = None) -> DataFrame:
    """The analytic sample of a raw CSV export, written as a table.

    ``headings`` maps the export's headings to the declared names and ``carry`` names
    further columns to keep as text.  Columns are matched by heading in every file, so
    their order and extra columns may differ between files.  Fails if a file lacks a
    required column, if no row survives the filters or if a target level has no rows.
    """
    names = ["respondent_id", *REQUIRED_COLUMNS, *carry]
    schema = StructType([StructField(c, RESPONSE_TYPES.get(c, StringType())) for c in names])
    responses = read_csv(spark, path, schema, multi_line=True, headings=headings)
    sample = prepare_sample(responses, preset, carry=carry)
    return materialize(sample, out_path or new_work_dir(spark, "analytic_sample"))


def build_sample(spark: SparkSession, root: str, preset: SamplePreset | None = None,
                 out_path: str | None = None, targets_from_data: bool = True) -> DataFrame:
    """``study_sample`` written as a table and read back."""
    sample = study_sample(spark, root, (), preset or STUDY, targets_from_data)
    return materialize(sample, out_path or new_work_dir(spark, "analytic_sample"))


def check_weights(summary: SampleSummary, preset: SamplePreset = STUDY) -> None:
    """Fail if any sample row would get a missing or non-positive weight.

    Every row's weight is its level's literal, so checking the weight of
    each level present is checking every row, without another pass.
    """
    weights = poststratify_weights(summary.level_counts, preset.targets)
    bad = [lv for lv in summary.level_counts
           if lv not in weights or not (weights[lv] > 0 and weights[lv] < float("inf"))]
    if bad:
        raise WeightingError(f"levels with a missing or non-positive weight: {bad}")


def analytic_sample(spark: SparkSession, root: str) -> DataFrame:
    """The weighted complete-case sample that every regression uses."""
    return build_sample(spark, root).select(*SAMPLE_COLUMNS)


def attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning stage, from one aggregate of cumulative predicates."""
    preset = STUDY
    df = cleaned(load_responses(spark, root), preset)
    aggs = [F.count(F.lit(1)).alias("loaded"), F.count(F.lit(1)).alias("recoded")]
    cond = None
    for name, c in level_filters(preset):
        cond = c if cond is None else cond & c
        aggs.append(F.count_if(cond).alias(name))
    stds = [F.stddev_samp(F.when(cond, F.col(c))).alias(f"sd_{c}") for c in STANDARDIZED]
    row = df.agg(*aggs, *stds).collect()[0]
    degenerate = any(row[f"sd_{c}"] is None or row[f"sd_{c}"] == 0 for c in STANDARDIZED)
    stages = ["loaded", "recoded", "race", "gender", "education", "immigration", "complete"]
    data = [(i, s, int(row[s])) for i, s in enumerate(stages, start=1)]
    data.append((8, "final", 0 if degenerate else int(row["complete"])))
    spark_ = df.sparkSession
    return spark_.createDataFrame(data, "stage_order int, stage string, n_rows long")


def weight_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count, max and mean weight per race level of the analytic sample."""
    sample = study_sample(spark, root)
    return audit_weights(sample, "race", "weight", presets.RACE_LEVELS).select(
        "level_order", "race", "n", "max_weight", "mean_weight")


def race_level_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each race level's share of the complete cases, before weighting, next to its population target."""
    complete = cleaned(load_responses(spark, root), STUDY)
    for _, condition in level_filters(STUDY):
        complete = complete.where(condition)
    counts = complete.groupBy("race").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__t"))
    targets = (read_table(spark, root, TARGETS).where("factor = 'race'")
               .groupBy(F.col("level_label").alias("race")).agg(F.max("share").alias("target")))
    out = counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") / F.col("__t"))
    return out.join(targets, "race", "left").select("race", "n", "share", "target")


def poststratified_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Weights of respondents kept by the level filters, by race share of that sample."""
    targets = target_shares(read_table(spark, root, TARGETS), "race")
    df = declared_levels(spark, root)
    return poststratify(df, "race", targets).select("respondent_id", "race", "weight")


def raked_weights(spark: SparkSession, root: str) -> DataFrame:
    """The analytic sample weighted to its race, gender and education targets at once.

    Race shares are the population targets; gender and education shares are those of
    the descriptive survey's respondents with an answer.
    """
    shares = target_shares(read_table(spark, root, TARGETS), "race")
    targets = {"race": declared_targets(shares, STUDY.race_levels)}
    people = read_table(spark, root, PROFILES).select(
        recode_gender("gender").alias("gender"), recode_education("education").alias("education"))
    counts = people.groupingSets([["gender"], ["education"]], "gender", "education").count().collect()
    for column in ("gender", "education"):
        targets[column] = {r[column]: float(r["count"]) for r in counts if r[column] is not None}
    return rake(study_sample(spark, root), targets).select("respondent_id", "race", "gender", "education", "weight")


def declared_levels(spark: SparkSession, root: str) -> DataFrame:
    """Respondents whose four recoded labels are all declared levels."""
    levels = {"race": STUDY.race_levels, "gender": STUDY.gender_levels,
              "education": STUDY.education_levels, "immigration": STUDY.immigration_levels}
    return keep_levels(recoded(load_responses(spark, root)), levels).select("respondent_id", *levels)


def coerce_cast(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and age as doubles; malformed text becomes NULL."""
    df = load_responses(spark, root)
    return df.select("respondent_id", *[cast_coerce(c).alias(c)
                                        for c in ("objective", "subjective", "age")])


def age_sentinel(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Coerced age with 0 as missing (switchable), next to the coerced value."""
    df = load_responses(spark, root).select("respondent_id", cast_coerce("age").alias("age_raw"))
    return df.withColumn("age_clean", null_sentinel("age_raw", presets.AGE_MISSING_VALUE, enabled))


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose coerced ratings and age are all present."""
    df = coerced(load_responses(spark, root)).select("respondent_id", "objective",
                                                     "subjective", "age")
    return drop_incomplete(df, ["objective", "subjective", "age"])


def required_columns(spark: SparkSession, root: str) -> DataFrame:
    """The regression survey's required columns in declared order."""
    return select_required(load_responses(spark, root), REQUIRED_COLUMNS, RESPONSES)


def recode_gender_answers(spark: SparkSession, root: str) -> DataFrame:
    df = load_responses(spark, root)
    return df.select("respondent_id", F.col("gender").alias("gender_raw"),
                     recode_gender("gender").alias("gender"))


def recode_immigration_answers(spark: SparkSession, root: str) -> DataFrame:
    df = load_responses(spark, root)
    return df.select("respondent_id", F.col("immigration_status").alias("immigration_raw"),
                     recode_immigration("immigration_status").alias("immigration"))


def recode_race_levels(spark: SparkSession, root: str) -> DataFrame:
    df = load_responses(spark, root)
    return df.select("respondent_id", F.col("race").alias("race_code"),
                     recode_race_collapsed("race").alias("race"))


def describe_age(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, SD, min, interpolated quartiles and max of coerced age (0 is missing)."""
    from surveyspark.operators.stats import describe_column
    df = load_responses(spark, root).select(
        null_sentinel(cast_coerce("age"), presets.AGE_MISSING_VALUE).alias("age"))
    return describe_column(df, "age")


def weighted_group_profile(spark: SparkSession, root: str) -> DataFrame:
    """Post-stratified perception profile of each demographic group.

    For every level of race, gender, education and immigration in the
    analytic sample: rows, weight total, effective sample size, weighted
    mean standardized objective and subjective rating, and the weighted
    subjective-objective correlation.  The weights make each race level
    count with its population share, so these are population estimates
    rather than sample ones.
    """
    from surveyspark.operators.stats import weighted_factor_profiles
    preset = STUDY
    sample = study_sample(spark, root)
    factors = {"race": preset.race_levels, "gender": preset.gender_levels,
               "education": preset.education_levels, "immigration": preset.immigration_levels}
    return weighted_factor_profiles(sample, factors, "objective_z", "subjective_z", "weight")
