"""Monitoring jobs over raw survey responses: lateness, resubmissions, quality.

These run on the raw export at full size, so each is one scan and at most
one partial-aggregated shuffle; the approximate ones use mergeable
sketches whose size does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import cast_coerce, is_decimal_text, is_missing_token, null_sentinel
from surveyspark.operators.dedup import latest_per_key
from surveyspark.operators.stats import approx_quartiles, describe_columns
from surveyspark.plans.responses import load_responses
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

MICROS_PER_HOUR = 3_600_000_000
LATE_HOURS = 48
#: Rows whose different values one task keeps while a table is profiled.
ROWS_PER_TASK = 100_000


def utc_day(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_responses_by_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and submission day: rows, rows arriving over 48 hours late, largest delay."""
    df = load_responses(spark, root).select("panel", "submitted_at", "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(MICROS_PER_HOUR)
    return df.groupBy("panel", utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > LATE_HOURS).alias("late_rows"),
        F.max(delay).cast("double").alias("max_delay_hours"))


def latest_response_per_respondent(spark: SparkSession, root: str) -> DataFrame:
    """Each respondent's most recently received response, raw columns unchanged."""
    df = load_responses(spark, root)
    return latest_per_key(df, ["respondent_id"], ["received_at", "submitted_at"])


def _age(df: DataFrame) -> DataFrame:
    return df.withColumn("age", null_sentinel(cast_coerce("age"), presets.AGE_MISSING_VALUE))


def approx_age_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles per panel; each is an actual age within 1% rank error."""
    df = _age(load_responses(spark, root).select("panel", "age"))
    return approx_quartiles(df, ["panel"], "age", accuracy=10_000)


def approx_respondents_per_panel(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct respondents and exact rows per panel and occupation code.

    HyperLogLog++ with a 2% relative standard deviation keeps the error
    under 5% at the 95% level; a NULL code is its own group.
    """
    df = load_responses(spark, root).select("panel", "occupation_code", "respondent_id")
    return df.groupBy("panel", "occupation_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("respondent_id", rsd=0.02).cast("long").alias("respondents"))


QUARANTINE_COLUMNS = ("objective", "subjective", "age")


def bad_number(c: str) -> F.Column:
    """Present, not blank, not a missing-value token, yet not a decimal number."""
    return ~is_missing_token(c) & ~F.coalesce(is_decimal_text(c), F.lit(False))


def quarantine(df: DataFrame, columns=QUARANTINE_COLUMNS) -> DataFrame:
    """Rows with at least one unreadable number, and the bad columns in order."""
    reason = F.concat_ws(",", *[F.when(bad_number(c), F.lit(c)) for c in columns])
    return df.withColumn("reason", reason).filter(F.col("reason") != "")


def survey_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Set aside responses whose ratings or age cannot be read, written as their own table."""
    df = load_responses(spark, root).select("respondent_id", *QUARANTINE_COLUMNS)
    path = out_path or new_work_dir(spark, "survey_quarantine")
    return materialize(quarantine(df), path)


def survey_export_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and distinct values of every column of the raw survey, and the spread of its numbers.

    The ratings and age count as numbers where their text reads as one; the delay
    between submission and receipt is profiled as a further column.
    """
    df = load_responses(spark, root)
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(MICROS_PER_HOUR)
    numbers = {**{c: cast_coerce(c) for c in ("objective", "subjective", "age")},
               **{c: F.col(c) for c in ("race", "education")}, "delay_hours": F.col("delay_hours")}
    return profile_columns(df.withColumn("delay_hours", delay.cast("double")), numbers)


def profile_columns(df: DataFrame, numbers: Mapping[str, Column]) -> DataFrame:
    """One row per column: missing and distinct values, and what ``numbers`` makes of some of them.

    NaN counts as missing; text is compared exactly.  ``numbers`` maps columns to the
    expression that reads them as numbers.  Distinct values are counted after each
    column's values have been made distinct, so a value that most rows share is one row
    per task.  Rows are first spread over tasks of about ``ROWS_PER_TASK``, however the
    table is split into files: a task keeps the different values of all its rows.
    """
    spark = df.sparkSession
    df = df.repartition(-(-df.count() // ROWS_PER_TASK) or 1, *[F.col(f"`{c}`") for c in df.columns])
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    clean = df.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c) for c in df.columns])
    counts = clean.agg(*[a for i, c in enumerate(df.columns) for a in (
        F.count_if(F.col(c).isNull()).alias(f"m{i}"), F.count_distinct(c).alias(f"d{i}"))]).first()
    read = materialize(df.select(*[e.cast("double").alias(c) for c, e in numbers.items()]), new_work_dir(spark, "numbers"))
    described = {r["column"]: r[1:] for r in describe_columns(read, list(numbers)).collect()}
    return spark.createDataFrame(
        [(c, counts[f"m{i}"], counts[f"d{i}"], *described.get(c, (0, *[None] * 7))) for i, c in enumerate(df.columns)],
        "column string, missing long, distinct_values long, numbers long, mean double, sd double, min double, "
        "q1 double, median double, q3 double, max double")
