"""A public version of the descriptive survey in which nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions.casts import nan_to_null
from surveyspark.functions.recode import recode_education, recode_gender, recode_race_detailed
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table, write_table

K = 5
TRAITS = ("race", "education", "gender", "objective")
#: Characters of the occupation code that each round shows; the last one shows none.
SHOWN = (None, 7, 2, 0)


class ExposedRowsError(RuntimeError):
    """Fewer released rows agree than promised."""


def release_alike(people: DataFrame, k: int = K) -> DataFrame:
    """Rows of ``people`` with the ``release_round`` in which at least ``k`` of them agree; NULL if in none.

    Rows agree in race, education, gender, objective rating and the part of ``occupation``
    that the round shows, less in every round; NULLs agree.  Rows without an occupation
    join in the last round only.  Groups are counted first and joined to the rows, so a
    large one is spread over tasks.
    """
    spark = people.sparkSession
    left, released = people.withColumn("release_round", F.lit(None).cast("int")), None
    for number, length in enumerate(SHOWN, start=1):
        last = number == len(SHOWN)
        shown = F.lit(None).cast("string") if last else F.col("occupation") if length is None else F.substring("occupation", 1, length)
        rows = left.withColumn("__shown", shown)
        counted = rows if last else rows.where("occupation IS NOT NULL")
        keys = [*TRAITS, "__shown"]
        alike = counted.groupBy(*[F.col(c).alias(f"__{c}") for c in keys]).count().where(F.col("count") >= k)
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(alike[f"__{c}"]) for c in keys])
        if not last:
            same = same & rows["occupation"].isNotNull()
        found = rows.join(alike, same, "left").withColumn(
            "release_round", F.when(F.col("count").isNotNull(), F.lit(number))).select(*left.columns, "__shown")
        found = materialize(found, new_work_dir(spark, "release_round"))
        part = found.where("release_round IS NOT NULL").withColumn("occupation", F.col("__shown")).drop("__shown")
        released = part if released is None else released.unionByName(part)
        left = found.where("release_round IS NULL").drop("__shown")
    return released.unionByName(left)


def anonymous_release(profiles: DataFrame, path: str, k: int = K) -> tuple[DataFrame, int]:
    """The released rows, saved at ``path`` with a header, and how many respondents were withheld."""
    people = profiles.select(
        recode_race_detailed("race").alias("race"), recode_education("education").alias("education"),
        recode_gender("gender").alias("gender"), F.col("occupation_code").alias("occupation"),
        F.floor(nan_to_null("objective") + 0.5).cast("double").alias("objective"), "subjective", "familiarity")
    rows = materialize(release_alike(people, k), new_work_dir(profiles.sparkSession, "release"))
    released = rows.where("release_round IS NOT NULL").select(
        "release_round", "race", "education", "gender", "occupation", "objective", "subjective", "familiarity")
    if released.groupBy("release_round", *TRAITS, "occupation").count().where(F.col("count") < k).limit(1).count():
        raise ExposedRowsError(f"fewer than {k} released rows agree")
    write_table(released, path, fmt="csv")
    return released, rows.where("release_round IS NULL").count()


def anonymous_survey_release(spark: SparkSession, root: str) -> DataFrame:
    """The descriptive survey for publication, without respondent numbers; the number withheld is saved beside it."""
    profiles = read_table(spark, root, "survey_profiles").withColumnRenamed("familarity", "familiarity")
    folder = new_work_dir(spark, "public_release")
    released, withheld = anonymous_release(profiles, f"{folder}/survey")
    write_table(spark.createDataFrame([(withheld,)], "withheld long"), f"{folder}/withheld", fmt="csv")
    return released
