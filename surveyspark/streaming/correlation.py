"""A running subjective-objective correlation by collapsed race.

The stream keeps, per race, the count and the co-moment sums behind
Pearson's r in Spark's state store (a streaming aggregation in complete
mode).  Every micro-batch writes the small per-race result to a folder
named by its batch id and readers take the highest committed one, so a
write cut short never replaces a good result, a replayed batch rewrites
its own folder, and a restart resumes from the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyspark.functions.casts import cast_coerce
from surveyspark.functions.recode import recode_race_collapsed
from surveyspark.sources.tables import committed_numbers

RESULT_PREFIX = "batch="


def correlation_state(stream: DataFrame) -> DataFrame:
    """Per race: complete pairs and their co-moment sums."""
    pairs = stream.select(recode_race_collapsed("race").alias("race"),
                          cast_coerce("objective").alias("x"), cast_coerce("subjective").alias("y"))
    pairs = pairs.filter(F.col("race").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.groupBy("race").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))


def finish(state: DataFrame) -> DataFrame:
    """n, r (NULL if n < 2 or a column is constant) and se (NULL for n <= 2)."""
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))  # greatest and least skip NULL
    se = F.when(F.col("n") > 2, F.sqrt((F.lit(1.0) - r * r) / (F.col("n") - F.lit(2))))
    return state.select("race", F.col("n").cast("long").alias("n"), r.alias("r"), se.alias("se"))


def run_race_correlation(spark: SparkSession, source: str, schema: StructType, out: str,
                         checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over all files now in ``source`` and return the current result."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{RESULT_PREFIX}{batch_id:09d}")

    query = (correlation_state(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_result(spark, out)


def read_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed per-race result: n, r and se."""
    batches = committed_numbers(spark, out, RESULT_PREFIX)
    if not batches:
        return spark.createDataFrame([], "race string, n long, r double, se double")
    return finish(spark.read.parquet(f"{out}/{RESULT_PREFIX}{batches[-1]:09d}"))
