"""Continuous ingest of survey responses into a deduplicated respondent table.

Each micro-batch is cleaned (recoded labels, coerced numbers) and reduced
to its latest row per respondent, then written to a folder named by the
batch id.  Rewriting a replayed batch id replaces the same folder, and the
stream's checkpoint records which batches committed, so a restart neither
loses nor duplicates rows.  Reading the table resolves each respondent to
the row with the greatest (received_at, submitted_at) across batches,
which is how a late row replaces an older one: no watermark or state store
is needed, and the result does not depend on how arrivals are split into
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveyspark.operators.dedup import latest_per_key
from surveyspark.plans.responses import coerced, recoded
from surveyspark.sources.tables import committed_numbers

TABLE_COLUMNS = ("respondent_id", "received_at", "submitted_at", "race", "gender", "education",
                 "immigration", "objective", "subjective", "age")
ORDER = ("received_at", "submitted_at")
BATCH_PREFIX = "batch="
#: About how many rows a task sorts when the table is read.
ROWS_PER_TASK = 500_000


def clean_batch(df: DataFrame) -> DataFrame:
    """Labels and numbers as in the analytic sample, with no row dropped for NULLs."""
    return recoded(coerced(df)).select(*TABLE_COLUMNS)


def ingest_responses(spark: SparkSession, source: str, schema: StructType, table: str,
                     checkpoint: str, files_per_batch: int = 1) -> None:
    """Run the ingest stream over all files now in ``source`` and stop.

    Rerunning with the same checkpoint picks up only files not yet processed.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(clean_batch(batch), ["respondent_id"], list(ORDER))
        latest.write.mode("overwrite").parquet(f"{table}/{BATCH_PREFIX}{batch_id:09d}")

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The respondent table: latest row per respondent over every committed batch.

    Only batch folders with a commit marker are read, so a batch whose
    write was cut short stays invisible until the stream replays it.
    A respondent has at most one row in each batch, so the rows are dealt out by
    respondent first and sorted once, in tasks whose size does not grow with the table.
    """
    batches = committed_numbers(spark, table, BATCH_PREFIX)
    if not batches:
        raise FileNotFoundError(f"no committed batch under {table}")
    rows = spark.read.parquet(*[f"{table}/{BATCH_PREFIX}{b:09d}" for b in batches])
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return latest_per_key(rows.repartition(tasks, "respondent_id"), ["respondent_id"], list(ORDER))
