"""The current score table: task score logs merged by (task_id, horizon).

The table is merge-on-read.  Merged log rows are reduced to one row per cell
and run and appended; nothing written is ever replaced.  A reader resolves
them per cell: the first logged score wins (smallest logged_at, then
entry_id), and the runs that scored the cell are counted.  Rows may arrive in
any number of parts, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.session import new_work_dir
from surveyspark.sources.jsonl import log_exists
from surveyspark.sources.tables import read_table

CELL_KEYS = ("task_id", "horizon")
TABLE_SCHEMA = ("task_id long, horizon string, run_id int, "
                "first struct<logged_at: timestamp, entry_id: long, task: string, score: string>")


def _first(row: Column) -> Column:
    return F.min(row).alias("first")


def merge_scores(table: str, log: DataFrame) -> None:
    """Merge log rows of any runs into the table; rows with a NULL task_id or score are ignored."""
    rows = log.filter(F.col("task_id").isNotNull() & F.col("score").isNotNull())
    (rows.groupBy(*CELL_KEYS, F.col("run_id").cast("int").alias("run_id"))
     .agg(_first(F.struct("logged_at", "entry_id", "task", "score"))).write.mode("append").parquet(table))


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per cell with its first score and its run count; empty before the first merge."""
    if log_exists(spark, table):
        rows = spark.read.schema(TABLE_SCHEMA).parquet(table)
    else:
        rows = spark.createDataFrame([], TABLE_SCHEMA)
    by_run = rows.groupBy(*CELL_KEYS, "run_id").agg(_first(F.col("first")))
    return by_run.groupBy(*CELL_KEYS).agg(_first(F.col("first")), F.count("run_id").cast("int").alias("runs")).select(
        *CELL_KEYS, "first.task", "first.score", "first.entry_id", "runs")


def score_cell_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The task score log merged into a current score table."""
    table = new_work_dir(spark, "score_cells")
    merge_scores(table, read_table(spark, root, "task_score_log"))
    return current_scores(spark, table)
