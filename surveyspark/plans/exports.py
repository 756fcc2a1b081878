"""Result-table exports that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyspark.session import new_work_dir
from surveyspark.sources.tables import read_csv_table, read_table, write_table


def export_table(df: DataFrame, base: str) -> tuple[str, str]:
    """Write a table as headered CSV and as Parquet under ``base``; returns both paths."""
    csv_path = write_table(df, f"{base}/csv", fmt="csv")
    parquet_path = write_table(df, f"{base}/parquet", fmt="parquet")
    return csv_path, parquet_path


def result_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Export the task statements as CSV and Parquet and return the CSV read back.

    Commas, quotes, newlines and Unicode survive; a NULL is an empty field.
    """
    tasks = read_table(spark, root, "task_statements")
    csv_path, _ = export_table(tasks, new_work_dir(spark, "task_statements_export"))
    return read_csv_table(spark, csv_path, tasks.schema)
