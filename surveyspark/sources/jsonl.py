"""JSON Lines score logs: typed reads and append-only writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read one JSON object per line with a declared schema; text stays text."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


#: Write options that publish each task's files when the task ends, so that a stopped job keeps them.
PUBLISH_BY_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def append_jsonl(df: DataFrame, path: str, by_task: bool = False) -> None:
    """Append a batch as new JSON Lines files; earlier files are never rewritten.

    The file output committer publishes a task's files only once, at job
    commit, so a retried task cannot add its rows twice and a failed job
    adds nothing.  With ``by_task`` each task's file is published when the task
    ends, and a failed job keeps those; a retried task replaces its own file.
    """
    (df.write.mode("append").options(**(PUBLISH_BY_TASK if by_task else {}))
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def log_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed log (Hadoop file system aware)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p))
