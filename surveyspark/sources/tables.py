"""Named Parquet tables under a data folder, and result-table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveyspark.session import table_path


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Parquet pushes filters and prunes columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                header: bool = True) -> str:
    """Save a result as headered CSV (double-quote escaping, NULL as empty) or Parquet.

    No index column is added.  Returns the path written.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        (writer.option("header", str(header).lower()).option("quote", '"')
         .option("escape", '"').option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'csv' or 'parquet'")
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet under ``path`` and read it back.

    This cuts the lineage: later jobs, and task retries after a lost
    executor, restart from the written table instead of recomputing it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str,
                   multi_line: bool = True) -> DataFrame:
    """Read a headered CSV result table written by ``write_table`` with its schema.

    ``multi_line`` parses quoted newlines; it reads each file in one task.
    """
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("multiLine", str(multi_line).lower())
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def committed_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Sorted numbers of the ``<root>/<prefix><number>`` folders whose write committed.

    A folder counts once Spark's committer has left its ``_SUCCESS``
    marker, so a write cut short by a failure is never read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)
