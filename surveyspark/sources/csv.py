"""Headered CSV input with declared columns, found by heading in every file."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from surveyspark.operators.columns import require_columns

# Text that reads as "no value" in a string column (exact case).
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Files whose headings are read at once.
HEADER_READERS = 16


def read_headings(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The headings of one CSV file; quoted ones may hold line breaks.  An empty file has none.

    Only the first lines are read, through Spark's file systems, so the file
    may lie in any store and be compressed.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        text = lines.readLine()
        while text is not None and text.count('"') % 2 and (more := lines.readLine()) is not None:
            text += "\n" + more
    finally:
        lines.close()
    return tuple(next(csv.reader([text.removeprefix("\ufeff")], strict=True))) if text else ()


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = False, null_tokens: Sequence[str] = CSV_NULL_TOKENS,
             headings: Mapping[str, str] | None = None) -> DataFrame:
    """Read headered CSV files into the declared columns.

    Columns are found by their heading in each file, so files may hold others and
    in any order; ``headings`` maps headings to the declared names where they
    differ.  A file that lacks a declared column is an error that names it and the
    columns there are.  Files with equal headings are read together.  Every field
    is read as text, the missing-value tokens become NULL in string columns,
    and other columns are cast by name (numbers, ISO timestamps).  Surrounding
    white space is kept.  ``multi_line`` parses quoted newlines, at the cost of
    reading each file in a single task; without it large files split.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = [r[0] for r in found.where("length > 0").select("path").collect()]  # file names only, no contents
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: read_headings(spark, f), files))
    alike: dict[tuple, list[str]] = {}
    for file, header in zip(files, headers):
        alike.setdefault(tuple((headings or {}).get(h, h) for h in header), []).append(file)
    out = spark.createDataFrame([], schema)
    for names, group in alike.items():
        require_columns(names, schema.names, group[0])
        raw = (spark.read.schema(", ".join(f"_{n} string" for n in range(len(names)))).option("header", "true")
               .option("quote", '"').option("escape", '"').option("multiLine", str(multi_line).lower())
               .option("mode", "FAILFAST").csv(group))
        cols = []
        for f in schema.fields:
            c = F.col(f"_{names.index(f.name)}")
            if isinstance(f.dataType, StringType):
                cols.append(F.when(~c.isin(*null_tokens), c).alias(f.name))
            else:
                cols.append(F.when(c != "", c).cast(f.dataType).alias(f.name))
        out = out.unionByName(raw.select(*cols))
    return out
