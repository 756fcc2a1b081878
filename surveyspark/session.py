"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBFOLDER = "surveyspark"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "surveyspark") -> SparkSession:
    """A local session with the settings this package assumes.

    ANSI mode stays on, timestamps are read in UTC, the web UI is off and
    adaptive execution re-plans shuffles at run time.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this package writes between jobs.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the SparkContext).  Only a local session without either gets a fresh
    temporary folder, because a machine-local folder is useless to executors
    on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="surveyspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared work folder.

    The folder itself is not created: Spark writers create it.
    """
    root = work_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{root}/{WORK_SUBFOLDER}/{name}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")
