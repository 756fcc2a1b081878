"""Scoring jobs: tasks by horizon, occupations by familiarity, and refreshes of both scores and averages.

Each job writes what it scores to an append-only log, one file per small
batch of requests, before anything reads it.  A batch is one Spark task, and
its file is published when the task ends.  A rerun reads the log first
and scores only the cells that are missing (an anti-join on the keys), so
a stopped run resumes without asking the model about a saved cell again and
each scorer loses at most the batch it was at.  Task retries cannot duplicate
log rows: a retried task replaces its own file.  Speculative execution
should stay off for these jobs, since a speculative copy would call the model
again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import cast_coerce
from surveyspark.functions.text import familiarity_prompt, task_prompt
from surveyspark.operators.reshape import expand_horizons
from surveyspark.operators.scoring import FIRST_PAUSE, ScorerFactory, score_rows
from surveyspark.plans.scores import HORIZON_COLUMNS, scored_tasks
from surveyspark.session import new_work_dir
from surveyspark.sources.jsonl import PUBLISH_BY_TASK, append_jsonl, log_exists, read_jsonl
from surveyspark.sources.tables import materialize, write_table

TASK_LOG_SCHEMA = ("task_id long, task string, horizon string, score string, "
                   "attempts int, status string")
FAMILIARITY_LOG_SCHEMA = ("occupation_code string, title string, score string, "
                          "attempts int, status string")
#: Requests whose replies are saved together.
CALLS_PER_COMMIT = 20_000


def task_requests(tasks: DataFrame, horizons: Sequence[str] = presets.HORIZONS) -> DataFrame:
    """One prompt pair per task and horizon."""
    return with_task_prompts(expand_horizons(tasks.select("task_id", "task"), horizons))


def with_task_prompts(cells: DataFrame) -> DataFrame:
    """Add the prompt pair of each row's ``task`` and ``horizon``."""
    system, user = task_prompt("task", "horizon")
    return cells.withColumns({"system": system, "user": user})


def familiarity_requests(occupations: DataFrame) -> DataFrame:
    """One prompt pair per occupation, from its title and description."""
    system, user = familiarity_prompt("title", "description")
    return occupations.select("occupation_code", "title", "description").withColumns(
        {"system": system, "user": user})


def score_in_batches(requests: DataFrame, keys: Sequence[str], carry: Sequence[str], scorer_factory: ScorerFactory,
                     save: Callable[[DataFrame], None], max_attempts: int = 10, calls_per_commit: int = CALLS_PER_COMMIT,
                     context: str | None = None, partitions: int | None = None, pause: float = FIRST_PAUSE, patience: float = 0.0,
                     by_task: bool = False) -> None:
    """Ask about every request and hand the scored rows to ``save``, about ``calls_per_commit`` at a time.

    ``save`` must write each batch exactly once: reading it twice would ask twice.
    Requests are written once, by batch, so prompts are not made again for each one.
    If ``save`` publishes the rows of each task when the task ends, pass ``by_task``:
    it then gets all rows at once, in tasks of about ``calls_per_commit`` requests,
    which are counted first and go to the scorers without being written. With
    ``partitions=0`` as well, each partition of ``requests`` is such a task.
    """
    spark = requests.sparkSession
    if by_task and partitions == 0:
        save(score_rows(requests, scorer_factory, keys, max_attempts, context, 0, carry, pause, patience))
        return
    if by_task:
        if batches := -(-requests.count() // calls_per_commit):
            tasks = max(batches, partitions or spark.sparkContext.defaultParallelism)
            save(score_rows(requests, scorer_factory, keys, max_attempts, context, tasks, carry, pause, patience))
        return
    pending = materialize(requests, new_work_dir(spark, "pending_requests"))
    batches = -(-pending.count() // calls_per_commit)
    if batches > 1:
        batch = F.pmod(F.xxhash64(*keys), F.lit(batches)).cast("int")
        path = new_work_dir(spark, "request_batches")
        pending.withColumn("__batch", batch).repartition("__batch").write.partitionBy("__batch").parquet(path)
        pending = spark.read.parquet(path)
    for b in range(batches):
        part = pending.where(F.col("__batch") == b).drop("__batch") if batches > 1 else pending
        save(score_rows(part, scorer_factory, keys, max_attempts, context, partitions, carry, pause, patience))


def run_scoring(spark: SparkSession, requests: DataFrame, keys: Sequence[str],
                carry: Sequence[str], scorer_factory: ScorerFactory, log_path: str,
                log_schema: str, max_attempts: int = 10, calls_per_commit: int = CALLS_PER_COMMIT,
                context: str | None = None, partitions: int | None = None, pause: float = FIRST_PAUSE, patience: float = 0.0) -> DataFrame:
    """Score the requests missing from the log, appending each batch as it is done.

    A cell whose last call raised an error stays out of the log, and the next
    run asks for it again.  ``partitions=0`` asks in the partitions that the
    requests have, unless a log is resumed.  Returns the log as it reads afterwards.
    """
    keys = list(keys)
    todo = requests
    if log_exists(spark, log_path):
        saved = read_jsonl(spark, log_path, log_schema).select(*keys).dropDuplicates()
        todo = requests.join(saved, keys, "left_anti")
        partitions = partitions or None  # what is left is dealt anew
    else:
        append_jsonl(spark.createDataFrame([], log_schema), log_path)  # nothing may be left to ask
    names = [c.strip().split()[0] for c in log_schema.split(",")]

    def save(scored: DataFrame) -> None:
        append_jsonl(scored.filter("status <> 'failed'").select(*names), log_path, by_task=True)

    score_in_batches(todo, keys, carry, scorer_factory, save, max_attempts, calls_per_commit, context, partitions, pause, patience,
                     by_task=True)
    return read_jsonl(spark, log_path, log_schema)


def score_tasks(spark: SparkSession, tasks: DataFrame, scorer_factory: ScorerFactory,
                log_path: str, max_attempts: int = 10, calls_per_commit: int = CALLS_PER_COMMIT,
                requests: DataFrame | None = None, context: str | None = None,
                partitions: int | None = None, pause: float = FIRST_PAUSE, patience: float = 0.0) -> DataFrame:
    """Score every task at each horizon into the task score log and return the log."""
    req = requests if requests is not None else task_requests(tasks)
    return run_scoring(spark, req, ["task_id", "horizon"], ["task"], scorer_factory, log_path,
                       TASK_LOG_SCHEMA, max_attempts, calls_per_commit, context, partitions, pause, patience)


def score_familiarity(spark: SparkSession, occupations: DataFrame, scorer_factory: ScorerFactory,
                      log_path: str, table_path: str | None = None, max_attempts: int = 10,
                      calls_per_commit: int = CALLS_PER_COMMIT, requests: DataFrame | None = None,
                      context: str | None = None, partitions: int | None = None,
                      pause: float = FIRST_PAUSE, patience: float = 0.0) -> DataFrame:
    """Score every occupation's familiarity with AI; optionally save a headered table."""
    req = requests if requests is not None else familiarity_requests(occupations)
    log = run_scoring(spark, req, ["occupation_code"], ["title"], scorer_factory, log_path,
                      FAMILIARITY_LOG_SCHEMA, max_attempts, calls_per_commit, context, partitions, pause, patience)
    if table_path:
        write_table(log, table_path, fmt="csv")
    return log


def refresh_objective_scores(spark: SparkSession, tasks: DataFrame, log_path: str, scorer_factory: ScorerFactory,
                             table_path: str, requests: DataFrame | None = None, max_attempts: int = 10,
                             calls_per_commit: int = CALLS_PER_COMMIT, context: str | None = None,
                             partitions: int | None = None, pause: float = FIRST_PAUSE, patience: float = 0.0) -> DataFrame:
    """Bring the occupation scores up to date after ``tasks`` changed, asking only about what is new.

    ``log_path`` holds the score log as Parquet (``entry_id``, ``task_id``, ``task``,
    ``horizon``, ``score``, ``run_id``, ``logged_at``).  A task and horizon is known if
    the log has a row with its id, exact text and horizon, usable or not; all others
    are asked about, repeated tasks once.  Replies with a score are appended behind
    all earlier rows, whose files stay as they are; the others are asked about again
    by the next refresh.  Returns, and saves in the new folder ``table_path`` with a header, one row
    per occupation code and title: the mean score per horizon over the extended log,
    and how many cells were ``asked`` and ``answered``.
    """
    cell = ["task_id", "task", "horizon"]
    log = spark.read.parquet(log_path)
    schema = log.schema
    last = log.agg(F.max("entry_id").alias("entry"), F.max("run_id").alias("run"), F.max("logged_at").alias("at")).first()
    run = (last["run"] or 0) + 1
    known = log.where("task_id is not null").select(*cell).distinct()
    todo = (requests if requests is not None else task_requests(tasks)).dropDuplicates(cell)
    todo = materialize(todo.join(known, cell, "left_anti"), new_work_dir(spark, "new_cells"))
    entry = last["entry"] or 0

    def save(scored: DataFrame) -> None:
        at = F.greatest(F.current_timestamp(), F.lit(last["at"])) if last["at"] else F.current_timestamp()
        rows = scored.where("status = 'scored'").withColumns({
            "entry_id": F.monotonically_increasing_id() + F.lit(entry + 1), "run_id": F.lit(run), "logged_at": at})
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema if f.name in rows.columns]
                    ).write.mode("append").options(**PUBLISH_BY_TASK).parquet(log_path)

    score_in_batches(todo, cell, (), scorer_factory, save, max_attempts, calls_per_commit, context, partitions, pause, patience,
                     by_task=True)
    log = spark.read.schema(schema).parquet(log_path)
    got = log.where(F.col("run_id") == run).select(*cell, F.lit(1).alias("got"))
    asked = (todo.select(*cell).join(got, cell, "left").groupBy("task_id", "task")
             .agg(F.count("*").alias("asked"), F.count("got").alias("answered")))
    scored = scored_tasks(tasks, log).join(asked, ["task_id", "task"], "left")
    out = scored.groupBy("occupation_code", "title").agg(
        *[F.avg(c).alias(c) for c in HORIZON_COLUMNS],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("asked", "answered")])
    out = materialize(out, new_work_dir(spark, "occupation_scores"))
    write_table(out, table_path, fmt="csv")
    return out


def score_catalogue(spark: SparkSession, occupations: DataFrame, tasks: DataFrame, scorer_factory: ScorerFactory, folder: str,
                    familiarity: DataFrame | None = None, replacement: DataFrame | None = None, patience: float = 600.0,
                    **options) -> DataFrame:
    """Score every occupation's familiarity with AI and every task's replacement risk into one occupation table.

    ``folder`` holds the two score logs; a run that stopped goes on where its logs end.
    ``familiarity`` and ``replacement`` replace the requests made from the two tables, and
    ``options`` go to ``run_scoring``.  Per occupation: the familiarity score, the mean task
    score per horizon, and how many of its questions are ``unanswered``.  Answers that are
    no numbers count as answered but in no score.  The table is also saved in a new folder
    under ``folder``, with a header.
    """
    known = score_familiarity(spark, occupations, scorer_factory, f"{folder}/familiarity_log", requests=familiarity,
                              patience=patience, **options)
    scored = score_tasks(spark, tasks, scorer_factory, f"{folder}/task_log", requests=replacement, patience=patience, **options)
    answered = F.count_if(F.col("status") == "scored")
    by_task = scored.groupBy("task_id").agg(answered.alias("answered"), *[
        F.max(F.when(F.col("horizon") == h, cast_coerce("score"))).alias(c) for h, c in zip(presets.HORIZONS, HORIZON_COLUMNS)])
    by_occupation = tasks.select("task_id", "occupation_code").join(by_task, "task_id", "left").groupBy("occupation_code").agg(
        *[F.avg(c).alias(c) for c in HORIZON_COLUMNS],
        (F.count("*") * len(presets.HORIZONS) - F.coalesce(F.sum("answered"), F.lit(0))).alias("open"))
    own = known.groupBy("occupation_code").agg(F.max(cast_coerce("score")).alias("familiarity"), answered.alias("answered"))
    out = (occupations.select("occupation_code", "title").join(own, "occupation_code", "left").join(by_occupation, "occupation_code", "left")
           .select("occupation_code", "title", "familiarity", *HORIZON_COLUMNS,
                   (F.coalesce("open", F.lit(0)) + 1 - F.coalesce("answered", F.lit(0))).cast("long").alias("unanswered")))
    name = f"occupations-{uuid.uuid4().hex[:12]}"
    out = materialize(out, f"{folder}/{name}/table")
    write_table(out, f"{folder}/{name}/csv", fmt="csv")
    return out
