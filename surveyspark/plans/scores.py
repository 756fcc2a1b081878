"""Score-table jobs: from the task score log to occupation-level scores.

The task score log is an append log with one row per (task, horizon)
scoring result.  "First" always means the smallest (logged_at, entry_id)
among rows with a score, and it is decided before any number parsing, so
an unusable first score hides a later usable one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import cast_coerce
from surveyspark.functions.text import extract_score, has_marker, task_prompt
from surveyspark.operators.dedup import first_per_key
from surveyspark.operators.reshape import (
    attach_scores,
    expand_horizons,
    horizon_column,
    pivot_first,
)
from surveyspark.operators.ordering import preview
from surveyspark.operators.stats import correlation_aggs, correlation_columns
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table, write_table

TASKS = "task_statements"
TASK_LOG = "task_score_log"
OCCUPATIONS = "occupations"
FAMILIARITY_LOG = "familiarity_log"
REPLIES = "scorer_replies"

LOG_ORDER = ("logged_at", "entry_id")
HORIZON_COLUMNS = [horizon_column(h) for h in presets.HORIZONS]


def wide_scores(log: DataFrame, drop_empty: bool = True) -> DataFrame:
    """One row per (task_id, task) with the first logged score text per horizon."""
    return pivot_first(log, ["task_id", "task"], "horizon", presets.HORIZONS, "score", LOG_ORDER,
                       drop_empty=drop_empty)


def task_score_wide(spark: SparkSession, root: str) -> DataFrame:
    """The long task score log pivoted to one row per task and task text."""
    log = read_table(spark, root, TASK_LOG).select("task_id", "task", "horizon", "score", *LOG_ORDER)
    return wide_scores(log).select("task_id", "task", *HORIZON_COLUMNS)


def wide_score_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five wide rows by task id, then task text."""
    return preview(task_score_wide(spark, root), ["task_id", "task"], 5)


def attach_task_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every task with its first logged scores; unscored tasks keep NULLs."""
    tasks = read_table(spark, root, TASKS).select("task_id", "occupation_code", "title", "task")
    return attach_scores(tasks, task_score_wide(spark, root), ["task_id", "task"]).select(
        "task_id", "occupation_code", "title", "task", *HORIZON_COLUMNS)


def scored_tasks(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Task rows joined to their first cell scores, numeric where usable, one column per horizon.

    The first score of each cell is picked and pivoted per (task_id, task)
    in one aggregate (one shuffle), so the join is one-to-one on task_id
    and the exact task text; numbers are parsed after the pick.
    """
    log = log.select("task_id", "task", "horizon", "score", *LOG_ORDER)
    per_task = wide_scores(log, drop_empty=False).select(
        "task_id", "task", *[cast_coerce(c).alias(c) for c in HORIZON_COLUMNS])
    return tasks.select("task_id", "occupation_code", "title", "task").join(per_task, ["task_id", "task"], "left")


def _scored_tasks(spark: SparkSession, root: str) -> DataFrame:
    return scored_tasks(read_table(spark, root, TASKS), read_table(spark, root, TASK_LOG))


def objective_scores(spark: SparkSession, root: str, out_dir: str | None = None,
                     write: bool = True) -> DataFrame:
    """Mean numeric task score per occupation code and title, per horizon; saved as CSV.

    Occupations whose tasks were never scored keep their row with NULLs.
    Out-of-range numbers such as 9 are averaged in.
    """
    scored = _scored_tasks(spark, root)
    out = scored.groupBy("occupation_code", "title").agg(
        *[F.avg(c).alias(c) for c in HORIZON_COLUMNS])
    if write:
        base = out_dir or new_work_dir(spark, "objective_scores")
        out = materialize(out, f"{base}/table")
        write_table(out, f"{base}/csv", fmt="csv")
    return out


def occupation_horizon_means(spark: SparkSession, root: str) -> DataFrame:
    """Long form: tasks, scored tasks and mean score per occupation code and horizon."""
    scored = _scored_tasks(spark, root)
    agg = scored.groupBy("occupation_code").agg(
        F.count(F.lit(1)).alias("tasks"),
        *[F.count(c).alias(f"n_{c}") for c in HORIZON_COLUMNS],
        *[F.avg(c).alias(f"m_{c}") for c in HORIZON_COLUMNS])
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"n_{horizon_column(h)}").alias("scored"),
                 F.col(f"m_{horizon_column(h)}").alias("mean_score"))
        for h in presets.HORIZONS]))
    return agg.select("occupation_code", "tasks", per_h.alias("h")).select(
        "occupation_code", "h.horizon", "tasks", "h.scored", "h.mean_score")


def familiarity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Numeric familiarity per occupation from its first logged usable entry."""
    log = read_table(spark, root, FAMILIARITY_LOG).select("o_id", "score", *LOG_ORDER)
    log = log.filter(F.col("o_id").isNotNull() & F.col("score").isNotNull())
    first = first_per_key(log, ["o_id"], LOG_ORDER).select(
        F.col("o_id").alias("occupation_code"), F.col("score").alias("score_text"))
    occ = read_table(spark, root, OCCUPATIONS).select("occupation_code", "title")
    return occ.join(first, "occupation_code", "left").select(
        "occupation_code", "title", "score_text", cast_coerce("score_text").alias("score"))


def occupation_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Occupations with their familiarity and mean objective score per horizon."""
    fam = familiarity_scores(spark, root).select("occupation_code", "title",
                                                 F.col("score").alias("familiarity"))
    means = _scored_tasks(spark, root).groupBy("occupation_code").agg(
        *[F.avg(c).alias(c) for c in HORIZON_COLUMNS])
    return fam.join(means, "occupation_code", "left").select(
        "occupation_code", "title", "familiarity", *HORIZON_COLUMNS)


def score_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per horizon: rows, cells, repeated cells and score classes of the task score log.

    Classes: numeric in 1..7, out of range (numeric outside, except -1),
    failed (exactly -1) and non-numeric (the rest, empty included).
    """
    log = read_table(spark, root, TASK_LOG).select("task_id", "task", "horizon", "score")
    num = cast_coerce("score")
    failed = F.col("score") == F.lit("-1")
    cls = (F.when(failed, F.lit("failed"))
           .when(num.isNull(), F.lit("non_numeric"))
           .when((num >= 1) & (num <= 7), F.lit("numeric"))
           .otherwise(F.lit("out_of_range")))
    per_cell = log.withColumn("cls", cls).groupBy("horizon", "task_id", "task").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("cls") == c).alias(c)
          for c in ("numeric", "out_of_range", "failed", "non_numeric")])
    has_key = F.col("task_id").isNotNull() & F.col("task").isNotNull()
    return per_cell.groupBy("horizon").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_if(has_key).alias("cells"),
        F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_cells"),
        *[F.sum(c).cast("long").alias(c) for c in ("numeric", "out_of_range", "failed", "non_numeric")])


def unscored_task_cells(spark: SparkSession, root: str) -> DataFrame:
    """(task_id, horizon) cells with no log row: the work left for a resumed run.

    The logged cells are made distinct before the anti join, which reduces
    them per partition first, so a cell retried many times reaches the join
    as one row instead of loading one join task with all its retries.
    """
    tasks = read_table(spark, root, TASKS).select("task_id")
    cells = expand_horizons(tasks, presets.HORIZONS, order_column=None)
    logged = read_table(spark, root, TASK_LOG).select("task_id", "horizon").filter(
        F.col("task_id").isNotNull()).distinct()
    return cells.join(logged, ["task_id", "horizon"], "left_anti")


def expand_task_horizons(spark: SparkSession, root: str) -> DataFrame:
    """One scoring request per task and horizon."""
    tasks = read_table(spark, root, TASKS).select("task_id", "task")
    return expand_horizons(tasks, presets.HORIZONS)


def task_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The system and user messages for every task and horizon."""
    req = expand_task_horizons(spark, root)
    system, user = task_prompt("task", "horizon")
    return req.select("task_id", "horizon", system.alias("system"), user.alias("user"))


def score_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Whether each scorer reply has the marker, and the text after it."""
    rep = read_table(spark, root, REPLIES).select("reply_id", "reply")
    return rep.select("reply_id", has_marker("reply").alias("has_marker"),
                      extract_score("reply").alias("score"))



def occupation_familiarity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Across occupations, how familiarity with AI tracks assessed replacement risk.

    Per horizon: the occupations having both a familiarity score and a
    mean objective task score, and the Pearson correlation of the two with
    its standard error and one-se band.  The occupation table is unpivoted
    to one row per occupation and horizon, then aggregated per horizon.
    """
    from surveyspark.operators.stats import group_correlation
    table = occupation_score_table(spark, root)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(i).alias("horizon_order"), F.lit(h).alias("horizon"),
                 F.col(horizon_column(h)).alias("objective"))
        for i, h in enumerate(presets.HORIZONS, start=1)]))
    long = table.select("familiarity", per_h.alias("h")).select(
        "h.horizon_order", "h.horizon", "familiarity", "h.objective")
    long = long.filter(F.col("familiarity").isNotNull() & F.col("objective").isNotNull()
                       & ~F.isnan("familiarity") & ~F.isnan("objective"))
    return group_correlation(long, ["horizon_order", "horizon"], "familiarity", "objective").select(
        "horizon_order", "horizon", "n", "r", "se", "lower", "upper")


def score_rerun_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far each scoring run agrees with the scores in use, per horizon."""
    return rerun_agreement(read_table(spark, root, TASK_LOG))


def rerun_agreement(log: DataFrame) -> DataFrame:
    """Per horizon and run: how the run's scores compare with the ones in use for the same cells.

    A cell is a task id, its exact text and a horizon.  Its first logged score is in
    use; every other run that logged the cell gives one pair, with that run's first
    score.  Pairs of two numbers are compared: share of equal numbers, mean and mean
    absolute difference (run minus in use) and Pearson's r.  The log is first reduced
    to one row per cell and run, so a cell logged very often weighs no more than others.
    """
    cell = ["task_id", "task", "horizon"]
    by_run = (log.where("task_id is not null").groupBy(*cell, "run_id")
              .agg(F.min(F.struct(*LOG_ORDER, "score")).alias("first")))
    per_cell = by_run.groupBy(*cell).agg(F.min(F.struct("first", "run_id")).alias("used"),
                                         F.collect_set(F.struct("run_id", "first.score")).alias("runs"))
    pairs = (per_cell.where(F.size("runs") > 1).select("horizon", "used", F.explode("runs").alias("run"))
             .where(~F.col("run.run_id").eqNullSafe(F.col("used.run_id"))))
    pairs = pairs.select("horizon", F.col("run.run_id").alias("run_id"), cast_coerce(F.col("used.first.score")).alias("used"),
                         cast_coerce(F.col("run.score")).alias("rerun"))
    both = F.col("used").isNotNull() & F.col("rerun").isNotNull()
    gap = F.col("rerun") - F.col("used")
    found = pairs.groupBy("horizon", "run_id").agg(
        *correlation_aggs("used", "rerun", pairwise=True), F.avg(F.when(both, (gap == 0).cast("double"))).alias("agreement"),
        F.avg(gap).alias("mean_difference"), F.avg(F.abs(gap)).alias("mean_abs_difference"),
        F.min(F.when(both, F.col("used"))).alias("u0"), F.max(F.when(both, F.col("used"))).alias("u1"),
        F.min(F.when(both, F.col("rerun"))).alias("r0"), F.max(F.when(both, F.col("rerun"))).alias("r1"))
    r = F.when((F.col("u0") < F.col("u1")) & (F.col("r0") < F.col("r1")), correlation_columns(pairwise=True)["r"])
    return found.select("horizon", "run_id", F.col("n").alias("pairs"), F.col("__pairs").alias("compared"),
                        "agreement", "mean_difference", "mean_abs_difference", r.alias("r"))
