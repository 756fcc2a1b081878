"""Replacement scores predicted from task text, for tasks that the model has not scored.

A task's prediction is the mean score of its horizon plus what its words add, a
ridge regression on hashed words.  To show how far predictions can be trusted,
every text is predicted by a model that has seen no score of that text: texts are
dealt to folds, and each fold's model learns from the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.operators.reshape import horizon_column
from surveyspark.plans.scores import TASK_LOG, TASKS, scored_tasks
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table, write_table

FOLDS = 5
WORD_BUCKETS = 256
#: Strength of the ridge penalty, as if every word bucket had been seen without effect in this many texts.
PENALTY = 4.0
LOWEST, HIGHEST = 1.0, 7.0


def fold_of(task: Column) -> Column:
    return F.pmod(F.xxhash64(task, F.lit("fold")), F.lit(FOLDS)).cast("int")


@dataclass
class TextScores:
    """Scores summed by task text and horizon, and by fold."""

    texts: DataFrame  # task, fold, and per horizon i the sum s<i> and number n<i> of scores
    sums: dict        # (fold, i): (sum, number)

    @classmethod
    def of(cls, scored: DataFrame) -> TextScores:
        bounded = {h: F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), horizon_column(h))) for h in presets.HORIZONS}
        texts = scored.groupBy("task").agg(*[
            a for i, h in enumerate(presets.HORIZONS) for a in (
                F.coalesce(F.sum(F.when(F.col(horizon_column(h)).isNotNull(), bounded[h])), F.lit(0.0)).alias(f"s{i}"),
                F.count(horizon_column(h)).alias(f"n{i}"))])
        texts = materialize(texts.withColumn("fold", fold_of(F.col("task"))), new_work_dir(scored.sparkSession, "text_scores"))
        names = [f"{k}{i}" for i in range(len(presets.HORIZONS)) for k in "sn"]
        rows = texts.groupBy("fold").agg(*[F.sum(c).alias(c) for c in names]).collect()
        return cls(texts, {(r["fold"], i): (r[f"s{i}"], r[f"n{i}"]) for r in rows for i in range(len(presets.HORIZONS))})

    def means(self, without: int | None) -> dict[int, float]:
        """Mean score per horizon outside a fold; horizons without a score are left out."""
        out = {}
        for i in range(len(presets.HORIZONS)):
            parts = [v for (fold, at), v in self.sums.items() if at == i and fold != without]
            if n := sum(p[1] for p in parts):
                out[i] = sum(p[0] for p in parts) / n
        return out

    def fit(self, without: int | None = None) -> PipelineModel | None:
        """The model of all texts outside a fold; None if none of them has a score.

        It adds ``predicted`` to a table with ``task`` and ``horizon``: NULL for a
        horizon without scores.
        """
        means = self.means(without)
        if not means:
            return None
        rest = " + ".join(f"s{i} - n{i} * {m!r}D" for i, m in means.items())
        count = " + ".join(f"n{i}" for i in means)
        rows = self.texts.where(f"({count}) > 0").selectExpr(
            "task", "fold", f"({rest}) / ({count}) AS label", f"CAST({count} AS DOUBLE) AS times")
        if without is not None:
            rows = rows.where(F.col("fold") != without)
        words = Pipeline(stages=[RegexTokenizer(inputCol="task", outputCol="__words", pattern=r"[^\p{L}\p{N}]+"),
                                 HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="__words", outputCol="__features")])
        texts = sum(v[1] for (fold, _), v in self.sums.items() if fold != without)
        ridge = LinearRegression(featuresCol="__features", weightCol="times", solver="normal", predictionCol="__effect",
                                 regParam=PENALTY * WORD_BUCKETS / texts)
        return Pipeline(stages=[words, ridge, _bounded_sum(means)]).fit(rows)


def _bounded_sum(means: Mapping[int, float]) -> SQLTransformer:
    cases = " ".join(f"WHEN '{presets.HORIZONS[i]}' THEN {m!r}D" for i, m in means.items())
    value = f"CASE horizon {cases} END + __effect"
    return SQLTransformer(statement=f"SELECT *, CASE WHEN {value} IS NOT NULL THEN "
                                    f"greatest({LOWEST}D, least({HIGHEST}D, {value})) END AS predicted FROM __THIS__")


def predict_scores(tasks: DataFrame, log: DataFrame, model_path: str | None = None,
                   report_path: str | None = None) -> DataFrame:
    """Each task and horizon with its logged ``score``, if any, and the score ``predicted`` from its text.

    No prediction rests on a score of the same text; it is NULL only if no other text
    has a score for that horizon.  The model of all scores is saved at ``model_path``:
    ``PipelineModel.load(path).transform(df)`` predicts later tasks from ``task`` and
    ``horizon``.  ``report_path`` gets the ``prediction_errors``.
    """
    spark = tasks.sparkSession
    scored = materialize(scored_tasks(tasks, log), new_work_dir(spark, "scored_tasks"))
    known = TextScores.of(scored)
    cells = scored.withColumn("cell", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(h).alias("horizon"), F.col(horizon_column(h)).alias("score"))
        for i, h in enumerate(presets.HORIZONS)]))).select("task_id", "task", "cell.*", fold_of(F.col("task")).alias("fold"))
    out = None
    for fold in range(FOLDS):
        own = cells.where(F.col("fold") == fold)
        model, means = known.fit(fold), known.means(fold)
        part = model.transform(own) if model else own.withColumn("predicted", F.lit(None).cast("double"))
        if len(means) < len(presets.HORIZONS):  # all scores of a horizon may lie in this fold
            part = _mean_of_other_texts(part, known)
        part = part.select("task_id", "task", "horizon", "score", "predicted")
        out = part if out is None else out.unionByName(part)
    out = materialize(out, new_work_dir(spark, "predicted_scores"))
    final = known.fit()
    if final is not None:
        final.write().save(model_path or new_work_dir(spark, "score_model"))
    write_table(prediction_errors(out), report_path or new_work_dir(spark, "prediction_errors"), fmt="csv")
    return out


def _mean_of_other_texts(cells: DataFrame, known: TextScores) -> DataFrame:
    """Missing predictions become the mean score of the horizon over all other texts."""
    all_sums = [[sum(v[k] for (_, at), v in known.sums.items() if at == i) for k in (0, 1)] for i in range(len(presets.HORIZONS))]
    own = known.texts.select("task", F.array(*[F.struct(
        (F.lit(float(s)) - F.col(f"s{i}")).alias("s"), (F.lit(int(n)) - F.col(f"n{i}")).alias("n"))
        for i, (s, n) in enumerate(all_sums)]).alias("others"))
    other = F.get("others", F.col("i"))
    return cells.join(own, "task").withColumn(
        "predicted", F.coalesce("predicted", F.when(other["n"] > 0, other["s"] / other["n"])))


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Per horizon, over scored tasks: their number, the mean squared error and the variance of the scores."""
    return predicted.where("score IS NOT NULL AND predicted IS NOT NULL").groupBy("horizon").agg(
        F.count("*").alias("tasks"), F.avg(F.pow(F.col("predicted") - F.col("score"), F.lit(2))).alias("mean_squared_error"),
        F.var_pop("score").alias("variance"))


def task_score_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Every task's replacement score per horizon as predicted from its text, next to the logged one."""
    return predict_scores(read_table(spark, root, TASKS), read_table(spark, root, TASK_LOG))
