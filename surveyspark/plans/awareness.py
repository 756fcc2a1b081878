"""Respondents' perceived risk against the model-assessed risk of their own occupation.

Each respondent's latest response gives a subjective rating and an
occupation code; the occupation score table gives, per horizon, the mean
model score of the occupation's tasks.  The question is how closely the
two agree across respondents, per horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.casts import cast_coerce
from surveyspark.operators.dedup import latest_per_key
from surveyspark.operators.reshape import horizon_column
from surveyspark.plans.responses import load_responses
from surveyspark.plans.scores import occupation_score_table


def occupation_rating_sums(responses: DataFrame) -> DataFrame:
    """Per occupation code: respondents with a readable subjective rating, its sums and range.

    Resubmissions and exported copies resolve to each respondent's latest
    response first.  Both steps are partial aggregates, so an occupation
    holding a large share of respondents sends one partial row per
    partition, never its rows, through the shuffle.
    """
    latest = latest_per_key(responses.select("respondent_id", "occupation_code", "subjective",
                                             "received_at", "submitted_at"),
                            ["respondent_id"], ["received_at", "submitted_at"])
    y = cast_coerce("subjective")
    rated = latest.select("occupation_code", y.alias("y")).filter(
        F.col("occupation_code").isNotNull() & F.col("y").isNotNull())
    return rated.groupBy("occupation_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.min("y").alias("low"), F.max("y").alias("high"))


def occupation_risk_awareness(spark: SparkSession, root: str) -> DataFrame:
    """Per horizon: Pearson r across respondents between subjective rating and occupation score.

    The occupation score is constant within an occupation, so the
    respondent-level sums follow from the per-occupation ones:
    sum x = sum n*x, sum x^2 = sum n*x^2, sum xy = sum x*(sum y).  The join
    therefore pairs one row per occupation on both sides, whatever the
    skew of occupations among respondents.  Occupations without a mean
    score for a horizon leave that horizon's pairs.  Output: matched
    occupations, respondents n, r, se = sqrt((1 - r^2)/(n - 2)) and the
    one-se band.
    """
    sums = occupation_rating_sums(load_responses(spark, root))
    scores = occupation_score_table(spark, root).select("occupation_code", *[
        horizon_column(h) for h in presets.HORIZONS])
    per_h = F.explode(F.array(*[
        F.struct(F.lit(i).alias("horizon_order"), F.lit(h).alias("horizon"),
                 F.col(horizon_column(h)).alias("x"))
        for i, h in enumerate(presets.HORIZONS, start=1)]))
    pairs = (sums.join(scores, "occupation_code")
             .select("n", "sy", "syy", "low", "high", per_h.alias("h"))
             .select("h.horizon_order", "h.horizon", "h.x", "n", "sy", "syy", "low", "high")
             .filter(F.col("x").isNotNull() & ~F.isnan("x")))
    x, n = F.col("x"), F.col("n")
    agg = pairs.groupBy("horizon_order", "horizon").agg(
        F.count(F.lit(1)).alias("occupations"), F.sum(n).alias("n"),
        F.sum(n * x).alias("__sx"), F.sum(n * x * x).alias("__sxx"),
        F.sum("sy").alias("__sy"), F.sum("syy").alias("__syy"), F.sum(x * F.col("sy")).alias("__sxy"),
        ((F.min(x) < F.max(x)) & (F.min("low") < F.max("high"))).alias("__varies"))
    total = F.col("n").cast("double")
    vx = F.col("__sxx") - F.col("__sx") * F.col("__sx") / total
    vy = F.col("__syy") - F.col("__sy") * F.col("__sy") / total
    cxy = F.col("__sxy") - F.col("__sx") * F.col("__sy") / total
    r = F.when(F.col("__varies") & (vx > 0) & (vy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    out = agg.withColumn("r", r)
    se = F.when(F.col("n") > 2, F.sqrt((F.lit(1.0) - F.col("r") * F.col("r")) / (F.col("n") - 2)))
    out = out.withColumn("se", se)
    return out.select("horizon_order", "horizon", "occupations", "n", "r", "se",
                      (F.col("r") - F.col("se")).alias("lower"), (F.col("r") + F.col("se")).alias("upper"))
