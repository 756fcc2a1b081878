"""Mixes sources to target weights by temperature, realised as permuted passes over each source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

#: A source's pass is cut into 2 ** BLOCK_BITS blocks of its permutation.
BLOCK_BITS = 12
#: Parts into which one look at the source totals divides the range of exponents.
PARTS = 16


def word_count(text: Column) -> Column:
    """Words of a text (0 for null), the unit of shares and budgets."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"\s+"), "")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """Largest exponent in 0 to 1 that meets the target, for ``(source, tokens)`` totals.

    Weights are token shares raised to the exponent, then normalised: 1 keeps the
    shares and 0 makes all sources equal.  ``min_entropy`` (nats) asks for weights
    at least that even; more than equal weights have gives 0.  ``max_repeats``
    asks for the most even weights that read no source more than that many times
    while the most plentiful one is read once.  Every look at the totals is one
    aggregate, so they never leave Spark, however many sources there are.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    total = totals.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    logs = totals.where("tokens > 0").select(F.ln(F.col("tokens") / total).alias("s"))
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * n / PARTS for n in range(PARTS + 1)]
        row = logs.agg(*[_measure(a, max_repeats is not None).alias(f"a{n}") for n, a in enumerate(tried)]).first()
        # both measures fall as the exponent rises
        limit = math.log(max(1.0, max_repeats)) if max_repeats is not None else min_entropy
        above = sum(value > limit for value in row)
        if above == 0:
            return low
        if above > PARTS:
            return high
        low, high = tried[above - 1], tried[above]
    return high if max_repeats is not None else low


def _measure(exponent: float, repeats: bool) -> Column:
    """Log of the highest repeats, or the entropy, of the weights at an exponent; ``s`` is a log share."""
    s = F.col("s")
    if repeats:
        return (1 - exponent) * (F.max(s) - F.min(s))
    z = F.sum(F.exp(s * exponent))
    return F.ln(z) - F.sum(F.exp(s * exponent) * s * exponent) / z


def mix(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
        budget: int | None = None, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
        seed: int = 0) -> DataFrame:
    """Rows of ``docs`` as often as the mix reads them, with ``mix_pass``, ``mix_order`` and ``mix_weight``.

    A source's budget is its weight times ``budget`` words.  Without one, the
    budget is the smallest that reads every source at least once, so no row is
    lost.  Each source is read in whole passes, then in one cut pass: its
    permutation (a hash of the id) is followed block by block up to the budget,
    and the last block row by row.  Sorting by ``mix_pass``, ``mix_order`` gives a
    stream in which every pass has its own order of blocks.

    Null sources form one source.  Sources without words have no weight and are
    read once.  Rows that share an id share a place in the permutation, so they
    stay or go together.  Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    source, text = F.col(ident(source_col)), F.col(ident(text_col))
    place = F.xxhash64(F.lit(seed), F.col(ident(id_col)))
    sized = docs.select(source.alias("source"), word_count(text).alias("tokens"), place.alias("place"))
    blocks = (sized.groupBy("source", F.shiftright("place", 64 - BLOCK_BITS).alias("block"))
              .agg(F.sum("tokens").alias("tokens")))
    blocks = materialize(blocks, new_work_dir(spark, "mix"))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    plan = _budgets(totals, find_exponent(totals, max_repeats, min_entropy), budget)
    plan = materialize(_cut(sized, blocks, plan), new_work_dir(spark, "mix")).withColumnRenamed("source", "_source")

    new = ("mix_pass", "mix_order", "mix_weight")
    rows = docs.select(F.struct(*[F.col(ident(c)) for c in docs.columns if c not in new]).alias("row"),
                       source.alias("source"), place.alias("place"))
    reads = F.col("_passes") + F.when(F.col("place") < F.col("_cut"), 1).otherwise(0)
    return (rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
            .select("row", "place", F.col("_weight").alias("mix_weight"), reads.alias("reads"),
                    F.explode(F.sequence(F.lit(0), F.greatest(reads, F.lit(1)) - 1)).alias("mix_pass"))
            .where("reads > 0")
            .select("row.*", "mix_weight", "mix_pass", F.xxhash64("mix_pass", F.shiftright("place", 64 - BLOCK_BITS)).alias("mix_order")))


def _budgets(totals: DataFrame, exponent: float, budget: int | None) -> DataFrame:
    """Per source: ``_weight``, whole ``_passes`` and the ``left`` words of the cut pass."""
    z, scale = totals.where("tokens > 0").agg(
        F.sum(F.pow("tokens", F.lit(exponent))), F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    z, scale = z or 1.0, scale or 1.0
    weight = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent)) / z).otherwise(0.0)
    words = F.round(weight * (budget if budget is not None else z * scale)).cast("long")
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("words") / F.col("tokens"))).otherwise(1).cast("int")
    return (totals.select("source", "tokens", weight.alias("_weight"), words.alias("words"))
            .select("source", "_weight", passes.alias("_passes"), (F.col("words") - passes * F.col("tokens")).alias("left")))


def _cut(sized: DataFrame, blocks: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with ``_cut``: rows placed below it belong to the cut pass of their source."""
    until = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = blocks.withColumn("upto", F.sum("tokens").over(until)).withColumnRenamed("source", "s")
    last = (reached.join(plan, reached["s"].eqNullSafe(plan["source"])).where("left > 0 and upto > left")
            .groupBy("source", "left").agg(F.min(F.struct("block", (F.col("upto") - F.col("tokens")).alias("before"))).alias("b"))
            .select(F.col("source").alias("s"), F.col("b.block").alias("block"), (F.col("left") - F.col("b.before")).alias("room")))
    inside = (sized.join(F.broadcast(last), sized["source"].eqNullSafe(last["s"])
                         & (F.shiftright("place", 64 - BLOCK_BITS) == last["block"]))
              .groupBy("s", "room", "place").agg(F.sum("tokens").alias("tokens")))
    rows = Window.partitionBy("s").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (inside.withColumn("upto", F.sum("tokens").over(rows)).where("upto > room")
            .groupBy("s").agg(F.min("place").alias("_cut")))
    return (plan.join(cuts, plan["source"].eqNullSafe(cuts["s"]), "left")
            .select("source", "_weight", "_passes", F.coalesce("_cut", F.lit(-2 ** 63)).alias("_cut")))
