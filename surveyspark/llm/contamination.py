"""Finds benchmark passages inside training documents, also with some words changed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

#: Word offsets that each spaced seed hashes; the offsets between them may differ. Any 13 words of
#: which two are substituted still hold one of the seeds intact.
MASKS = ((0, 1, 2, 3, 5, 9), (0, 2, 5, 6, 7, 8))
WINDOW = 13
LEAST_WORDS = 5  #: words of the shortest item whose passages remove documents
MIN_EQUAL = 11
#: Benchmark seeds broadcast at once (about 100 MB); more seeds take more passes over the documents.
SEEDS_PER_PASS = 1_000_000
#: Scripts written without spaces; each of their letters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits, and single letters of scripts without spaces."""
    gaps, text = r"[^\p{L}\p{N}]+", F.lower(text)
    letters = F.split(text, f"{gaps}|(?<={UNSPACED})|(?={UNSPACED})")  # slow, so only for texts that need it
    return F.array_remove(F.when(text.rlike(UNSPACED), letters).otherwise(F.split(text, gaps)), "")


def _run(words: Column) -> Column:
    return F.xxhash64(F.lit(len(MASKS)), words)


def _seeds(table: DataFrame, runs: Sequence[int] = ()) -> DataFrame:
    """One row per word position ``at`` and spaced seed of the ``words`` column, with its hash ``key``.

    ``runs`` adds the hashes of all runs of those numbers of words, also of short texts.
    """
    last = F.size("words") - 1
    placed = (table.where(F.size("words") >= min([WINDOW, *runs]))
              .withColumn("at", F.explode(F.sequence(F.lit(0), last))))
    keys = [F.when((F.size("words") >= WINDOW) & (F.col("at") + mask[-1] <= last),
                   F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + o) for o in mask]))
            for n, mask in enumerate(MASKS)]
    keys += [F.when(F.col("at") + n - 1 <= last, _run(F.slice("words", F.col("at") + 1, n))) for n in runs]
    return placed.withColumn("key", F.explode(F.array(*keys))).where("key is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       seeds_per_pass: int = SEEDS_PER_PASS) -> DataFrame:
    """Documents that hold a benchmark passage: ``(doc_id, text_key, item_id, equal_words, first_word)``.

    Both sides hash spaced seeds, which skip some words, and are joined on the
    hashes.  Around every hit the two texts are laid side by side; the hit counts
    if ``WINDOW`` consecutive words hold ``MIN_EQUAL`` or more equal ones in place.
    There is one row per document text and item: the most equal words of a window
    and the word index of the first counted hit.

    An item of fewer than ``WINDOW`` words counts where a document holds all of
    them in a row; other items never match a document that short.  Null texts and
    texts without words never match.  Repeated benchmark rows count once.  ``text_key`` (a hash of the text)
    tells apart rows that share an id.  The benchmark's seeds are broadcast in
    passes of a bounded size, so the document side is never shuffled.
    """
    spark = docs.sparkSession
    items = (benchmark.select(benchmark[item_col].alias("item_id"), words_of(benchmark[item_text_col]).alias("words"))
             .distinct().withColumn("item_key", F.xxhash64("item_id", "words")))
    items = materialize(items, new_work_dir(spark, "benchmark"))
    short = items.where(F.size("words").between(1, WINDOW - 1))
    runs = sorted(r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect())
    seeds = materialize(_seeds(items).select("key", "item_key", F.col("at").alias("item_at"))
                        .unionByName(short.select(_run(F.col("words")).alias("key"), "item_key", F.lit(0).alias("item_at"))),
                        new_work_dir(spark, "benchmark"))
    passes = max(1, math.ceil(seeds.count() / seeds_per_pass))

    placed = _seeds(docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_key"),
                                words_of(docs[text_col]).alias("words")), runs)
    before = F.least("at", "item_at", F.lit(WINDOW - 1))
    hits = []
    for n in range(passes):
        block = seeds.where(F.pmod("item_key", F.lit(passes)) == n)
        hits.append(placed.join(F.broadcast(block), "key").select(
            "doc_id", "text_key", "item_key", "at", (F.col("item_at") - before).alias("item_from"),
            F.slice("words", F.col("at") - before + 1, before + WINDOW).alias("near")))
    found = reduce(DataFrame.unionByName, hits).join(items, "item_key")
    return (found.withColumn("equal_words", _most_equal(F.col("near"), F.slice("words", F.col("item_from") + 1, F.size("near"))))
            .where(F.col("equal_words") >= F.when(F.size("words") < WINDOW, F.size("words")).otherwise(MIN_EQUAL))
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max("equal_words").alias("equal_words"), F.min("at").alias("first_word")))


def _most_equal(a: Column, b: Column) -> Column:
    """Most equal words in place over any ``WINDOW`` consecutive positions."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x == y).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(a) - WINDOW + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(same, s, WINDOW), F.lit(0), lambda n, x: n + x)))


def without_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged.

    Items of fewer than ``least_words`` words remove nothing, as their words also stand in
    documents that never saw the benchmark; ``benchmark_overlaps`` still reports them.
    """
    benchmark = benchmark.where(F.size(words_of(benchmark["text"])) >= least_words)
    leaks = benchmark_overlaps(docs, benchmark, id_col, text_col).select("doc_id", "text_key").distinct()
    leaks = materialize(leaks, new_work_dir(docs.sparkSession, "leaks"))
    same = docs[id_col].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs[text_col]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
