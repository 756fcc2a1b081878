"""Prepares a training corpus: language, near copies, benchmark leaks, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.llm.contamination import without_overlaps
from surveyspark.llm.language import UNDETERMINED, predict_language, train_language_model
from surveyspark.llm.mixing import mix
from surveyspark.llm.sharding import even_tree, place
from surveyspark.llm.simhash import without_near_copies
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table

SHARDS = 40
LEAST_CERTAINTY = 0.5  #: share of a text that its language must have
MOST_REPEATS = 2.0  #: how often the scarcest source is read while the largest is read once


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one known language; texts without a letter and even mixtures go."""
    model = train_language_model(docs)
    rows = docs.select(F.struct(*[F.col(ident(c)) for c in docs.columns]).alias("row"), docs["text"])
    named = predict_language(rows, model, id_col="row")
    return named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).select("doc_id.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return without_near_copies(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def even_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources repeated until the sources have their weights."""
    row = F.struct(*[F.col(ident(c)) for c in docs.columns]).alias("row")  # keeps columns that are named like those of the mix
    return mix(docs.select("doc_id", "source", "text", row), max_repeats=MOST_REPEATS).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there."""
    return place(docs, even_tree(SHARDS))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark leaks", no_benchmark_passages),
    ("source mix", even_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus from the ``documents`` table; each stage is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
