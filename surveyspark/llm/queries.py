"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import glob
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from surveyspark.llm.contamination import benchmark_overlaps
from surveyspark.llm.importance import LEAST_WORDS, gumbel_score, importance_weights, rank_highest
from surveyspark.llm.language import predict_language, train_language_model
from surveyspark.llm.mixing import mix
from surveyspark.llm.neighbours import near_duplicate_vectors
from surveyspark.llm.packing import pack, token_pieces
from surveyspark.llm.quality import pool, score_quality, train_quality, train_vectors
from surveyspark.llm.secrets import secret_report
from surveyspark.llm.sharding import even_tree, place, shard_of, with_one_more
from surveyspark.llm.simhash import simhash_groups
from surveyspark.llm.tokens import read_pieces, token_counts
from surveyspark.llm.toxicity import score_toxicity, train_toxicity
from surveyspark.llm.whitening import fit_whitening, on_grid, whiten
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize, read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the group of near copies it belongs to."""
    groups = simhash_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and how closely they repeat it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return benchmark_overlaps(docs, read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other random strings in every document, as spans."""
    return secret_report(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training stream's reads of each document, with sources evened out by temperature."""
    return mix(read_table(spark, root, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "mix_pass", "mix_order", "mix_weight")


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Each document's shard and slot, and the shard it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    docs = docs.withColumn("grown_shard", shard_of(docs["doc_id"], with_one_more(even_tree(shards), shards)))
    return place(docs, even_tree(shards)).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 falls in one of ``folds`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, predicted by a model that has not seen a third of them."""
    docs = read_table(spark, root, "documents")
    model = train_language_model(docs.where(~held_out(3, 1)))
    return predict_language(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, from examples outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    index, counted = train_toxicity(docs, labels.where(~held_out(5, 0)), "toxic")
    return score_toxicity(counted, index).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, from labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    pooled = materialize(pool(docs, train_vectors(docs)), new_work_dir(spark, "pooled"))
    network = train_quality(pooled, labels.where(~held_out(5, 0)), "quality")
    return score_quality(pooled, network).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document, by a SentencePiece model file.

    Without a path it takes the ``.model`` file in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or sorted(glob.glob(os.path.join(os.environ["TOKENIZER_DIR"], "*.model")))[0]
    return token_counts(read_table(spark, root, "documents"), read_pieces(path))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links between near-equal embeddings of one label, and which vector of each group to keep."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def resampled_documents(spark: SparkSession, root: str, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Each document's likeness to the benchmark, and its rank if it is among the tenth drawn by it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    weighed = importance_weights(docs, read_table(spark, root, "benchmark")).drop("text")
    scored = materialize(weighed.withColumn("score", gumbel_score(F.col("weight"), F.col("doc_id"), seed)), new_work_dir(spark, "scored"))
    eligible = F.col("n_words") >= LEAST_WORDS
    drawn = rank_highest(scored, scored.where(eligible).count() * percent // 100, eligible)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the training sequences, by a byte-level BPE vocabulary file.

    Without a path it takes ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_table(spark, root, "documents"), file.read())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's leading whitened components, with the share of the variance each explains."""
    x = on_grid(read_table(spark, root, "embeddings"))
    model, error = fit_whitening(x)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    parts = whiten(x, model).select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return parts.select(F.col("id").alias("vec_id"), (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
                        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
