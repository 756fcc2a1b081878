"""The corpus pipeline on made-up tables with odd columns, and repairs of single operators."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from surveyspark.llm.secrets import find_secrets, labelled_samples, markov_score, secret_report, train_markov
from surveyspark.llm.sharding import even_tree, place, shard_of, with_one_more

ODD = {"my note": "string", "a.b": "int", "_place": "long", "_block": "long", "mix_weight": "string", "row": "int", "_leak_id": "string"}


def test_every_column_comes_through_every_stage(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for n, (name, kind) in enumerate(ODD.items()):
        docs = docs.withColumn(name, (F.col("doc_id") * 10 + n).cast(kind))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    short = spark.createDataFrame([(-1, "in"), (-2, None), (-3, "der")], "item_id long, text string")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").unionByName(short).write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard", "slot"]
    for row in out.collect():
        for n, (name, kind) in enumerate(ODD.items()):
            value = row["doc_id"] * 10 + n
            assert row[name] == (str(value) if kind == "string" else value)
    plain = corpus_pipeline.run(spark, sf0001)
    kept = {r["doc_id"] for r in plain.select("doc_id").collect()}
    assert {r["doc_id"] for r in out.select("doc_id").collect()} == kept and len(kept) > 80


def test_growing_trees_moves_keys_only_into_the_new_shard(spark):
    keys = spark.range(4000)
    for count in (1, 9, 40, 49):
        tree = even_tree(count)
        moved = keys.select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), with_one_more(tree, count)).alias("b"))
        assert {r["b"] for r in moved.where("a <> b").collect()} == {count}
    same = place(spark.createDataFrame([(1, 2)], "doc_id long, `order` int"), even_tree(3))
    assert same.columns == ["doc_id", "order", "shard", "slot"] and same.first()["order"] == 2


def documents_with_secrets(spark, extra):
    # invented credentials in invented code, made up for this test
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["customer", "invoice", "total", "update", "address", "service", "manager", "request", "handler", "default"]
    texts = [f"password = '{''.join(rng.choices(letters, k=32))}' {'_'.join(rng.sample(words, 3))} {rng.choice(words)}" for _ in range(300)]
    return spark.createDataFrame(list(enumerate(texts)) + [(1000 + n, t) for n, t in enumerate(extra)], "doc_id long, text string")


def test_models_find_random_strings_outside_the_fixed_formats(spark):
    found, ordinary = "x7Qp9ZrT2kLmV8sWbN4yHd6G", "default_customer_address_update_request_handler"
    docs = documents_with_secrets(spark, [f"key is {found} ok", f"call {ordinary} now"])
    spans = {r["doc_id"]: r["spans"] for r in secret_report(docs).where("doc_id >= 1000").collect()}
    assert spans == {1000: f"random:7:{7 + len(found)}", 1001: ""}


def test_scores_match_a_plain_sum_and_long_strings_take_linear_time(spark):
    ratios = train_markov(labelled_samples(documents_with_secrets(spark, [])))
    texts = ["", "a", "password", "x7Qp9ZrT2kLm", "aé b"]
    table = np.array(ratios).reshape(96, 96)
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", markov_score(F.col("t"), ratios).alias("s")).collect():
        codes = [ord(c) - 32 for c in r["t"]]
        want = sum(round(table[a, b], 4) for a, b in zip(codes, codes[1:]) if max(a, b) < 96)
        assert abs(r["s"] - want) < 1e-6
    long = spark.createDataFrame([("Ab1/" * 250_000,)], "text string")
    start = time.time()
    assert len(find_secrets(long, ratios).first()["secret_spans"]) <= 1
    assert time.time() - start < 20
