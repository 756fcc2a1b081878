"""Importance resampling, packing and whitening against brute force, on small made-up rows that include odd ones."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm.bidiagonal import right_singular
from surveyspark.llm.importance import features, gumbel_score, importance_weights, rank_highest, span_crcs
from surveyspark.llm.packing import Bins, cost, evolve, least_bins, pack, token_pieces
from surveyspark.llm.whitening import fit_whitening, on_grid, whiten

TEXTS = ["The cat sat", None, "", "étude ETUDE 42-b", "cat " * 30, "x" * 1000 + " " + "天气很好" * 60, "!?", "the cat sat on the mat"]


def test_span_crcs_match_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 60_000).astype(np.uint8)
    start = rng.integers(0, 20_000, 300)
    length = np.concatenate([rng.integers(0, 200, 290), [0, 1, 63, 64, 65, 127, 128, 129, 30_000, 40_000]])
    assert span_crcs(data, start, length).tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(start, length)]
    assert span_crcs(data, start[:0], length[:0]).size == 0


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 3])
def test_features_match_a_regular_expression(longest):
    row, bucket, words = features([(t or "").encode() for t in TEXTS], longest, 997)
    for n, text in enumerate(TEXTS):
        found, count = runs(text, longest)
        assert sorted(bucket[row == n].tolist()) == sorted(zlib.crc32(f.encode()) % 997 for f in found) and words[n] == count


def test_weights_match_brute_force(spark):
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(TEXTS * 2)], "doc_id long, text string, `a.b` int")
    docs = docs.withColumn("weight", F.lit("old"))
    target = spark.createDataFrame([("the cat sat on a mat",), (None,)], "text string")
    buckets = 50
    count = [[0] * buckets, [0] * buckets]
    for side, texts in enumerate((TEXTS * 2, ["the cat sat on a mat"])):
        for text in texts:
            for f in runs(text, 1)[0]:
                count[side][zlib.crc32(f.encode()) % buckets] += 1
    s, t = map(sum, count)
    gain = [math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(*count)]
    out = importance_weights(docs, target, buckets=buckets)
    assert out.columns == ["doc_id", "text", "a.b", "n_words", "n_features", "weight"]
    for r in out.collect():
        found = [gain[zlib.crc32(f.encode()) % buckets] for f in runs(r["text"], 1)[0]]
        assert (r["n_features"], r["weight"]) == (len(found), sum(found) // len(found) if found else 0)
    assert importance_weights(docs.where("false"), target).count() == 0
    assert {r["weight"] for r in importance_weights(docs.where("text is null"), target.where("false")).collect()} == {0}


def test_noise_and_ranks_match_brute_force(spark):
    rows = [(n, n % 7 * 100, n % 3 > 0) for n in range(300)] + [(None, 5, True)]
    scored = spark.createDataFrame(rows, "doc_id long, weight long, ok boolean").withColumn(
        "score", gumbel_score(F.col("weight"), F.col("doc_id"), 9))
    for r in scored.collect():
        h = int(hashlib.sha256(f"9:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        assert r["score"] == r["weight"] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    tied = scored.withColumn("score", F.floor(F.col("score") / 500)).withColumn("rank", F.lit("old"))
    order = sorted((-r["score"], r["doc_id"]) for r in tied.where("ok and doc_id is not null").collect())
    for size in (0, 1, 60, 200):
        got = rank_highest(tied.where("doc_id is not null"), size, F.col("ok"))
        assert got.count() == 300 and got.columns == ["doc_id", "weight", "ok", "score", "rank"]
        assert [r["doc_id"] for r in got.where("rank is not null").orderBy("rank").collect()] == [d for _, d in order[:size]]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_the_tokens_of_whole_texts(spark, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, "<|endoftext|> don't  stop\n\n", "a b c d e f g"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for capacity in (8, 1024):
        found = {}
        for r in token_pieces(docs, vocabulary, capacity).orderBy("doc_id", "piece").collect():
            ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
            before = found.setdefault(r["doc_id"], [])
            assert (r["start"], r["length"]) == (len(before), len(ids)) and (r["piece"] == 0 or len(ids) == capacity)
            assert 0 < len(ids) <= capacity
            before += ids
        assert found == {n: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}


def test_evolution_reaches_the_best_packing():
    rng = np.random.default_rng(2)
    cuts = [np.diff([0, *np.sort(rng.choice(np.arange(1, 100), 3, replace=False)), 100]) for _ in range(200)]
    lengths = np.sort(np.concatenate(cuts))[::-1]  # packs into 200 full bins
    assert least_bins(lengths, 100) == 200
    population = evolve([], lengths, 100, (1,))
    assert cost(population[0], lengths, 100)[0] <= 201
    assert least_bins(np.array([60, 60, 60, 50, 45]), 100) == 4
    bins = Bins([30, 10], 100)
    assert [bins.put(n) for n in (10, 25, 10, 90, 10, 5)] == [1, 0, 2, 2, 3, 0]


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = np.random.default_rng(3)
    sizes = [*rng.integers(1, 65, 3000).tolist(), *[64] * 5, *[1] * 3]
    pieces = spark.createDataFrame([(n % 2900, s, n) for n, s in enumerate(sizes)], "doc_id long, length int, `a.b` int")
    packed = pack(pieces.withColumn("offset", F.lit("old")), 64, part_rows=1000)
    assert packed.columns == ["doc_id", "length", "a.b", "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(r["a.b"] for r in rows) == list(range(len(sizes)))
    held = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held.get(r["sequence_id"], 0)
        held[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(held.values()) <= 64 and len(held) <= least_bins(np.array(sizes), 64) + 8
    assert pack(pieces.where("false"), 64).count() == 0
    assert pack(pieces.where("length = 64"), 64).select("sequence_id").distinct().count() == sizes.count(64)


@pytest.mark.parametrize("name", ["random", "graded", "pairs", "equal", "low rank", "zero", "single"])
def test_singular_vectors_match_numpy(name):
    rng = np.random.default_rng(4)
    a = {"random": rng.normal(size=(30, 30)), "graded": rng.normal(size=(20, 20)) * 10.0 ** -np.arange(20),
         "pairs": np.kron(np.eye(2), rng.normal(size=(12, 12))) @ np.linalg.qr(rng.normal(size=(24, 24)))[0],
         "equal": np.diag([2.0, 2.0, 1.0, 1.0, 1.0]), "low rank": rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20)),
         "zero": np.zeros((4, 4)), "single": np.array([[-3.0]])}[name]
    values, vectors = right_singular(a, 10)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * expected[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-11)
    assert np.allclose(vectors @ a.T @ a, values[:len(vectors), None] * vectors, atol=1e-13 * max(expected[0], 1e-300))


def test_whitening_matches_dense_algebra(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(n + 1000, v.tolist()) for n, v in enumerate(x[:50])]
    odd = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [float("nan")] * 12), (2004, [1e300] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    grid = on_grid(table)
    model, error = fit_whitening(grid, 5)
    fitted = np.unique(np.floor(64 * x).astype(np.int64) + 1_000_000, axis=0)
    centred = fitted - fitted.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    assert model.n == len(fitted) and np.array_equal(model.sums, fitted.sum(axis=0)) and error < 1e-10
    assert np.allclose(model.variances, variances[::-1][:5], rtol=1e-11) and math.isclose(model.total, variances.sum(), rel_tol=1e-12)
    got = {r["id"]: r for r in whiten(grid, model).collect()}
    assert set(got) == {r[0] for r in rows}
    for n, v in rows:
        own = np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000
        assert got[n]["deviation"] == sum(int(d) ** 2 for d in own * len(fitted) - fitted.sum(axis=0))
        white = (own - fitted.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
        assert np.allclose(np.abs(got[n]["white"]), np.abs(white), atol=1e-8)


def test_whitening_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(n, [float(n % 3), 0.0, 1.0]) for n in range(9)], "vec_id long, embedding array<double>")
    model, _ = fit_whitening(on_grid(table))
    assert model.n == 3 and len(model.variances) == 1
    for some in ("false", "vec_id = 1"):
        grid = on_grid(table.where(some))
        model, error = fit_whitening(grid)
        assert len(model.variances) == 0 and error == 0 and whiten(grid, model).count() == grid.count()
    mixed = on_grid(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    with pytest.raises(ValueError, match="different lengths"):
        fit_whitening(mixed)
