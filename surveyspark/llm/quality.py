"""Scores text quality with random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from surveyspark.llm.sampling import about
from surveyspark.llm.words import Words, fold, slices

BITS = 14  #: words share 2 ** BITS vectors
SIZE = 32  #: entries of a vector
REACH = 2  #: neighbours on each side that make up a word's context
POOLED = 2 * SIZE + 1  #: entries of a pooled document
SAMPLE_ROWS = 20_000  #: labelled documents that the network is fitted on


def _index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The two entries and signs of each bucket's sparse random index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (1 << BITS, 2)), rng.choice([-1.0, 1.0], (1 << BITS, 2))


def train_vectors(docs: DataFrame, text_col: str = "text", seed: int = 0) -> np.ndarray:
    """Context vector of each word bucket, from every word of ``docs``.

    A word's vector is the sum of the sparse random vectors of the words and marks
    next to it, scaled to length 1.  Each task adds up its own table and Spark sums
    the tables bucket by bucket, so the result has a fixed size.
    """
    entry, sign = _index_vectors(seed)
    cells = (1 << BITS) * SIZE

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words = Words(texts)
                bucket = fold(words.hashes()[0], BITS)
                for gap in range(1, REACH + 1):
                    near = words.row[gap:] == words.row[:-gap]
                    a, b = bucket[gap:][near], bucket[:-gap][near]
                    for word, beside in ((a, b), (b, a)):
                        for n in range(2):
                            total += np.bincount(word * SIZE + entry[beside, n], sign[beside, n], cells)
        table = total.reshape(-1, SIZE)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *[pa.array(table[seen, n]) for n in range(SIZE)]],
                                         names=["bucket", *[f"v{n}" for n in range(SIZE)]])

    columns = [f"v{n}" for n in range(SIZE)]
    sums = (docs.select(docs[text_col]).mapInArrow(add, "bucket int, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors = np.zeros((1 << BITS, SIZE))
    vectors[sums["bucket"]] = sums[columns]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, pooled)``: what the word vectors of a whole text have in common.

    These are their mean, their spread and the share of words that repeat one of
    the two before them; all zeros for a text without words.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, POOLED), dtype=np.float32)
            for first, texts in slices(batch.column(1)):
                words = Words(texts)
                if words.start.size:
                    begins = np.flatnonzero(np.diff(words.row, prepend=-1))
                    count = np.diff(begins, append=words.row.size)[:, None]
                    bucket = fold(words.hashes()[0], BITS)
                    own = vectors[bucket]
                    again = np.zeros(bucket.size, dtype=bool)
                    for gap in (1, 2):
                        again[gap:] |= (bucket[gap:] == bucket[:-gap]) & (words.row[gap:] == words.row[:-gap])
                    mean = np.add.reduceat(own, begins) / count
                    spread = np.sqrt(np.maximum(np.add.reduceat(own * own, begins) / count - mean ** 2, 0))
                    out[first + words.row[begins]] = np.hstack(
                        [mean, spread, np.add.reduceat(again, begins, dtype=np.float64)[:, None] / count])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(out), pa.list_(pa.float32()))],
                                             names=["doc_id", "pooled"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, pooled array<float>")


@dataclass
class Network:
    """Two layers over standardised inputs, with the temperature that calibrates its logit."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1)
        return hidden @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 1500, seed: int = 0) -> Network:
    """Fits the network by Adam on four fifths of the rows and the temperature on the rest.

    Without rows of both labels it answers with the smoothed share of label 1.
    """
    rng = np.random.default_rng(seed)
    share = (y.sum() + 1) / (y.size + 2)
    size = x.shape[1] if x.ndim == 2 else POOLED
    net = Network(np.zeros(size), np.ones(size), np.zeros((size, hidden)), np.zeros(hidden), np.zeros(hidden),
                  float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return net
    net.centre, net.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    net.w1, net.w2 = rng.normal(0, size ** -0.5, (size, hidden)), rng.normal(0, hidden ** -0.5, hidden)
    order = rng.permutation(y.size)
    held, fit = order[:y.size // 5], order[y.size // 5:]
    x1 = (x - net.centre) / net.scale
    params = [net.w1, net.b1, net.w2, np.array([net.b2])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        part = rng.choice(fit, min(256, fit.size), replace=False)
        h = np.tanh(x1[part] @ params[0] + params[1])
        error = (1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30))) - y[part]) / part.size
        back = np.outer(error, params[2]) * (1 - h * h)
        gradients = [x1[part].T @ back + 1e-4 * params[0], back.sum(axis=0), h.T @ error + 1e-4 * params[2],
                     np.array([error.sum()])]
        for p, g, m, v in zip(params, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    net.b2 = float(params[3][0])
    if held.size:
        logit, target = net.logit(x[held]), y[held]
        tried = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(target == 1, -1, 1) * logit / t).mean() for t in tried]
        net.temperature = float(tried[int(np.argmin(loss))])
    return net


def train_quality(pooled: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                  sample_rows: int = SAMPLE_ROWS) -> Network:
    """Fits the network on about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds one 0 or 1 per id in ``label_col``; null labels are skipped.
    """
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].alias("y")).where("y is not null")
    chosen = about(known, F.col("doc_id"), sample_rows)
    rows = pooled.join(F.broadcast(chosen), "doc_id").select("doc_id", "pooled", "y").toPandas().sort_values(["doc_id", "y"])
    x = np.stack(rows["pooled"]) if len(rows) else np.zeros((0, POOLED))
    return train_network(x.astype(np.float64), rows["y"].to_numpy(dtype=np.float64))


def score_quality(pooled: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)``: the chance that a document has label 1; an empty text is scored like any other."""
    kind = pooled.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probability(x.astype(np.float64)))],
                                             names=["doc_id", "score"])

    return pooled.select("doc_id", "pooled").mapInArrow(run, f"doc_id {kind}, score double")
