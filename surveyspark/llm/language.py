"""Names the language of texts, also of code-switched ones, with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from surveyspark.llm.sampling import about
from surveyspark.llm.words import LETTERS, Words, fold, slices

BITS = 16  #: buckets of each feature table
SAMPLE_ROWS = 2000  #: labelled texts that the model is fitted on
CHAIN = 48  #: words of a training chain
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights of the field: ``lexicon`` by word, ``weights`` by affix and n-gram, ``moves`` between words."""

    languages: list[str]
    lexicon: np.ndarray
    lexicon_weight: float
    weights: np.ndarray
    moves: np.ndarray


def _features(words: Words, chosen: np.ndarray | slice = slice(None)) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
    """Groups of (places in ``chosen``, feature number): affixes of one to three bytes, then every three-byte run inside."""
    data, start, length = words.data, words.start[chosen], words.length[chosen]
    everything = slice(None)
    front, back = np.zeros(start.size, np.uint64), np.zeros(start.size, np.uint64)
    for n in range(3):
        has = length > n
        front = front * np.uint64(257) + np.where(has, data[start + np.minimum(n, length - 1)], 0)
        back = back * np.uint64(257) + np.where(has, data[start + np.maximum(length - 1 - n, 0)], 0)
        yield everything, fold(front * np.uint64(8) + np.uint64(n), BITS)
        yield everything, fold(back * np.uint64(8) + np.uint64(n + 3), BITS)
    active, at = np.flatnonzero(length > 3), 1
    while active.size:
        place = start[active] + at
        run = (data[place].astype(np.uint64) * np.uint64(257) + data[place + 1]) * np.uint64(257) + data[place + 2]
        yield active, fold(run * np.uint64(8) + np.uint64(6), BITS)
        at += 1
        active = active[length[active] > at + 2]


def _emissions(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-potential of each language at each word."""
    out = model.lexicon[fold(words.hashes()[0], BITS)] * np.float32(model.lexicon_weight)
    for index, feature in _features(words):
        out[index] += model.weights[feature]
    return out


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Posterior of each language at each word by forward-backward.

    ``first`` and ``length`` give the chains as ranges of rows of ``scores``.  All
    chains advance together, longest first, so a step is one matrix product.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max()).astype(local.dtype)
    forward, backward = local.copy(), np.ones_like(local)
    running = [int(np.searchsorted(-length, -t, side="left")) for t in range(int(length[0]) if length.size else 0)]
    for t, n in enumerate(running):  # chains longer than t
        at = first[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = first[:running[t]] + t
        value = (backward[at] * local[at]) @ step.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _lexicon(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log share of each in every bucket of words, over all of ``labelled`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for first, texts in slices(batch.column(1)):
                words = Words([t.decode("utf-8").lower().encode("utf-8", "replace") for t in texts], LETTERS)
                bucket, of = fold(words.hashes()[0], BITS), langs[first:first + len(texts)]
                for lang in set(of):
                    held = np.bincount(bucket[(of == lang)[words.row]], minlength=1 << BITS)
                    totals[lang] = totals.get(lang, 0) + held
        for lang, held in totals.items():
            seen = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(held[seen], pa.int64())], names=["lang", "bucket", "n"])

    counts = (labelled.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((1 << BITS, len(languages)), dtype=np.float64)
    table[counts["bucket"], counts["lang"].map({l: n for n, l in enumerate(languages)})] = counts["n"]
    share = (table + 0.5) / (table.sum(axis=0) + 1)
    return languages, np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_rows: int = SAMPLE_ROWS, epochs: int = 6, seed: int = 0) -> LanguageModel:
    """Fits the field on rows with a language; rows without one or without text are skipped.

    The lexicon counts the words of all rows in Spark.  Affix and n-gram weights
    and transitions are learned from about ``sample_rows`` distinct whole texts, chosen
    by a hash, however often each occurs.  Pieces of different languages are joined into
    chains, so the transitions have seen texts that switch.
    """
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).where(
        "lang is not null and text is not null")
    languages, lexicon = _lexicon(rows)
    k = len(languages)
    model = LanguageModel(languages, lexicon, 1.0, np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)))
    if k < 2:
        return model
    keyed = rows.withColumn("h", F.xxhash64("text", F.lit(seed)))
    texts = keyed.select("lang", "h").distinct().count()
    sample = (about(keyed, F.col("h"), sample_rows, texts).groupBy("lang", "h").agg(F.min("text").alias("text"))
              .toPandas().sort_values(["h", "lang"]))

    words = Words([t.lower().encode("utf-8", "replace") for t in sample["text"]], LETTERS)
    label = sample["lang"].map({l: n for n, l in enumerate(languages)}).to_numpy()[words.row]
    rng = np.random.default_rng(seed)
    cuts = np.sort(rng.choice(label.size, label.size // 12 + 1, replace=False)) if label.size else []
    pieces = [p for p in np.split(np.arange(label.size), cuts) if p.size]
    rng.shuffle(pieces)
    order = np.concatenate(pieces)
    order = order[:order.size // CHAIN * CHAIN] if order.size >= CHAIN else order
    width = min(CHAIN, order.size)
    lex = lexicon[fold(words.hashes()[0], BITS)]
    speed, moved = np.full((1 << BITS, k), 1e-6), np.full((k, k), 1e-6)
    chains = order.reshape(-1, width)
    for part in [p for _ in range(epochs) for p in np.array_split(rng.permutation(len(chains)), min(8, len(chains)))]:
        used = chains[part].ravel()
        own, groups, y = lex[used], list(_features(words, used)), label[used]
        scores = own * model.lexicon_weight
        for index, feature in groups:
            scores[index] += model.weights[feature]
        error = marginals(scores, model.moves, np.arange(len(part)) * width, np.full(len(part), width))
        pairs = _pair_marginals(scores, model.moves, error, width)
        inner = np.arange(y.size) % width > 0
        np.subtract.at(pairs, (y[np.flatnonzero(inner) - 1], y[inner]), 1.0)
        error[np.arange(y.size), y] -= 1.0
        error /= y.size
        gradient = np.zeros((1 << BITS, k))
        for index, feature in groups:
            for n in range(k):
                gradient[:, n] += np.bincount(feature, error[index, n], 1 << BITS)
        speed += gradient ** 2
        model.weights -= (0.1 * gradient / np.sqrt(speed)).astype(np.float32)
        pairs /= y.size
        moved += pairs ** 2
        model.moves -= 0.1 * pairs / np.sqrt(moved)
        model.lexicon_weight -= 0.1 * float((error * own).sum())
    return model


def _pair_marginals(scores: np.ndarray, moves: np.ndarray, single: np.ndarray, width: int) -> np.ndarray:
    """Expected number of each transition over chains of equal length."""
    k = scores.shape[1]
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(-1, width, k)
    step = np.exp(moves - moves.max())
    forward = local.copy()
    total = np.zeros((k, k))
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    single = single.reshape(-1, width, k)
    for t in range(1, width):
        into = forward[:, t - 1] @ step
        # P(a, b) = P(b) * P(a | b, words so far)
        total += step * (forward[:, t - 1].T @ (single[:, t] / np.maximum(into, 1e-30)))
        forward[:, t] *= into
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    return total


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row from its whole text.

    Every line is a chain of words.  A text's language is the one with the largest
    sum of posteriors over its words and ``score`` is its share; ties go to the
    first in alphabetical order.  A null text, or one without a letter, is ``und``
    with score 0, and so is every text if the model knows no language.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                         F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    k = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((batch.num_rows, max(k, 1)))
            for first, texts in slices(batch.column(1)) if k else ():
                words = Words([t.decode("utf-8").lower().encode("utf-8", "replace") for t in texts], LETTERS)
                if words.start.size:
                    begins = np.flatnonzero(np.diff(words.line, prepend=-1))
                    chance = marginals(_emissions(words, model), model.moves, begins,
                                       np.diff(begins, append=words.line.size))
                    texts_begin = np.flatnonzero(np.diff(words.row, prepend=-1))
                    totals[first + words.row[texts_begin]] = np.add.reduceat(chance.astype(np.float64), texts_begin)
            best, mass = totals.argmax(axis=1), totals.sum(axis=1)
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & (mass > 0)
            score = np.where(known, totals.max(axis=1) / np.where(mass > 0, mass, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, k)], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"])

    return source.mapInArrow(run, StructType([source.schema["doc_id"], StructField("lang_pred", StringType()),
                                              StructField("score", DoubleType())]))
