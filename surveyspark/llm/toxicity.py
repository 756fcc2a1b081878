"""Scores texts by their nearest labelled examples under exact TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from surveyspark.llm.sampling import about
from surveyspark.llm.words import LETTERS, Words, slices
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

EXAMPLES = 2000  #: labelled documents of each class that serve as examples
NEIGHBOURS = 15
BLOCK = 64  #: examples per block of the index
FIRST_BLOCKS = 8  #: blocks opened to find the bar for the others
COMMON = 512  #: terms of the most examples, whose weights are kept as full tables
TOGETHER = 128  #: texts searched at once


def _bar(score: np.ndarray) -> float:
    """Just below the score of the last neighbour held, so that ties pass; just above 0 while there are too few."""
    return max(float(np.partition(score, -NEIGHBOURS)[-NEIGHBOURS]) - 2e-9 if score.size > NEIGHBOURS else 0.0, 1e-300)


def _places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``size`` that start at ``begin``, one range after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, in lower case."""
    words = Words([t.decode("utf-8").lower().encode("utf-8", "replace") for t in texts], LETTERS)
    return words.row, words.hashes()[0].view(np.int64)


def vocabulary(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of all words of a table with one column of texts."""

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_terms(part)[1]))], names=["term"])

    return np.sort(texts.mapInArrow(once, "term long").distinct().toPandas()["term"].to_numpy(dtype=np.int64))


def count_terms(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, term, times)``: places in ``terms`` of those in each whole text, and how often they occur."""
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list = [[]] * batch.num_rows
            times: list = [[]] * batch.num_rows
            for first, texts in slices(batch.column(1)) if terms.size else ():
                rows, own = _terms(texts)
                place = np.minimum(np.searchsorted(terms, own), terms.size - 1)
                hit = terms[place] == own
                pairs, count = np.unique(rows[hit] * terms.size + place[hit], return_counts=True)
                row, term = np.divmod(pairs, terms.size)
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                for a, b in zip(begins, np.append(begins[1:], row.size)):
                    found[first + row[a]], times[first + row[a]] = term[a:b], count[a:b]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "term", "times"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, term array<int>, times array<int>")


def _document_frequency(counted: DataFrame, size: int) -> np.ndarray:
    """In how many rows of ``counted`` each of ``size`` terms occurs; every task adds up its own rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["term", "n"])

    sums = counted.select("term").mapInArrow(add, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(size)
    frequency[sums["term"]] = sums["n"]
    return frequency


@dataclass
class ExampleIndex:
    """Weights of the terms of labelled examples, which are cut into blocks of ``BLOCK``.

    The ``COMMON`` terms that most examples have would make the longest lists, so
    their weights are tables instead: term t is row ``place[t]`` of each block's table
    in ``common``, and ``most`` holds its largest weight in each block.  Any other term
    has -1 there and an inverted list, entries ``cuts[t]`` to ``cuts[t + 1]`` of
    ``example`` and ``weight``.
    """

    factor: np.ndarray  #: weight of one occurrence of each term
    label: np.ndarray
    example_id: np.ndarray
    place: np.ndarray
    common: np.ndarray
    most: np.ndarray
    cuts: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    base: float = 0.5  #: score of a text without terms
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def build(cls, factor: np.ndarray, label: np.ndarray, example_id: np.ndarray, term: list, times: list) -> ExampleIndex:
        size = np.array([len(t) for t in term], dtype=np.int64)
        of = np.repeat(np.arange(size.size), size)
        terms = np.concatenate([np.zeros(0, np.int64), *term]).astype(np.int64)
        weight = (1 + np.log(np.concatenate([np.zeros(0), *times]))) * factor[terms]
        weight /= np.sqrt(np.bincount(of, weight ** 2, minlength=size.size))[of]
        order = np.lexsort((of, terms))
        terms, of, weight = terms[order], of[order], weight[order]
        often = np.argsort(-np.bincount(terms, minlength=factor.size), kind="stable")[:COMMON]
        place = np.full(factor.size, -1)
        place[often] = np.arange(often.size)
        row = place[terms]
        full, listed = row >= 0, row < 0
        common = np.zeros((max(1, -(-size.size // BLOCK)), often.size, BLOCK))
        common[of[full] // BLOCK, row[full], of[full] % BLOCK] = weight[full]
        return cls(factor, label, example_id, place, common, common.max(axis=2).T,
                   np.searchsorted(terms[listed], np.arange(factor.size + 1)), of[listed], weight[listed])

    def nearest(self, term: np.ndarray, times: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of one text, as ``search`` finds them; ``skip`` leaves one example out."""
        return next(self.search([term], [times], [skip]))

    def search(self, term: list, times: list, skip: Sequence[int] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``NEIGHBOURS`` examples of highest cosine and their cosines; exact, ties to the first example.

        A text is given by its terms, each once, and how often they occur.  ``skip``
        leaves out one example for each text, or none where it is -1.
        """
        for at in range(0, len(term), TOGETHER):
            part = slice(at, at + TOGETHER)
            yield from self._search(term[part], times[part], skip[part])

    def _search(self, term: list, times: list, skip: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``search`` for a few texts.

        The lists are added up for all examples; what the common terms could add
        bounds each block.  The blocks that could reach the most are opened first.  The
        worst neighbour found there is the bar for the others: only those that could
        reach it are opened.
        """
        blocks = len(self.common)
        score = np.zeros((len(term), blocks * BLOCK))
        query = np.zeros((len(term), len(self.most)))
        for n, (own, often) in enumerate(zip(term, times)):
            weight = (1 + np.log(often)) * self.factor[own]
            weight /= np.linalg.norm(weight)
            row = self.place[own]
            query[n, row[row >= 0]] = weight[row >= 0]
            listed = np.asarray(own)[row < 0]
            size = self.cuts[listed + 1] - self.cuts[listed]
            at = _places(self.cuts[listed], size)
            score[n] = np.bincount(self.example[at], self.weight[at] * np.repeat(weight[row < 0], size), minlength=score.shape[1])
        for n, example in enumerate(skip):
            if example >= 0:
                score[n, example] = -np.inf

        by_block = score.reshape(len(term), blocks, BLOCK)
        reach = by_block.max(axis=2) + query @ self.most
        first = np.zeros(reach.shape, bool)
        np.put_along_axis(first, np.argsort(-reach, axis=1, kind="stable")[:, :FIRST_BLOCKS], True, axis=1)
        self._open(by_block, query, first)
        bar = np.array([_bar(s[opened].ravel()) for s, opened in zip(by_block, first)])
        others = ~first & (reach >= bar[:, None])
        self._open(by_block, query, others)
        by_block[~(first | others)] = 0

        for own, least in zip(score, bar):
            best = np.flatnonzero(own >= least)
            best = best[own[best] >= _bar(own[best])]
            best = best[np.lexsort((best, -np.round(own[best], 9)))][:NEIGHBOURS]
            yield best, own[best]

    def _open(self, score: np.ndarray, query: np.ndarray, wanted: np.ndarray) -> None:
        """Adds the common terms to the scores of each text's ``wanted`` blocks."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            texts = np.flatnonzero(wanted[:, block])
            score[texts, block] += query[texts] @ self.common[block]

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Share of label 1 among the neighbours, weighted by cosine and drawn to ``base`` when they are far."""
        return float((cosine @ self.label[near] + 0.5 * self.base) / (cosine.sum() + 0.5))

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (vote - 0.5) + self.shift, -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                   examples: int = EXAMPLES) -> tuple[ExampleIndex, DataFrame]:
    """The index of labelled examples, and the terms of every row of ``docs`` to score.

    About ``examples`` documents of each label, chosen by a hash of their id, are
    the examples; null labels are skipped.  Every word of theirs is a term, and a
    word that no example has cannot bring a text closer to any.  A term weighs its
    inverse document frequency over all of ``docs`` times its relevance, the
    logarithm of how much commoner it is under label 1, so that a telling word
    outweighs a shared topic.  Votes are calibrated on the examples themselves, each
    scored without itself and weighted by how many documents of its label it stands
    for.
    """
    spark = docs.sparkSession
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("y")).where("y is not null and id is not null")
    total = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    chosen = about(known.where("y = 1"), F.col("id"), examples).union(about(known.where("y = 0"), F.col("id"), examples))
    chosen = materialize(chosen, new_work_dir(spark, "examples"))
    terms = vocabulary(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id").select("text"))

    counted = materialize(count_terms(docs, terms, id_col, text_col), new_work_dir(spark, "terms"))
    idf = np.log((counted.count() + 1) / (_document_frequency(counted, terms.size) + 1)) + 1

    rows = counted.join(F.broadcast(chosen), counted["doc_id"] == chosen["id"]).select("id", "y", "term", "times").toPandas()
    filled = rows["term"].map(len) > 0
    rate = {y: total[y] / max(1, int((rows["y"] == y).sum())) for y in total}
    empty = rows[~filled]["y"].map(rate).groupby(rows["y"]).sum()
    rows = rows[filled]
    factor = idf * _relevance(rows["y"].to_numpy(), list(rows["term"]), terms.size)
    lead = [int(t[np.argmax(factor[t] * (1 + np.log(n)))]) for t, n in zip(rows["term"], rows["times"])]
    rows = rows.assign(lead=lead).sort_values(["y", "lead", "id"], kind="stable")  # like examples share blocks
    y = rows["y"].to_numpy(dtype=np.float64)
    index = ExampleIndex.build(factor, y, rows["id"].to_numpy(), list(rows["term"]), list(rows["times"]))
    index.base = float((empty.get(1, 0.0) + total.get(1, 0) / (sum(total.values()) + 1)) / (empty.sum() + 1)) if total else 0.5
    votes = np.array([index.vote(*near) for near in index.search(list(rows["term"]), list(rows["times"]), range(len(rows)))])
    index.slope, index.shift = _calibrate(votes, y, rows["y"].map(rate).to_numpy(dtype=np.float64))
    return index, counted


def _relevance(y: np.ndarray, term: list, size: int) -> np.ndarray:
    """log2(1 + r) of each term, r being how many times commoner it is in examples of label 1 than in the others."""
    share = []
    for label in (1, 0):
        own = [t for t, of in zip(term, y) if of == label]
        share.append((np.bincount(np.concatenate([np.zeros(0, np.int64), *own]).astype(np.int64), minlength=size) + 0.5) / (len(own) + 1))
    return np.log2(1 + share[0] / share[1])


def _calibrate(votes: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve over votes, by Newton steps with a weak pull to slope 6."""
    x = np.column_stack([votes - 0.5, np.ones(votes.size)])
    beta, pull = np.array([6.0, 0.0]), np.diag([0.1, 0.1])
    for _ in range(25 if votes.size else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + pull @ (beta - [6.0, 0.0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, gradient)
        beta = beta - np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def score_toxicity(counted: DataFrame, index: ExampleIndex) -> DataFrame:
    """``(doc_id, score, evidence)``: the chance of label 1, and the ids of the nearest examples.

    A text without any word of the examples, null and empty ones included, has no
    neighbours and gets the share of label 1 among examples like it.
    """
    kind = counted.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            term, times = ([row.values.to_numpy() for row in batch.column(n)] for n in (1, 2))
            for near, cosine in index.search(term, times):
                scores.append(index.score(index.vote(near, cosine)) if near.size else index.base)
                evidence.append(index.example_id[near[:3]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(
                evidence, pa.list_(batch.column(0).type))], names=["doc_id", "score", "evidence"])

    return counted.select("doc_id", "term", "times").mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>")
