"""Packs token sequences of a fixed length as full as it can, by a grouping genetic algorithm on islands."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

CAPACITY = 1024
END = 2  #: id that ends every document
PART_ROWS = 16_384  #: pieces that are packed together; enough for every length to find its counterpart
ISLANDS = 3  #: populations per part
POPULATION = 4
GENERATIONS = 40  #: between migrations
MIGRATIONS = 3
INJECTED, REOPENED = 0.2, 0.3  #: parts of the full bins that a crossover takes over and breaks up
BATCH = 64  #: documents whose tokens a task holds at once
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def encoding(vocabulary: str):
    """An encoder for the text of a byte-level BPE vocabulary file (JSON).

    Its special tokens are ordinary text.  The ids of merged tokens must follow the
    order of the merges, as they do in files made by training.
    """
    import tiktoken

    file = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
    letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in file.get("added_tokens", ())}
    ranks = {bytes(map(letters.__getitem__, w)): n for w, n in file["model"]["vocab"].items() if w not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in file["model"]["merges"]]
    if [file["model"]["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` of every document's tokens and the end id.

    ``vocabulary`` is the text of the vocabulary file.  Documents longer than
    ``capacity`` are cut so that all pieces but the first are full.  ``ids`` holds
    little-endian 32-bit ids.  A null or empty text is one piece with the end id.
    """
    source = docs.select(F.col(ident(id_col)).alias("doc_id"), F.col(ident(text_col)).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    shared = source.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_to_numpy
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                some = batch.slice(first, BATCH)
                row, piece, start, length, ids = [], [], [], [], []
                for n, text in enumerate(some.column(1)):
                    tokens = np.append(encode(text.as_py() or "", disallowed_special=()).astype("<u4"), np.uint32(end))
                    stops = range((tokens.size - 1) % capacity + 1, tokens.size + 1, capacity)
                    for k, stop in enumerate(stops):
                        begin = max(0, stop - capacity)
                        row.append(n), piece.append(k), start.append(begin), length.append(stop - begin)
                        ids.append(tokens[begin:stop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Bins:
    """Bins by the room they have left, for best fit."""

    def __init__(self, rooms: list[int], capacity: int):
        self.capacity, self.count, self.open = capacity, len(rooms), [[] for _ in range(capacity + 1)]
        self.mask = 0  # bit r is set if some bin has room r
        for number, room in enumerate(rooms):
            if room:
                self.open[room].append(number)
                self.mask |= 1 << room

    def put(self, length: int) -> int:
        """The bin with the least room that takes ``length``, or a new one."""
        fitting = self.mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self.open[room].pop()
            if not self.open[room]:
                self.mask ^= 1 << room
        else:
            room, number = self.capacity, self.count
            self.count += 1
        if left := room - length:
            self.open[left].append(number)
            self.mask |= 1 << left
        return number


def random_fit(lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Bin of each piece when they are best-fitted in random order."""
    order, bins = rng.permutation(lengths.size), Bins([], capacity)
    out = np.empty(lengths.size, dtype=np.int32)
    out[order] = [bins.put(n) for n in lengths[order].tolist()]
    return out


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``a`` with some of the full bins of ``b``.

    Bins of ``a`` that hold one of the injected pieces go, and so do its bins with room
    and some of the full ones, which frees pieces of all lengths; what they leave behind
    is best-fitted, longest first.  ``lengths`` falls.
    """
    full_b = np.bincount(b, lengths) == capacity
    injected = (full_b & (rng.random(full_b.size) < INJECTED))[b]
    full_a = np.bincount(a, lengths) == capacity
    gone = ~full_a | (rng.random(full_a.size) < REOPENED)
    gone[a[injected]] = True
    displaced = gone[a] & ~injected
    out = np.where(injected, b + (a.max() + 1), a)
    kept = np.flatnonzero(~displaced)
    _, out[kept] = np.unique(out[kept], return_inverse=True)
    bins = Bins((capacity - np.bincount(out[kept], lengths[kept]).astype(int)).tolist() if kept.size else [], capacity)
    out[displaced] = [bins.put(n) for n in lengths[displaced].tolist()]
    return out


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can undercut.

    Pieces over half a bin need one each.  For every k, those that leave less than k
    take no piece of k or more, so pieces from k to half a bin only have the room of the rest.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    upto, size = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(1, capacity // 2 + 1)
    room = (upto[capacity - k] - upto[half]) * capacity - (size[capacity - k] - size[half])
    more = -(-(size[half] - size[k - 1] - room) // capacity)
    return int(upto[-1] - upto[half] + max(0, more.max(initial=0)))


def cost(packed: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of equally many, the more unevenly filled."""
    fill = np.bincount(packed, lengths)
    return fill.size, -float((fill / capacity) ** 2 @ np.ones(fill.size))


def evolve(population: list[np.ndarray], lengths: np.ndarray, capacity: int, seed: tuple) -> list[np.ndarray]:
    """The population after some generations, best first; it ends early once no packing can be better."""
    rng = np.random.default_rng(seed)
    population = population + [random_fit(lengths, capacity, rng) for _ in range(POPULATION - len(population))]
    least = least_bins(lengths, capacity)
    ranked = sorted(((cost(p, lengths, capacity), n, p) for n, p in enumerate(population)), key=lambda r: r[:2])
    for n in range(GENERATIONS):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[min(a, b)][2], ranked[max(a, b)][2], lengths, capacity, rng)
        ranked = sorted([*ranked, (cost(child, lengths, capacity), POPULATION + n, child)], key=lambda r: r[:2])[:POPULATION]
    return [p for _, _, p in ranked]


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length", part_rows: int = PART_ROWS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there, gapless from 0.

    Lengths must lie between 1 and ``capacity``.  Full pieces are sequences of their own.
    The others are dealt by length into parts of about ``part_rows``; each part is packed
    by a genetic algorithm on ``ISLANDS`` islands, whose best packings migrate to the next
    island between rounds.  A part leaves at most a few sequences with room, so the parts
    cost next to nothing against packing all pieces together.  Columns of ``pieces`` named
    like the new ones are replaced; repeated rows are packed each.  Tables are written
    between the rounds, so a lost executor repeats no more than one.
    """
    spark, new = pieces.sparkSession, ("sequence_id", "offset")
    kept = [F.col(ident(c)) for c in pieces.columns if c not in new]
    rows = materialize(pieces.select(F.struct(*kept).alias("row"), F.col(ident(length_col)).cast("int").alias("size"),
                                     F.monotonically_increasing_id().alias("id")), new_work_dir(spark, "pieces"))
    short = rows.where(F.col("size") < capacity)
    parts = max(1, -(-short.count() // part_rows))
    dealt = short.select("id", "size").mapInArrow(functools.partial(_deal, parts), "part long, id long, size int").groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("size"), "id"))).alias("own"))
    dealt = materialize(dealt.select("part", F.transform("own.size", lambda n: -n).alias("sizes"), F.col("own.id").alias("ids")),
                        new_work_dir(spark, "parts"))
    packed = _islands(dealt, capacity)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sizes, ids, best in zip(*(c.to_pylist() for c in batch.columns)):
                order = np.argsort(best, kind="stable")
                bins, upto = np.array(best)[order], np.cumsum(np.array(sizes)[order])
                before = upto - np.array(sizes)[order]
                first = np.searchsorted(bins, bins)  # place of each bin's first piece
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids)[order], pa.int64()), pa.array(bins.astype(np.int64) * parts + part),
                     pa.array(before - before[first], pa.int64())], names=["id", "sequence_id", "offset"])

    placed = dealt.join(packed, "part").select("part", "sizes", "ids", "best").mapInArrow(
        places, "id long, sequence_id long, offset long")
    whole = rows.where(F.col("size") == capacity).select("row.*", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(placed, "id").select("row.*", "sequence_id", "offset").unionByName(whole)


def _deal(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deals each batch in order of length, one piece to each part in turn, so that all parts get like lengths."""
    for batch in batches:
        if batch.num_rows:
            order = np.argsort(batch.column(1).to_numpy(), kind="stable")
            start = int(np.random.default_rng(batch.column(0)[0].as_py()).integers(parts))
            yield pa.RecordBatch.from_arrays([pa.array((start + np.arange(order.size)) % parts), *(c.take(pa.array(order)) for c in batch.columns)],
                                             names=["part", "id", "size"])


def _islands(dealt: DataFrame, capacity: int) -> DataFrame:
    """``(part, best)``: the bin of each piece of every part."""
    spark = dealt.sparkSession
    none = F.array().cast("array<array<int>>")
    state = dealt.select("part", F.explode(F.array(*[F.lit(n) for n in range(ISLANDS)])).alias("island"), none.alias("packings"))
    for migration in range(MIGRATIONS):

        def run(batches: Iterator[pa.RecordBatch], migration: int = migration) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, island, packings, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                    lengths = np.array(sizes)
                    best = evolve([np.array(p, dtype=np.int32) for p in packings], lengths, capacity, (part, island, migration))
                    bins, evenness = cost(best[0], lengths, capacity)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int64()), pa.array([island], pa.int32()), pa.array([best], pa.list_(pa.list_(pa.int32()))),
                         pa.array([bins - least_bins(lengths, capacity)], pa.int64()), pa.array([evenness])],
                        names=["part", "island", "packings", "excess", "evenness"])

        tasks = max(1, min(dealt.count() * ISLANDS, 8 * spark.sparkContext.defaultParallelism))
        state = state.join(dealt, "part").select("part", "island", "packings", "sizes").repartition(tasks, "part", "island").mapInArrow(
            run, "part long, island int, packings array<array<int>>, excess long, evenness double")
        state = materialize(state, new_work_dir(spark, "islands"))
        if migration + 1 == MIGRATIONS or not state.groupBy("part").agg(F.min("excess").alias("e")).where("e > 0").limit(1).count():
            break
        ring = Window.partitionBy("part").orderBy("island")
        everyone = Window.partitionBy("part").orderBy("island").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        guest = F.coalesce(F.lag(F.col("packings")[0]).over(ring), F.last(F.col("packings")[0]).over(everyone))
        state = state.select("part", "island", F.concat(F.slice("packings", 1, POPULATION - 1), F.array(guest)).alias("packings"))
    return state.groupBy("part").agg(F.min_by(F.col("packings")[0], F.struct("excess", "evenness", "island")).alias("best"))
