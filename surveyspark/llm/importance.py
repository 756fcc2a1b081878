"""Draws documents that resemble a target collection: importance resampling over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.llm.words import Words, slices

BUCKETS = 10_000
LEAST_WORDS = 20  #: shorter documents are never drawn
BLOCK = 64  #: bytes of a span that are looked up together
CHUNK = 1 << 20  #: bytes that are looked up at once

#: Words are runs of ASCII letters, digits and everything beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=np.uint8)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: What byte b at n bytes from the end of a span adds (by XOR) to its CRC-32, at ``256 * n + b``,
PLACES = np.array([zlib.crc32(bytes([b]) + bytes(n)) ^ zlib.crc32(bytes(n + 1)) for n in range(BLOCK) for b in range(256)],
                  dtype=np.uint32)
#: and what a span's length adds.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)


def span_crcs(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (spans may overlap; an empty one has 0).

    A CRC is the XOR of one contribution per byte, which depends on the byte and its
    distance from the end, and one for the length.  Spans are cut into blocks counted
    from their end, each reduced on its own; the blocks of a long span are then folded
    from the front, moving what is folded so far past one more block each time.
    """
    blocks = np.maximum(1, -(-length // BLOCK))
    first = np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(start.size), blocks)
    end = (start + length)[owner] - BLOCK * (blocks[owner] - 1 - (np.arange(owner.size) - first[owner]))
    begin = np.maximum(start[owner], end - BLOCK)
    value = _block_crcs(data, begin, end - begin)
    out = value[first]
    active, n = np.flatnonzero(blocks > 1), 1
    while active.size:
        held = out[active]
        for k in range(4):  # the register's bytes stand before the block's first four
            value[first[active] + n] ^= PLACES[256 * (BLOCK - 1 - k) + ((held >> np.uint32(8 * k)) & np.uint32(255))]
        out[active] = value[first[active] + n]
        n += 1
        active = active[blocks[active] > n]
    sizes, at = np.unique(length, return_inverse=True)
    constants = [LENGTHS[n] if n <= BLOCK else zlib.crc32(bytes(int(n))) for n in sizes]
    return out ^ np.array(constants, dtype=np.uint32)[at] if start.size else out


def _block_crcs(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the byte contributions of spans of up to ``BLOCK`` bytes, some at a time."""
    out = np.zeros(start.size, dtype=np.uint32)
    some = np.flatnonzero(length)
    upto = np.cumsum(length[some])
    for rows in np.split(some, np.searchsorted(upto, np.arange(CHUNK, upto[-1], CHUNK))) if some.size else ():
        if rows.size:
            size = length[rows]
            offset = np.cumsum(size) - size
            place = np.arange(offset[-1] + size[-1])
            from_end = np.repeat(offset + size - 1, size) - place
            byte = data[place + np.repeat(start[rows] - offset, size)]
            out[rows] = np.bitwise_xor.reduceat(PLACES[256 * from_end + byte], offset)
    return out


def features(texts: list[bytes], longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``longest`` words, and the number of words of each text.

    Words are lower-cased (A-Z only) and joined by one space; the bucket is the run's
    CRC-32 modulo ``buckets``.
    """
    words = Words(texts, WORD_BYTES)
    data, start = LOWER[words.data], words.start
    if longest > 1:  # words at equal distances, so that a run is one span
        size = words.length + 1
        start = np.cumsum(size) - size
        joined = np.full(size.sum(), 32, dtype=np.uint8)
        within = np.arange(words.length.sum()) - np.repeat(np.cumsum(words.length) - words.length, words.length)
        joined[np.repeat(start, words.length) + within] = data[np.repeat(words.start, words.length) + within]
        data = joined
    rows, found = [], []
    for n in range(longest):
        here = np.flatnonzero(words.row[:words.row.size - n] == words.row[n:])
        rows.append(words.row[here])
        found.append(span_crcs(data, start[here], start[here + n] + words.length[here + n] - start[here]) % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(found), np.bincount(words.row, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket; one row per bucket reaches the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, some in slices(batch.column(0)):
                total += np.bincount(features(some, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select(F.col(ident(text_col))).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which a feature of each bucket is likelier in the target, with one added to every count."""
    s, t = float(source.sum()) + source.size, float(target.sum()) + target.size
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())],
                    dtype=np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, text_col: str = "text", longest: int = 1,
                       buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features, rounded down.

    Feature counts cover all rows of both tables, repeated ones each time.  Null and
    empty texts have no features and weight 0; an empty target or source counts as one
    with no preference.  Columns of ``docs`` named like the new ones are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for _, some in slices(texts):
            row, bucket, words = features(some, longest, buckets)
            n = np.bincount(row, minlength=len(some))
            total = np.bincount(row, gains[bucket], len(some)).astype(np.int64)  # exact up to 2 ** 53
            parts.append((words, n, total // np.maximum(n, 1)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64())
                                           for k in range(3)], names=["n_words", "n_features", "weight"])

    new = ("n_words", "n_features", "weight")
    kept = [F.col(ident(c)) for c in docs.columns if c not in new]
    return docs.select(*kept, weigh(F.col(ident(text_col))).alias("weight")).select(*kept, *[F.col("weight")[c].alias(c) for c in new])


def gumbel_score(weight: Column, key: Column, seed: int) -> Column:
    """``weight`` plus Gumbel noise hashed from ``key``, in thousandths: the highest are a draw without replacement
    with chances in proportion to exp(weight / 1000).  A null key draws like an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return weight + F.floor(-1000 * F.ln(-F.ln((h + F.lit(0.5)) / F.lit(4294967296.0))))


def rank_highest(scored: DataFrame, size: int, eligible: Column, id_col: str = "doc_id", score_col: str = "score",
                 rank_col: str = "rank") -> DataFrame:
    """``scored`` with ranks 1 to ``size`` for the highest whole-number scores among ``eligible`` rows, ties by id.

    The number of rows per score (a few tens of thousands of scores) tells where each
    score's ranks begin, so scores are ranked apart from each other and no task sorts
    the table.  All other rows have a null rank.  Pass a written table: it is read twice.
    """
    score = F.col(ident(score_col))
    before, offsets = 0, []
    for value, n in sorted(scored.where(eligible).groupBy(score).count().collect(), reverse=True):
        if before >= size:
            break
        offsets.append((value, before))
        before += n
    other = [F.col(ident(c)) for c in scored.columns if c != rank_col]
    if not offsets:
        return scored.select(*other, F.lit(None).cast("long").alias(rank_col))
    starts = scored.sparkSession.createDataFrame(offsets, "_score long, _before long")
    high = eligible & (score >= offsets[-1][0])
    within = F.row_number().over(Window.partitionBy(score).orderBy(F.col(ident(id_col))))
    ranked = scored.where(high).join(starts, score == F.col("_score")).withColumn("_rank", (within + F.col("_before")).cast("long"))
    return (ranked.select(*other, F.when(F.col("_rank") <= size, F.col("_rank")).alias(rank_col))
            .unionByName(scored.where(~F.coalesce(high, F.lit(False))).select(*other, F.lit(None).cast("long").alias(rank_col))))
