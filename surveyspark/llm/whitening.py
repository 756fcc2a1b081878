"""Whitens vectors: projections on their principal directions, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.llm.bidiagonal import right_singular
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

COMPONENTS = 16
MERGES = (64, 8)  #: tasks that merge the triangular factors, step by step
BLOCK_ROWS = 4096
LEAST = 1e-12  #: directions with less of the largest variance than this have none


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: number and sums of the fitted vectors, directions (rows) with variances, total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def scaled(self) -> np.ndarray:
        return (self.directions / np.sqrt(self.variances)[:, None]).T


def on_grid(vectors: DataFrame, steps: int = 64, shift: int = 1_000_000, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(id, x)``: each entry c as the whole number floor(steps * c) + shift.

    Vectors that are null or empty, or hold null or non-finite entries or entries beyond
    whole numbers, are left out.
    """
    source = vectors.select(F.col(ident(id_col)).alias("id"), F.col(ident(vector_col)).cast("array<double>").alias("x"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            width = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy()
            for size in np.unique(width[width > 0]):
                rows = np.flatnonzero(width == size)
                x = np.floor(column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * float(steps))
                good = (np.abs(x) < 2.0 ** 53).all(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[good])), _lists(x[good].astype(np.int64) + shift)],
                                                 names=["id", "x"])

    return source.mapInArrow(convert, f"id {source.schema['id'].dataType.simpleString()}, x array<long>")


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False)
    return x.reshape(len(column), -1) if len(column) else x.reshape(0, 0)


def fit_whitening(x: DataFrame, count: int = COMPONENTS) -> tuple[Whitening, float]:
    """The whitening of the distinct vectors of ``x``, and its largest error.

    The centred vectors are reduced to a triangular factor, block by block in every task
    and then over fewer and fewer tasks; a matrix of the vectors' width reaches the Spark
    driver, which takes its singular vectors.  No covariance is formed, so small
    variances keep their digits.  The error is the largest absolute entry by which the
    covariance of the whitened vectors differs from the identity.  Fewer directions come
    back if the vectors vary in fewer; vectors of different lengths are an error.
    """
    fitted = materialize(x.select("x").distinct(), new_work_dir(x.sparkSession, "distinct_vectors"))
    widths = fitted.groupBy(F.size("x").alias("w")).count().limit(2).collect()
    if not widths:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(r['w'] for r in widths)} and perhaps more")
    width, n = widths[0]["w"], widths[0]["count"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(axis=0) if batch.num_rows else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["at", "s"])

    sums = np.zeros(width, dtype=np.int64)
    for at, s in fitted.mapInArrow(add, "at long, s long").groupBy("at").agg(F.sum("s")).collect():
        sums[at] = s
    mean = sums / n

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _matrix(batch.column(0)) - mean

    factors = _triangles(fitted, centred)
    for tasks in MERGES:
        factors = _triangles(factors.repartition(tasks), lambda batch: _matrix(batch.column(0)))
    stacked = np.array([r["x"] for r in factors.collect()]).reshape(-1, width)  # at most MERGES[-1] square matrices
    triangle = np.zeros((width, width))
    reduced = np.linalg.qr(stacked, mode="r")
    triangle[:len(reduced)] = reduced
    values, directions = right_singular(triangle, min(count, width))
    used = values[:len(directions)] > LEAST * values[0]
    model = Whitening(n, sums, directions[used], values[:len(directions)][used] / n, float(values.sum()) / n)
    return model, _identity_error(fitted, model)


def _triangles(rows: DataFrame, matrix) -> DataFrame:
    """The rows of each task's triangular factor R, for which R'R is the sum of the products of its rows."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = matrix(batch.slice(first, BLOCK_ROWS))
                held = np.linalg.qr(block if held is None else np.vstack([held, block]), mode="r")
        if held is not None:
            yield pa.RecordBatch.from_arrays([_lists(held)], names=["x"])

    return rows.mapInArrow(reduce, "x array<double>")


def _identity_error(fitted: DataFrame, model: Whitening) -> float:
    size = len(model.variances)
    mean, scaled = model.sums / model.n, model.scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = (_matrix(batch.column(0)) - mean) @ scaled
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "s"])

    error = 0.0
    for at, s in fitted.mapInArrow(products, "at long, s double").groupBy("at").agg(F.sum("s")).collect():
        error = max(error, abs(s / model.n - (at // size == at % size)))
    return error


def whiten(x: DataFrame, model: Whitening) -> DataFrame:
    """``(id, white, deviation)`` of every row: its whitened components, and the sum over dimensions of (n * x - sum)^2.

    The deviation is exact; it is null where it exceeds a 64-bit number.
    """
    kind = x.schema["id"].dataType.simpleString()
    mean, scaled = model.sums / max(model.n, 1), model.scaled

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                apart = rows * model.n - model.sums
                large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _lists((rows - mean) @ scaled), pa.array((apart ** 2).sum(axis=1), mask=large)],
                    names=["id", "white", "deviation"])

    return x.select("id", "x").mapInArrow(project, f"id {kind}, white array<double>, deviation long")
