"""Ordered logit: a model of answers that have an order but no equal steps."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
#: Newton steps end once no parameter moves by more than this.
SETTLED = 1e-9
#: Least eigenvalue of the scaled information matrix of a unique maximum.
LEAST_INFORMATION = 1e-9


class NoMaximumError(ValueError):
    """The likelihood has no unique finite maximum, or it was not reached."""


@dataclass(frozen=True)
class OrderedFit:
    """Thresholds and coefficients in the order of ``names``, and their robust covariance."""

    names: list[str]
    estimate: np.ndarray
    covariance: np.ndarray

    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def fit_ordered(df: DataFrame, response: str, terms: Sequence[str], weight: str) -> OrderedFit:
    """Weighted maximum likelihood of P(y <= j) = 1 / (1 + exp(b'v - t_j)).

    ``response`` holds whole numbers; every one that occurs, except the largest, has a
    threshold t.  Newton's method reads the table once per step and sums the
    derivatives in every task, so a few hundred numbers reach the Spark driver.  Pass a
    written table.  The covariance is the sandwich of the second derivatives and the
    squared weighted scores.  Rows with a NULL are left out.  Fails if no unique finite
    maximum exists, as with a term that separates the answers or repeats another one.
    """
    rows = df.select(F.col(response).cast("double"), F.col(weight).cast("double"),
                     *[F.col(f"`{t}`").cast("double") for t in terms]).dropna()
    shares = sorted((r[0], r[1]) for r in rows.groupBy(response).agg(F.sum(weight)).collect())
    if len(shares) < 2:
        raise NoMaximumError("the answers do not vary")
    levels = np.array([s[0] for s in shares])
    below = np.cumsum([s[1] for s in shares])[:-1] / sum(s[1] for s in shares)
    theta = np.concatenate([np.log(below / (1 - below)), np.zeros(len(terms))])
    value, slope, curve, meat = _derivatives(rows, levels, theta)
    for _ in range(MAX_STEPS):
        scale = 1 / np.sqrt(np.maximum(np.diag(curve), 1e-300))
        if np.linalg.eigvalsh(curve * np.outer(scale, scale))[0] < LEAST_INFORMATION:
            raise NoMaximumError("the likelihood has no unique finite maximum")
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < SETTLED:
            inverse = np.linalg.inv(curve)
            names = [f"threshold:{level:g}" for level in levels[:-1]] + list(terms)
            return OrderedFit(names, theta, inverse @ meat @ inverse)
        for _ in range(MAX_STEPS):
            tried = _derivatives(rows, levels, theta + step)
            if tried[0] >= value - 1e-12 * abs(value):
                break
            step = step / 2
        theta, (value, slope, curve, meat) = theta + step, tried
    raise NoMaximumError(f"not converged after {MAX_STEPS} steps")


def _derivatives(rows: DataFrame, levels: np.ndarray, theta: np.ndarray) -> tuple:
    """Log likelihood, its gradient, minus its second derivatives, and the sum of squared weighted scores."""
    cuts, size = len(levels) - 1, theta.size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + 2 * size * size)
        for batch in batches:
            data = np.column_stack([c.to_numpy() for c in batch.columns])
            total += _batch(data, levels, theta)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], names=["at", "s"])

    total = np.zeros(1 + size + 2 * size * size)
    for at, s in rows.mapInArrow(add, "at long, s double").groupBy("at").agg(F.sum("s")).collect():
        total[at] = s
    ordered = bool((np.diff(theta[:cuts]) > 0).all())
    square = total[1 + size:].reshape(2, size, size)
    return (total[0] if ordered and np.isfinite(total).all() else -np.inf), total[1:1 + size], square[0], square[1]


def _batch(data: np.ndarray, levels: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """The sums of ``_derivatives`` for some rows (answer, weight, terms), flattened."""
    cuts, weight = len(levels) - 1, data[:, 1]
    answer = np.searchsorted(levels, data[:, 0])
    effect = data[:, 2:] @ theta[cuts:]
    sides, parts = [], []
    for at, end in ((answer, 1.0), (answer - 1, 0.0)):  # the upper and the lower threshold of each answer
        inner = (at >= 0) & (at < cuts)
        x = np.zeros((len(data), theta.size))
        x[inner, at[inner]] = 1.0
        x[:, cuts:] = -data[:, 2:]
        x[~inner] = 0.0
        z = np.where(inner, theta[np.clip(at, 0, cuts - 1)] - effect, 0.0)
        share = np.where(inner, 0.5 * (1 + np.tanh(z / 2)), end)
        sides.append(x)
        parts.append((share, share * (1 - share)))
    (upper, up), (lower, low) = parts
    with np.errstate(divide="ignore", invalid="ignore"):
        chance = upper - lower
        score = sides[0] * (up / chance)[:, None] - sides[1] * (low / chance)[:, None]
        curve = score.T @ (score * weight[:, None])
        for x, size, sign in ((sides[0], up * (1 - 2 * upper), -1), (sides[1], low * (1 - 2 * lower), 1)):
            curve += sign * (x.T @ (x * (weight * size / chance)[:, None]))
        weighted = score * weight[:, None]
        return np.concatenate([[weight @ np.log(chance)], weighted.sum(axis=0), curve.ravel(), (weighted.T @ weighted).ravel()])
