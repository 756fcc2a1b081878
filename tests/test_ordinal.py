"""Ordered answers: the likelihood's maximum, its robust errors, and cases without one."""

import numpy as np
import pytest

from surveyspark.operators.ordinal import NoMaximumError, fit_ordered


def sample(n=600, seed=1):
    rng = np.random.default_rng(seed)
    v = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n)])
    latent = v @ [0.8, -0.5] + rng.logistic(size=n)
    return np.column_stack([1 + np.searchsorted([-1.0, 0.5, 2.0], latent) * 2, rng.uniform(0.5, 2, n), v])


def per_row(theta, data):
    levels = np.unique(data[:, 0])
    cuts = np.concatenate([[-np.inf], theta[:len(levels) - 1], [np.inf]])
    at = np.searchsorted(levels, data[:, 0])
    effect = data[:, 2:] @ theta[len(levels) - 1:]
    share = lambda z: 1 / (1 + np.exp(-z))
    return np.log(share(cuts[at + 1] - effect) - share(cuts[at] - effect))


def frame(spark, data):
    return spark.createDataFrame(data.tolist(), "y double, w double, a double, b double")


def test_fit_is_the_maximum_with_sandwich_errors(spark):
    data = sample()
    fit = fit_ordered(frame(spark, data).repartition(5), "y", ["a", "b"], "w")
    assert fit.names == ["threshold:1", "threshold:3", "threshold:5", "a", "b"]
    theta, w, h = fit.estimate, data[:, 1], 1e-4
    unit = np.eye(theta.size) * h
    scores = np.array([(per_row(theta + u, data) - per_row(theta - u, data)) / (2 * h) for u in unit]).T
    assert np.abs(w @ scores).max() < 1e-3
    total = lambda t: w @ per_row(t, data)
    curve = -np.array([[(total(theta + a + b) - total(theta + a - b) - total(theta - a + b) + total(theta - a - b)) / (4 * h * h)
                        for a in unit] for b in unit])
    inverse = np.linalg.inv(curve)
    meat = (scores * w[:, None]).T @ (scores * w[:, None])
    assert np.allclose(fit.se(), np.sqrt(np.diag(inverse @ meat @ inverse)), rtol=1e-4)


def test_no_maximum_is_an_error(spark):
    data = sample(200)
    constant, repeated, separated = data.copy(), data.copy(), data.copy()
    constant[:, 0] = 3
    repeated[:, 3] = 2 * repeated[:, 2]
    separated[:, 2] = separated[:, 0]
    for rows in (constant, repeated, separated):
        with pytest.raises(NoMaximumError):
            fit_ordered(frame(spark, rows), "y", ["a", "b"], "w")
