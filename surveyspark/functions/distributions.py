"""Tail probabilities and normality tests for model summaries.

These finish statistics whose inputs are small sums already reduced by
Spark (a handful of moments or a k x k matrix), so they run once on the
Spark driver in plain Python.
"""

from __future__ import annotations

import math


def normal_two_sided_p(z: float | None) -> float | None:
    """Two-sided standard normal tail probability of ``z``."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _stirling_rest(z: float) -> float:
    """What Stirling's formula for ln Gamma(z) leaves out, for z of 30 or more."""
    return (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z


def _log_beta(a: float, b: float) -> float:
    """ln B(a, b), also where the log-gammas are so large that their difference loses its digits."""
    a, b = max(a, b), min(a, b)
    if a < 30:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    grown = (a - 0.5) * math.log1p(b / a) + b * math.log(a + b) - b + _stirling_rest(a + b) - _stirling_rest(a)
    return math.lgamma(b) - grown


def f_upper_p(f: float | None, df_num: float, df_denom: float) -> float | None:
    """Upper-tail probability of an F statistic on (df_num, df_denom).

    With a = df_denom / 2, b = df_num / 2 and x = a / (a + b f) the tail is the
    integral of t^(a-1) (1-t)^(b-1) / B(a, b) over t from 0 to x.  Putting
    t = x exp(-v / a) makes it x^a / (a B(a, b)) times the integral of
    exp(-v) (1 - x exp(-v / a))^(b-1) over all v > 0.  All terms are positive, so
    small tails keep their digits.  The sum takes v = exp(s - exp(-s)) at even
    steps of s, which flattens both ends.
    """
    if f is None or math.isnan(f) or df_num <= 0 or df_denom <= 0:
        return None
    if f <= 0:
        return 1.0
    a, b = df_denom / 2.0, df_num / 2.0
    log_x = -math.log1p(b * f / a)
    front = a * log_x - math.log(a) - _log_beta(a, b)
    step = 1 / (64 * max(1.0, math.sqrt(b) / 16))
    total = 0.0
    for n in range(int(-5 / step), int((math.log(b + 1) + 8) / step)):
        s = n * step
        v = math.exp(s - math.exp(-s))
        rest = -math.expm1(log_x - v / a)
        if rest > 0:
            total += math.exp(front - v + (b - 1) * math.log(rest)) * v * (1 + math.exp(-s))
    return min(1.0, total * step)


def chi2_2_upper_p(stat: float | None) -> float | None:
    """Upper-tail probability of a chi-square statistic with two degrees of freedom."""
    if stat is None or math.isnan(stat):
        return None
    return math.exp(-stat / 2.0)


def skew_test_z(skew: float, n: float) -> float:
    """D'Agostino's normal approximation for the sample skewness."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    t = y / alpha
    return delta * math.log(t + math.sqrt(t * t + 1.0))


def kurtosis_test_z(kurtosis: float, n: float) -> float:
    """Anscombe and Glynn's normal approximation for the (non-excess) kurtosis."""
    mean = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - mean) / math.sqrt(var)
    root_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / root_beta1 * (2.0 / root_beta1 + math.sqrt(1.0 + 4.0 / root_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(abs((1.0 - 2.0 / a) / denom) ** (1.0 / 3.0), denom)
    return (term1 - term2) / math.sqrt(2.0 / (9.0 * a))


def omnibus(skew: float, kurtosis: float, n: float) -> float | None:
    """D'Agostino-Pearson K^2 from the population skewness and kurtosis of n values."""
    if n is None or n < 8 or skew is None or kurtosis is None:
        return None
    try:
        return skew_test_z(skew, n) ** 2 + kurtosis_test_z(kurtosis, n) ** 2
    except (ValueError, ZeroDivisionError):
        return None
