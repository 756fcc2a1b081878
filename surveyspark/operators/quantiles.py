"""Exact quantiles of columns with any number of different values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranks of a sketch are off by at most this part of the values it has seen.
ACCURACY = 10_000
#: Most values between two bounds that are read at once.
READ_AT_ONCE = 10_000


@dataclass
class _Search:
    """The value of one rank (from 0): between two bounds, which are no candidates, or found."""

    column: str
    rank: int
    size: int  # values between the bounds
    below: int = 0  # values up to the lower bound
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def inside(self, value: Column) -> Column:
        above = F.lit(True) if self.low is None else value > self.low
        return F.when(above if self.high is None else above & (value < self.high), value)

    def settle(self, a: float, b: float, counts: Sequence[int]) -> None:
        """Take in how many values are < a, <= a, < b and <= b, for a <= b between the bounds."""
        under_a, upto_a, under_b, upto_b = counts
        if self.rank < under_a:
            self.high, self.size = a, under_a - self.below
        elif self.rank < upto_a:
            self.found = a
        elif self.rank < under_b:
            self.low, self.high, self.below, self.size = a, b, upto_a, under_b - upto_a
        elif self.rank < upto_b:
            self.found = b
        else:
            self.low, self.size, self.below = b, self.below + self.size - upto_b, upto_b


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of double columns, interpolated linearly between the two nearest values.

    NULL and NaN are left out; a column without values has None.  Each round narrows
    the range of every value sought: a sketch proposes bounds about its rank, and
    exact counts tell on which side of them it lies.  Ten billion values are down to a
    few thousand after two rounds, and no task ever holds more than ``READ_AT_ONCE``.
    A round serves all columns.  Pass a written table if ``df`` is costly to compute.
    """
    value = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns}
    row = df.agg(*[F.count(value[c]).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    last = {c: row[f"n{i}"] - 1 for i, c in enumerate(columns)}
    searches = {(c, rank): _Search(c, rank, last[c] + 1) for c in columns if last[c] >= 0
                for p in probabilities for rank in (math.floor(p * last[c]), math.ceil(p * last[c]))}
    while sought := [s for s in searches.values() if s.found is None]:
        _narrow(df, value, sought)

    def between(c: str, place: float) -> float:
        low, high = (searches[c, rank].found for rank in (math.floor(place), math.ceil(place)))
        return low if low == high else low * (math.ceil(place) - place) + high * (place - math.floor(place))

    return {c: [between(c, p * last[c]) if last[c] >= 0 else None for p in probabilities] for c in columns}


def _narrow(df: DataFrame, value: dict[str, Column], sought: list[_Search]) -> None:
    few = [s.size <= READ_AT_ONCE for s in sought]
    proposed = df.agg(*[
        F.get(F.sort_array(F.collect_list(s.inside(value[s.column]))), F.lit(s.rank - s.below)).alias(f"v{i}") if few[i] else
        F.percentile_approx(s.inside(value[s.column]), [min(1.0, max(0.0, (s.rank - s.below) / s.size + off / ACCURACY))
                                                        for off in (-2, 2)], ACCURACY).alias(f"v{i}")
        for i, s in enumerate(sought)]).first()
    counts = []
    for i, s in enumerate(sought):
        if few[i]:
            s.found = proposed[i]
        else:
            v, (a, b) = value[s.column], proposed[i]
            counts += [F.count_if(c) for c in (v < a, v <= a, v < b, v <= b)]
    if counts:
        row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
        for at, i in enumerate(i for i, small in enumerate(few) if not small):
            sought[i].settle(*proposed[i], row[4 * at:4 * at + 4])
