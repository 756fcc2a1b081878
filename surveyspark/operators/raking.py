"""Raking: weights that match the target shares of several columns at once."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.operators.weights import WeightingError

#: Most combinations of levels that are weighted; each is one row on the Spark driver.
MAX_CELLS = 1_000_000
#: A combination whose weight falls below this part of the average has no positive weight.
LEAST_WEIGHT = 1e-12


def rake(df: DataFrame, targets: Mapping[str, Mapping[str, float]], weight: str = "weight",
         tolerance: float = 1e-6) -> DataFrame:
    """``df`` with weights of average 1 that meet the share of every level of every column.

    ``targets`` gives each column's levels and their shares, which are divided by
    their sum.  A row's weight is a product of one positive factor per column, so
    rows alike in these columns weigh the same.  Only the number of rows per
    combination of levels reaches the Spark driver.  Fails if a row has no target
    (a NULL level included), if a target has no row, or if no such weights exist.
    An empty table fails too.  A column of ``df`` named ``weight`` is replaced.
    """
    columns = list(targets)
    counts = df.groupBy(*columns).agg(F.count("*").alias("__n"))
    cells = counts.limit(MAX_CELLS + 1).collect()
    if len(cells) > MAX_CELLS:
        raise WeightingError(f"{columns} have more than {MAX_CELLS} combinations of levels")
    weights = cell_weights([tuple(r[c] for c in columns) for r in cells], [r["__n"] for r in cells],
                           targets, tolerance)
    kept = [f for f in df.schema.fields if f.name != weight]
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns) + ", `__weight` double"
    table = df.sparkSession.createDataFrame([(*[r[c] for c in columns], float(w)) for r, w in zip(cells, weights)], schema)
    return df.join(table, columns).select(*[df[f.name] for f in kept], F.col("__weight").alias(weight))


def cell_weights(cells: list[tuple], counts: list[int], targets: Mapping[str, Mapping[str, float]],
                 tolerance: float = 1e-6) -> np.ndarray:
    """The weight of each combination of levels, given its number of rows.

    Rounds of proportional fitting (scale each column's levels to their shares in
    turn) come first, then Newton's method on the same convex problem, which also
    converges where proportional fitting crawls.  Where targets can only be met
    with weights of zero, weights keep shrinking, and that is an error.
    """
    design, goal = [], []
    for at, (column, shares) in enumerate(targets.items()):
        found = {cell[at] for cell in cells}
        if found != set(shares):
            raise WeightingError(f"{column}: levels without a target {sorted(map(str, found - set(shares)))}, "
                                 f"levels without a row {sorted(map(str, set(shares) - found))}")
        total = float(sum(shares.values()))
        for level, share in shares.items():
            if not share > 0:
                raise WeightingError(f"{column}: level {level!r} has no positive target share")
            design.append([cell[at] == level for cell in cells])
            goal.append(share / total)
    x, goal, n = np.array(design, dtype=float), np.array(goal), np.array(counts, dtype=float)
    share = n / n.sum()
    log_weight = np.zeros(n.size)
    sizes = np.cumsum([0, *[len(s) for s in targets.values()]])
    for _ in range(20):
        for a, b in zip(sizes, sizes[1:]):
            log_weight += x[a:b].T @ np.log(goal[a:b] / (x[a:b] @ (share * np.exp(log_weight))))
    for _ in range(200):
        part = share * np.exp(log_weight)
        if part.min() < LEAST_WEIGHT * share[part.argmin()]:
            break
        step = x.T @ np.linalg.lstsq((x * part) @ x.T, goal - x @ part, rcond=1e-14)[0]
        log_weight += step * min(1.0, 1.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-11:
            break
    weights = np.exp(log_weight)
    missed = np.abs(x @ (share * weights) - goal)
    if weights.min() < LEAST_WEIGHT or not missed.max() <= tolerance or np.abs(step).max() > 1e-6:
        raise WeightingError(f"no positive weights meet all target shares of {list(targets)}; "
                             f"the closest miss by {missed.max():.2g}")
    return weights / (share @ weights)
