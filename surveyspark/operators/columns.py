"""Projections, filters and whole-table standardization."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.casts import nan_to_null


class MissingColumnsError(ValueError):
    """A required column is absent from a table."""


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that exist; mapped names that are absent are ignored.

    Column order, the other columns and all values are unchanged.
    """
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def require_columns(columns: Sequence[str], required: Iterable[str], table: str = "table") -> None:
    """Raise naming the missing and the available columns if any is absent."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError(
            f"{table} is missing required columns {missing}; available columns are {list(columns)}")


def select_required(df: DataFrame, required: Sequence[str], table: str = "table") -> DataFrame:
    """Check that ``required`` columns exist, then project exactly them in that order."""
    require_columns(df.columns, required, table)
    return df.select(*required)


def keep_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep rows whose value in each named column is a declared level (NULL is not)."""
    cond = None
    for column, lv in levels.items():
        c = F.col(column).isin(*lv)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Listwise deletion on the named columns only."""
    return df.dropna(how="any", subset=list(columns))


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_z",
                replace: bool = False) -> DataFrame:
    """Z-scores over the whole table: (v - mean) / sample SD, unweighted.

    NaN counts as NULL and NULL stays NULL.  A zero or undefined SD (fewer
    than two values) makes the whole column NULL.  The means and SDs come
    from one global aggregate that is broadcast back as a single row, so
    no unpartitioned window is needed.
    """
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c))
        aggs += [F.avg(v).alias(f"__mean_{c}"), F.stddev_samp(v).alias(f"__sd_{c}")]
    stats = df.agg(*aggs)
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in columns:
        sd = F.col(f"__sd_{c}")
        z = F.when(sd.isNotNull() & (sd != 0),
                   (nan_to_null(F.col(c)) - F.col(f"__mean_{c}")) / sd)
        out[c if replace else f"{c}{suffix}"] = z.cast("double")
    return joined.withColumns(out).drop(*[f"__mean_{c}" for c in columns],
                                        *[f"__sd_{c}" for c in columns])
