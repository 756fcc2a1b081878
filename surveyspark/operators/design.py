"""Model design: factors with declared levels, terms and model specifications.

A term is a product of numeric columns (none for the intercept) times, at
most, one treatment indicator of a factor level against its baseline.
Main effects are never added implicitly: a model with ``x*race`` but no
``race`` shares one intercept across groups.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Factor:
    """A categorical column with declared levels and a baseline level."""

    column: str
    levels: tuple
    baseline: str
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or self.column

    def contrasts(self) -> list[str]:
        """Non-baseline levels in declared order."""
        return [lv for lv in self.levels if lv != self.baseline]


@dataclass(frozen=True)
class Term:
    """One design column: product of ``numerics`` times an optional level indicator."""

    name: str
    numerics: tuple = ()
    factor: Factor | None = None
    level: str | None = None

    def expr(self) -> Column:
        value = F.lit(1.0)
        for c in self.numerics:
            value = value * F.col(c)
        if self.factor is not None:
            value = F.when(F.col(self.factor.column) == F.lit(self.level), value).otherwise(F.lit(0.0))
        return value.cast("double")


@dataclass(frozen=True)
class ModelSpec:
    """A response and its ordered terms, identified by a model number."""

    model: int
    response: str
    terms: tuple

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.terms]


def intercept() -> Term:
    return Term("intercept")


def numeric(column: str, name: str | None = None) -> Term:
    return Term(name or column, (column,))


def product(columns: tuple, name: str) -> Term:
    return Term(name, tuple(columns))


def treatment(factor: Factor) -> list[Term]:
    """Indicators of each non-baseline level, named ``<factor>:<level>``."""
    return [Term(f"{factor.name}:{lv}", (), factor, lv) for lv in factor.contrasts()]


def interaction(column: str, column_name: str, factor: Factor) -> list[Term]:
    """Numeric times each non-baseline indicator, named ``<x>*<factor>:<level>``."""
    return [Term(f"{column_name}*{factor.name}:{lv}", (column,), factor, lv)
            for lv in factor.contrasts()]


def column_name(term_name: str) -> str:
    """A column-safe term name: ``:`` and ``*`` become ``_``; spaces and apostrophes go."""
    return re.sub(r"[ '’]", "", term_name.replace(":", "_").replace("*", "_"))


def design_columns(spec: ModelSpec) -> list[Column]:
    """The spec's terms as named columns, for a row-level design."""
    return [t.expr().alias(column_name(t.name)) for t in spec.terms]
