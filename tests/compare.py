"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("survey_responses", "survey_profiles", "occupations", "task_statements",
                  "task_score_log", "scorer_replies", "familiarity_log", "population_targets")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).isoformat()
    return v if not (isinstance(v, float) and math.isnan(v)) else None


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (v is not None and not isinstance(v, str) and pd.isna(v))
                         else _norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    cols = list(spark_pdf.columns)
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None or va is vb, (c, ra, rb)
                if va is not None:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert str(va) == str(vb), (c, ra, rb)
