"""Comparison helpers: run reference SQL in DuckDB and compare result tables as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["borrower_ratings", "stress_scenarios", "patients", "encounters", "conditions", "medications",
          "observations", "payers", "model_scores"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(int(v))))
        elif isinstance(v, (int, float)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[list]:
    return [[_norm(v) for v in r] for r in df.astype(object).itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    b = sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for ca, cb, name in zip(ra, rb, actual.columns):
            if ca is None or cb is None:
                assert ca is None and cb is None, (name, ra, rb)
            elif isinstance(ca, (int, float)) and isinstance(cb, (int, float)) and not isinstance(ca, bool):
                assert math.isclose(float(ca), float(cb), rel_tol=rel, abs_tol=abs_), (name, ra, rb)
            else:
                assert ca == cb, (name, ra, rb)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)

