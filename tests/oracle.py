"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import numbers
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (decimal.Decimal, numbers.Number)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df: DataFrame, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert equal columns and rows (as a multiset unless ``ordered``)."""
    got_pdf = df.toPandas()
    exp_pdf = duckdb_frame(sql, folder)
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    cols = list(got_pdf.columns)
    got, exp = rows_of(got_pdf, cols), rows_of(exp_pdf, cols)
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
    return len(got)
