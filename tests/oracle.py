"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "ratings", "movies", "people", "friendships", "posts", "messages", "flights",
    "bank_lines", "biopsies", "credit_applications", "populations", "tax_rates", "orders",
]


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits):
    return [tuple(_norm(r[c], digits) for c in columns) for r in records]


def spark_rows(df, digits=9):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=False) for r in df.collect()], cols, digits)


def duck_rows(pdf: pd.DataFrame, digits=9):
    cols = list(pdf.columns)
    recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    return cols, rows_of(recs, cols, digits)


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(df, base_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(duckdb_frame(base_dir, sql), digits)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows = sorted(srows, key=lambda r: repr(r))
        drows = sorted(drows, key=lambda r: repr(r))
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
