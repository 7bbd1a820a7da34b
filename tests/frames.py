"""Comparison of Spark results with reference SQL results run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("experiments", "daily_activity", "unit_upload", "results_store", "events", "orders")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return str(a)[:19] == str(b)[:19]
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


# Estimates rounded to 4 decimals may land on either side of an exact tie (for example 3.00435)
# when two engines sum the same doubles in different orders; they may differ by one unit.
ROUNDED = {"control", "test", "estimate", "ratio_estimate", "mean_estimate", "diff_abs", "stored_test", "new_test"}
DERIVED = {"diff_rel"}


def assert_same(spark_df, con, sql: str, keys: list[str] | None = None, rel=1e-7, abs_=1e-9):
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    idx = [scols.index(k) for k in keys] if keys else list(range(len(scols)))

    def sk(r):
        return _key([r[i] for i in idx]) + _key(r)

    srows.sort(key=sk)
    drows.sort(key=sk)
    for a, b in zip(srows, drows):
        for c, x, y in zip(scols, a, b):
            if c in ROUNDED:
                ok = _close(x, y, rel, 1.0001e-4)
            elif c in DERIVED:
                ok = _close(x, y, 1e-3, 1e-6)
            else:
                ok = _close(x, y, rel, abs_)
            assert ok, f"column {c}: spark {x!r} vs sql {y!r}\nspark row {a}\nsql row {b}"
