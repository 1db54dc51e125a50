"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


def _sort_key(row, idx):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in (row[i] for i in idx))


def compare(df, con, sql: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9, loose: dict | None = None):
    """Assert equal columns, row counts and values (floats within tolerance).

    ``loose`` maps column names to an absolute tolerance for rounded outputs.
    """
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n duck  {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duck {len(drows)}"
    idx = [scols.index(k) for k in keys] if keys else list(range(len(scols)))
    srows.sort(key=lambda r: _sort_key(r, idx))
    drows.sort(key=lambda r: _sort_key(r, idx))
    loose = loose or {}
    bad = []
    for a, b in zip(srows, drows):
        for c, x, y in zip(scols, a, b):
            tol = loose.get(c, abs_)
            if not _close(x, y, rel, tol):
                bad.append((c, x, y, [a[i] for i in idx]))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
