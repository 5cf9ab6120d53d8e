"""Compare a Spark result with the same query run by DuckDB over the raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("shop_events", "event_lines", "dashboard_requests", "segment_names")


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_normalize_value(v) for v in rec))

    def key(r):
        out = []
        for x in r:
            if x is None:
                out.append((2, 0.0, ""))
            elif isinstance(x, (int, float)) and not isinstance(x, bool):
                out.append((0, round(float(x), 6), ""))
            else:
                out.append((1, 0.0, str(x)))
        return tuple(out)

    return sorted(rows, key=key)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9, check_names: bool = True) -> None:
    actual = spark_df.toPandas()
    if check_names:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, tol), f"row {i} column {actual.columns[j]}: {x!r} != {y!r}\n{ra}\n{re_}"
