"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "companies",
    "warehouse_bases",
    "sales_account_titles",
    "cost_account_titles",
    "sales_daily_reports",
    "sales_daily_report_items",
    "cost_daily_reports",
    "cost_daily_report_items",
    "user_daily_reports",
    "sample_rows",
    "sample_matches",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _strip_floats(n):
    if n[0] == "f":
        return ("f",)
    if n[0] in ("l", "m"):
        if n[0] == "l":
            return ("l", tuple(_strip_floats(x) for x in n[1]))
        return ("m", tuple((k, _strip_floats(x)) for k, x in n[1]))
    return n


def _floats(n, out):
    if n[0] == "f":
        out.append(n[1])
    elif n[0] == "l":
        for x in n[1]:
            _floats(x, out)
    elif n[0] == "m":
        for _, x in n[1]:
            _floats(x, out)
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def _key(row):
    return repr(tuple(_strip_floats(_norm(v)) for v in row))


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (empty when equal as multisets, floats with tolerance)."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for x, y in zip(a, b):
        nx = [_norm(v) for v in x]
        ny = [_norm(v) for v in y]
        if [_strip_floats(v) for v in nx] != [_strip_floats(v) for v in ny]:
            problems.append(f"row {x} != {y}")
        else:
            fx = [f for v in nx for f in _floats(v, [])]
            fy = [f for v in ny for f in _floats(v, [])]
            if not all(_close(p, q) for p, q in zip(fx, fy)):
                problems.append(f"floats {x} != {y}")
        if len(problems) >= limit:
            break
    return problems
