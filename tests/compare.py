"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

REPORT_TABLES = ("sales_sheet", "pg_forward", "pg_reverse", "rto_report", "rt_report", "bank_statement")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw report tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in REPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, expected, columns=None, rel=1e-9, abs_tol=1e-6):
    """Multisets of rows must agree; doubles within a tolerance."""
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b), f"width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {name}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {name}: {x!r} != {y!r}\n{a}\n{b}"
