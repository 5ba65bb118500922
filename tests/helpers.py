"""Comparison helpers shared by the tests."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb

PROJECT_TABLES = [
    "sites", "capacity_reports", "grid_readings", "grid_pages", "billing_exports", "ticket_requests",
    "rfi_pages", "queue_messages", "event_pushes", "events",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, context: str = ""):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{context}: width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{context}: {ra} vs {re_}"
            else:
                assert x == y, f"{context}: {ra} vs {re_}"


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]
