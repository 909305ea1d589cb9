"""Comparison of a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("raw_households", "raw_devices", "raw_access_events", "raw_device_health",
              "device_messages", "erasure_requests")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 6, ordered: bool = False):
    """The Spark result equals the SQL result as a multiset (or in order)."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == \
               [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        g, e = as_multiset(got, digits), as_multiset(expected, digits)
        missing, extra = e - g, g - e
        if missing or extra:
            # Values on a rounding boundary: pair rows in a coarse order and
            # compare floats with a relative tolerance instead.
            assert _close_rows(got, expected), (
                f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
                f"extra {list(extra.items())[:5]}")


def _close_rows(got, expected, rel: float = 1e-9) -> bool:
    if len(got) != len(expected):
        return False

    def key(row):
        return tuple(repr(_norm(v, 3)) for v in row)

    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        for x, y in zip(a, b):
            x, y = _norm(x, 12), _norm(y, 12)
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
