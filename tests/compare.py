"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted bag of normalised tuples."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def alike(a, b) -> bool:
    """Equal, or numbers that differ only by the order in which they were added up."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(alike, a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6))


def diff(spark_rows, duck_rows, limit: int = 3) -> str:
    g, e = bag(spark_rows), bag(duck_rows)
    if len(g) == len(e) and all(map(alike, g, e)):
        return ""
    gs, es = set(g), set(e)
    return (f"spark {len(g)} rows, reference {len(e)} rows; only spark: {sorted(gs - es, key=repr)[:limit]}; "
            f"only reference: {sorted(es - gs, key=repr)[:limit]}")
