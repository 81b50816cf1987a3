"""Compare a Spark result with the same question asked of DuckDB.

Both sides are turned into multisets of normalised tuples: floats rounded
to a relative tolerance, arrays to tuples, times to naive datetimes.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_interactions", "raw_books", "book_queries", "lexicon", "stop_words", "word_vectors")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if digits is not None:
            return round(v, digits) + 0.0
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of_spark(df, digits=None) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits=None) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, show: int = 5, digits: int | None = None) -> None:
    """Equal multisets; ``digits`` rounds floats to that many decimals instead of
    nine significant digits (for values that come from sums of many terms)."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if got == want:
        return
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    raise AssertionError(
        f"{sum(got.values())} rows from Spark, {sum(want.values())} from SQL\n"
        f"only in Spark: {extra}\nonly in SQL: {missing}")
