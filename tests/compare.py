"""Order-insensitive comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from contextlib import contextmanager

import duckdb

from waferline.sources.schemas import SCHEMAS


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(left: Counter, right: Counter, digits: int) -> bool:
    """Whether two bags hold the same rows but for floats that were rounded to either side."""
    pairs = list(zip(sorted(left.elements(), key=str), sorted(right.elements(), key=str)))
    return left.total() == right.total() and all(
        a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 2 * 10**-digits)
        for one, other in pairs for a, b in zip(one, other)
    )


def compare(df, source_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as a multiset (floats rounded)."""
    cols, expected = duckdb_rows(source_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: sql {cols} spark {df.columns}"
    got = bag([tuple(r) for r in df.collect()], digits)
    want = bag(expected, digits)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    extra = got - want
    missing = want - got
    if _close(extra, missing, digits):
        return True, f"{sum(want.values())} rows match"
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"{sum(extra.values())} only in spark e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} only in sql e.g. {list(missing)[:2]}"
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Change settings of the session for a while."""
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
