"""Compare a query's Spark result with its DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("pay_history", "person_info", "profile_updates", "place", "product", "mbti_desc",
          "pay_prototypes", "pay_examples", "type_ratings", "bank_responses", "mbti_answers",
          "person", "sign_ins")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    """A comparable form: floats to ``digits`` significant digits, naive UTC times."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def _close(a, b, rel: float = 1e-9, abs_tol: float = 1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, digits: int = 6):
    """Return ``(ok, message)`` for one query.

    Rows are matched after sorting on a rounded form; values then have to
    agree to a relative 1e-9, so summation order does not matter.
    """
    got = spark_df.collect()
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rel.fetchall()
    if list(spark_df.columns) != list(want_cols):
        return False, f"columns {spark_df.columns} != {want_cols}"
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"

    def keyed(records):
        full = [tuple(norm(x, 17) for x in r) for r in records]
        return sorted(full, key=lambda r: repr(tuple(norm(x, digits - 2) for x in r)))
    a, b = keyed(got), keyed(want)
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if diff:
        return False, f"{len(diff)} differing rows, e.g. {diff[0]}"
    return True, f"{len(a)} rows"
