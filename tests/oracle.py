"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tierflow.plans import reference_sql


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df, name: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Differences between a DataFrame and the reference SQL `name` (empty when equal)."""
    cols, expected = duck_rows(reference_sql(name), tables_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns {df.columns} != {cols}")
        return problems
    got = normalized(df.collect())
    want = normalized(expected)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}")
        problems.append(f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}")
    return problems
