"""Helpers to compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
               "lap_times", "qualifying")


def duckdb_rows(sql: str, raw_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalized(rows, cols=None) -> Counter:
    out = Counter()
    for r in rows:
        if cols is not None:
            vals = [r[c] for c in cols]
        elif isinstance(r, dict):
            vals = list(r.values())
        else:
            vals = list(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def assert_same_rows(df, sql: str, raw_dir: str, exclude=()) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows over shared columns."""
    cols, expected = duckdb_rows(sql, raw_dir)
    keep = [c for c in cols if c not in exclude]
    assert [c for c in df.columns if c not in exclude] == keep, (df.columns, cols)
    got = normalized([r.asDict() for r in df.collect()], keep)
    want = normalized([dict(zip(cols, r)) for r in expected], keep)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(want.values())
