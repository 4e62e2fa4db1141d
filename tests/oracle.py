"""Compare a query's rows with its reference SQL run in DuckDB.

Rows are compared as multisets: both sides are sorted on all columns after
doubles are rounded, and doubles are then compared with a tolerance.
Timestamps are compared as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("modelling_ratings", "holdout_ratings", "rating_feed", "rating_feed_replay")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6) + 0.0)
    if v is None:
        return ("", "")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when the multisets match, else a short description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    a = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
    b = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return f"{ra} != {rb}"
                    continue
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_):
                    return f"{ra} != {rb}"
            elif _norm(va) != _norm(vb):
                return f"{ra} != {rb}"
    return None
