"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

INPUT_TABLES = ["search_log", "title_catalog", "catalog_pages", "prior_users", "prior_subscriptions",
                "prior_plan_spells"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, root: str, digits: int = 6, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when they agree).

    Columns are matched by name in the DuckDB result's order; rows compare as
    multisets unless ``ordered``.
    """
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    if ordered:
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        g = [tuple(_norm(v, digits) for v in r) for r in got]
    else:
        e, g = normalize_rows(expected, digits), normalize_rows(got, digits)
    if e == g:
        return []
    from collections import Counter

    ce, cg = Counter(e), Counter(g)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    return [f"expected {len(e)} rows, got {len(g)}", f"missing e.g. {missing}", f"extra e.g. {extra}"]
