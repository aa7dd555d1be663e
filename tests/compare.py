"""Helpers for comparing Spark results with DuckDB queries of the expected results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = ("line_score", "game_summary", "game", "officials", "all_seasons", "team")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    return v


def canonical_rows(rows, columns):
    return Counter(tuple(_canon(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [dict(zip(names, row)) for row in rel.fetchall()]


def diff_results(df, con, sql, limit=5):
    """Return a description of the differences, or '' when the results agree."""
    names, drows = duck_rows(con, sql)
    if list(df.columns) != names:
        return f"columns differ:\n spark {df.columns}\n duck  {names}"
    a = canonical_rows(spark_rows(df), names)
    b = canonical_rows(drows, names)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows: spark {sum(a.values())} duck {sum(b.values())}\n"
            f" only spark: {only_a}\n only duck: {only_b}")
