"""Comparing two versions of tables: a case worked out by hand, and the two sets of result tables."""

from __future__ import annotations

import math
import os

import pandas as pd

from matchup.operators.differences import compare_tables
from matchup.plans import jobs


def test_compare_by_hand(spark):
    columns = "k string, n long, x double, t string, gone int"
    # Key e repeats in the first table, f in neither; a null key matches a null key.
    first = spark.createDataFrame([("a", 1, 1.0, "p", 0), ("b", 2, None, "q", 0), ("c", 3, 5.0, None, 0), ("e", 1, 1.0, "p", 0), ("e", 1, 1.0, "p", 0),
                                   (None, 7, math.inf, "z", 0)], columns)
    second = spark.createDataFrame([("a", 1, 1.0000001, "p"), ("b", 5, 2.0, "Q"), ("c", 3, 4.5, None), ("e", 1, 1.0, "p"), ("f", 1, 1.0, "p"),
                                    (None, 7, math.inf, "z")], "k string, n int, x double, t string")
    rows = {r.column: tuple(r)[2:] for r in compare_tables({"t": first}, {"t": second}, {"t": ["k"]}).collect()}
    assert rows["n"] == (4, 2, 2, 1, 3.0)
    assert rows["x"] == (4, 2, 2, 2, 0.5)
    assert rows["t"] == (4, 2, 2, 1, None)
    assert len(rows) == 3
    none = compare_tables({"t": first.limit(0)}, {"t": second.limit(0)}, {"t": ["k"]}).collect()
    assert {tuple(r)[2:] for r in none} == {(0, 0, 0, 0, None)}


def test_result_tables(spark, odd_dir, scratch_dir):
    found = {(r.table_name, r.column): r for r in jobs.result_comparison_run(spark, odd_dir, scratch_dir).collect()}
    assert {name for name, _ in found} == set(jobs.ANALYSIS_TABLES)
    for name, keys in jobs.RESULT_KEYS.items():
        a, b = (pd.read_parquet(os.path.join(scratch_dir, folder, name)) for folder in ("legacy", "analysis"))
        once = [t.drop_duplicates(list(keys), keep=False) for t in (a, b)]
        pairs = once[0].merge(once[1], on=list(keys))
        columns = set(a.columns) & set(b.columns) - set(keys)
        assert columns == {column for table, column in found if table == name}
        for column in columns:
            r = found[name, column]
            assert (r.matched, r.only_first, r.only_second) == (len(pairs), len(a) - len(pairs), len(b) - len(pairs))
            x, y = pairs[f"{column}_x"], pairs[f"{column}_y"]
            differs = x.isna() != y.isna()
            differs |= (x - y).abs() > 1e-6 if pd.api.types.is_numeric_dtype(x) else (x != y) & ~(x.isna() & y.isna())
            assert r.differing == differs.sum(), (name, column)
    back = jobs.compare_stored(spark, os.path.join(scratch_dir, "analysis"), os.path.join(scratch_dir, "legacy"))
    assert {(r.table_name, r.column): (r.matched, r.only_second, r.only_first, r.differing, r.max_difference) for r in back.collect()} == {
        key: (r.matched, r.only_first, r.only_second, r.differing, r.max_difference) for key, r in found.items()}
