"""Choosing one row per key, repeatably."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_per_key(df: DataFrame, keys: list[str], order: list[str],
                     nulls_last: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, compared left to right.

    Columns not named in ``order`` break remaining ties, so the result does not
    depend on row order or partitioning. This is an aggregate (``min`` of a
    struct) rather than a window, so Spark combines rows on the map side
    before the exchange and never sorts a whole key group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order + rest):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_null{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    named = {c: F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order + rest)}
    return best.select(*[F.col(c) if c in keys else named[c] for c in df.columns])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)
