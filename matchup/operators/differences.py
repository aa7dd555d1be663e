"""What differs between two versions of the same tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOLERANCE = 1e-6


def _compare(first: DataFrame, second: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    columns = [c for c in first.columns if c in second.columns and c not in keys]
    numbers = {c for c in columns if all(isinstance(df.schema[c].dataType, T.NumericType) for df in (first, second))}

    def side(df: DataFrame, name: str) -> DataFrame:
        # Keys and values get names of their own, so that no column of the tables can clash with them.
        values = F.struct(*(F.col(f"`{c}`").cast("double" if c in numbers else "string").alias(f"c{i}") for i, c in enumerate(columns)))
        return df.select(*(F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)), values.alias(name))

    both = side(first, "a").unionByName(side(second, "b"), allowMissingColumns=True)
    rows = both.groupBy(*(f"k{i}" for i in range(len(keys)))).agg(
        F.count("a").alias("n_a"), F.count("b").alias("n_b"), F.first("a", ignorenulls=True).alias("a"), F.first("b", ignorenulls=True).alias("b"))
    pair = (F.col("n_a") == 1) & (F.col("n_b") == 1)

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x), F.lit(0)).cast("long")

    def column(i: int, name: str) -> Column:
        a, b = F.col(f"a.c{i}"), F.col(f"b.c{i}")
        # Equal values come first, as infinity less itself is no number.
        distance = F.when(a == b, 0.0).otherwise(F.abs(a - b)) if name in numbers else F.lit(None).cast("double")
        differs = ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | (distance > tolerance)) if name in numbers else ~a.eqNullSafe(b)
        return F.struct(F.lit(name).alias("column"), total(pair.cast("int")).alias("matched"), total(F.when(~pair, F.col("n_a"))).alias("only_first"),
                        total(F.when(~pair, F.col("n_b"))).alias("only_second"), total((pair & differs).cast("int")).alias("differing"),
                        F.max(F.when(pair, distance)).alias("max_difference"))

    return rows.agg(F.array(*(column(i, name) for i, name in enumerate(columns))).alias("found")).select(F.inline("found"))


def compare_tables(first: Mapping[str, DataFrame], second: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
                   tolerance: float = TOLERANCE) -> DataFrame:
    """One row per table and column that both sets have, keys excepted: how many rows match, and how far their values differ.

    Two rows match if their keys are equal (null equals null) and occur once
    in either table; ``only_first`` and ``only_second`` count the other rows.
    ``differing`` counts the pairs with one value missing, unequal texts, or
    numbers more than ``tolerance`` apart. ``max_difference`` is null for texts.
    Each table is read once and shuffled once, by its key.
    """
    parts = [_compare(first[name], second[name], keys[name], tolerance).select(F.lit(name).alias("table_name"), "*")
             for name in first if name in second]
    if not parts:
        raise ValueError("the two sets have no table in common")
    return reduce(DataFrame.unionByName, parts)
