"""Top-k rows, overall and per group, and ranks that tolerate large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    k rows per task, so no task sorts the whole input.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    exchange, so even a very large group ships at most k rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def rank_descending(df: DataFrame, groups: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """``1 +`` the number of rows of the same group with a strictly greater ``value``.

    Ranks are computed on the distinct values of each group (usually far
    fewer than rows) and joined back, so tied rows share a rank (1, 2, 2, 4).
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(*groups, value,
                          (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*groups, value], "inner")
