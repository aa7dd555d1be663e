"""Running totals and minima over a global order without putting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup.session import ensure_checkpoint_dir, materialize


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], weight: str,
                  out: str = "cumulative") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group up to this row.

    ``order`` must be unique within a group.
    """
    return _running(df, groups, order, weight, out, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own)


def running_minimum(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str,
                    out: str = "lowest") -> DataFrame:
    """Add ``out``: the smallest ``value`` over rows of the same group up to this row, nulls left out.

    ``order`` must be unique within a group.
    """
    return _running(df, groups, order, value, out, F.min, F.least)


def _running(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, out: str,
             gather: Callable[[str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Gather ``value`` up to each row.

    Rows are range-partitioned on (groups, order), so one large group spreads
    over many tasks. Each task gathers its own slice; a small table with one row
    per slice and group tells every slice what came before it. The ordered input
    is checkpointed to the shared checkpoint folder so that slice numbers stay
    the same for both uses, even if a task is re-run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*groups, *order]
    sliced = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id()))
    sliced = sliced.transform(materialize)
    blocks = sliced.groupBy("_slice", *groups).agg(gather(value).alias("_block"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_slice", *groups, gather("_block").over(before).alias("_offset"))
    within = (Window.partitionBy("_slice", *groups).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_local", gather(value).over(within))
    return (local.join(offsets, ["_slice", *groups], "inner")
            .withColumn(out, combine(F.col("_offset"), F.col("_local")))
            .drop("_slice", "_offset", "_local"))
