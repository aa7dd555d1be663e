"""Summaries of columns that can be stored, added up and asked later, without the rows they were made from.

Each holds the number of values, a sketch of the different ones and, for numbers,
a sketch of their order. Sketches have a bounded size and can be merged: the
summary of two sets of rows comes from the summaries of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the order sketch; ranks are then off by less than 0.05% of the values.
ORDER_SIZE = 16384
#: Logarithm of the size of the sketch of different values; counts are then off by about 1%.
DISTINCT_BITS = 14


def summarise(df: DataFrame, by: str) -> DataFrame:
    """(``by``, column, non_null, distinct, ordered): a summary of every column for each value of ``by``, in one pass.

    Null and NaN are no values. Only columns of type double have an order.
    """
    fields, aggs, cells = df.schema.fields, [], []
    for i, field in enumerate(fields):
        double = isinstance(field.dataType, T.DoubleType)
        value = F.col(f"`{field.name}`")
        value = F.when(~F.isnan(value), value) if double else value
        aggs += [F.count(value).alias(f"n{i}"), F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias(f"distinct{i}")]
        if double:
            aggs.append(F.kll_sketch_agg_double(value, ORDER_SIZE).alias(f"ordered{i}"))
        cells.append(F.struct(F.lit(field.name).alias("column"), F.col(f"n{i}").alias("non_null"), F.col(f"distinct{i}").alias("distinct"),
                              (F.col(f"ordered{i}") if double else F.lit(None).cast("binary")).alias("ordered")))
    return df.groupBy(F.col(by).alias("_by")).agg(*aggs).select(F.col("_by").alias(by), F.inline(F.array(*cells)))


def combine(summaries: DataFrame, *keys: str) -> DataFrame:
    """(keys, column, non_null, distinct_values, median): what the summaries with equal keys say together."""
    merged = summaries.groupBy(*keys, "column").agg(
        F.sum("non_null").alias("non_null"), F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double(F.when(F.col("non_null") > 0, F.col("ordered"))).alias("ordered"), F.count("ordered").alias("has_order"))
    median = F.when((F.col("has_order") > 0) & (F.col("non_null") > 0), F.kll_sketch_get_quantile_double("ordered", F.lit(0.5)))
    return merged.select(*keys, "column", "non_null", F.hll_sketch_estimate("distinct").alias("distinct_values"), median.alias("median"))
