"""Column profiles in a fixed number of passes, whatever the column count.

* One wide aggregate gives rows, non-null counts, mean, sample standard
  deviation, min and max of every numeric column.
* One unpivot to (column, value) with a grouped count gives every value's
  frequency (null included); mode, distinct-value counts and the statistics
  of frequencies come from that table.
* Exact medians use a distributed running total over the frequency table.

A profile row has the columns of ``PROFILE_SCHEMA``. For a ``numeric`` column
the double statistics describe its values; for a ``frequency`` column (any
other type) they describe the frequencies of its distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.operators.prefix import running_total
from matchup.session import ensure_checkpoint_dir, materialize

PROFILE_COLUMNS = ["column", "kind", "rows", "non_null", "mean", "stddev", "min", "max", "median",
                   "mode", "mode_count", "groups", "min_value", "max_value"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _INTEGRAL):
        return c.cast("bigint").cast("string")
    return c.cast("string")


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, num, txt): every value of the columns in a row of its own, null included.

    Numeric columns fill ``num`` (as double) and keep their text form in
    ``txt``; other columns fill ``txt`` only.
    """
    fields = {f.name: f for f in df.schema.fields}
    numeric = set(numeric_columns(df))
    cells = []
    for c in columns:
        num = F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(c).alias("column"), num.alias("num"), _as_text(fields[c]).alias("txt")))
    return df.select(F.inline(F.array(*cells)))


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(position, column, kind, rows, non_null, v_mean, v_sd, v_min, v_max) of the columns, in one aggregate."""
    numeric = set(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count(col).alias(f"nn{i}"))
        if c in numeric:
            d = col.cast("double")
            aggs += [F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"sd{i}"),
                     F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
    none = F.lit(None).cast("double")
    per_column = []
    for i, c in enumerate(columns):
        is_num = c in numeric
        per_column.append(F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column"),
            F.lit("numeric" if is_num else "frequency").alias("kind"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"nn{i}").cast("bigint").alias("non_null"),
            *((F.col(f"{source}{i}") if is_num else none).alias(f"v_{source}") for source in ("mean", "sd", "min", "max")),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*per_column)))


def _lower_median(freq: DataFrame, value: str, weight: str, total: DataFrame) -> DataFrame:
    """Per table and column: the smallest ``value`` with at least half of the weight at or below it."""
    keys = ["table_name", "column"]
    cum = running_total(freq, keys, [value], weight, out="_cum")
    return (cum.join(total, keys, "inner").where(2 * F.col("_cum") >= F.col("_total"))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile ``columns`` of ``df`` (all columns by default); one row per column."""
    return profile_tables({"": df.select(*(f"`{c}`" for c in columns)) if columns else df}).drop("table_name")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of several tables, whatever columns each has: one row per table and column, in their order.

    Each table is read once for its moments and once for its values. The values
    of all tables are then counted together, and so are the medians.
    """
    keys = ["table_name", "column"]
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)

    def every(part) -> DataFrame:
        return reduce(DataFrame.unionByName, (part(df, df.columns).select(F.lit(i).alias("table"), F.lit(name).alias("table_name"), "*")
                                              for i, (name, df) in enumerate(tables.items())))

    # Pass 1: counts and moments.
    moments = every(_moments)

    # Pass 2: value frequencies.
    # Written once to the shared checkpoint folder: three statistics read it.
    freq = every(_cells).groupBy(*keys, "num", "txt").agg(F.count(F.lit(1)).alias("frequency")).transform(materialize)
    mode = freq.groupBy(*keys).agg(
        F.min(F.struct((-F.col("frequency")).alias("neg"), F.col("txt").isNull().alias("is_null"),
                       F.col("num"), F.col("txt"))).alias("m"),
        F.count(F.lit(1)).alias("groups"),
        F.avg("frequency").alias("f_mean"), F.stddev_samp("frequency").alias("f_sd"),
        F.min("frequency").alias("f_min"), F.max("frequency").alias("f_max"),
        F.min("txt").alias("min_value"), F.max("txt").alias("max_value"),
    ).select(*keys, F.col("m.txt").alias("mode"), (-F.col("m.neg")).alias("mode_count"),
             "groups", "f_mean", "f_sd", "f_min", "f_max", "min_value", "max_value")

    values = freq.where(F.col("num").isNotNull())
    value_total = values.groupBy(*keys).agg(F.sum("frequency").alias("_total"))
    value_median = _lower_median(values, "num", "frequency", value_total) \
        .withColumnRenamed("median", "v_median")
    spread = freq.groupBy(*keys, "frequency").agg(F.count(F.lit(1)).alias("_w"))
    spread_total = spread.groupBy(*keys).agg(F.sum("_w").alias("_total"))
    freq_median = _lower_median(spread.withColumn("frequency", F.col("frequency").cast("double")),
                                "frequency", "_w", spread_total).withColumnRenamed("median", "f_median")

    out = (moments.join(mode, keys, "left").join(value_median, keys, "left")
           .join(freq_median, keys, "left"))
    is_num = F.col("kind") == "numeric"
    return out.orderBy("table", "position").select(
        *keys, "kind", "rows", "non_null",
        F.when(is_num, F.col("v_mean")).otherwise(F.col("f_mean")).alias("mean"),
        F.when(is_num, F.col("v_sd")).otherwise(F.col("f_sd")).alias("stddev"),
        F.when(is_num, F.col("v_min")).otherwise(F.col("f_min").cast("double")).alias("min"),
        F.when(is_num, F.col("v_max")).otherwise(F.col("f_max").cast("double")).alias("max"),
        F.when(is_num, F.col("v_median")).otherwise(F.col("f_median")).alias("median"),
        "mode",
        F.col("mode_count").cast("bigint").alias("mode_count"),
        F.when(is_num, F.lit(None)).otherwise(F.col("groups")).cast("bigint").alias("groups"),
        F.when(is_num, F.lit(None)).otherwise(F.col("min_value")).alias("min_value"),
        F.when(is_num, F.lit(None)).otherwise(F.col("max_value")).alias("max_value"),
    )


def approx_medians(df: DataFrame, columns: Sequence[str] | None = None,
                   accuracy: int = 20000) -> DataFrame:
    """(column, non_null, median) in one pass, with rank error at most ``1/accuracy`` of n.

    ``percentile_approx`` keeps a bounded-size sketch per column and merges
    sketches across tasks, so memory does not grow with the row count.
    """
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        d = F.col(f"`{c}`").cast("double")
        aggs += [F.count(d).alias(f"n{i}"), F.percentile_approx(d, 0.5, accuracy).alias(f"m{i}")]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("non_null"),
                      F.col(f"m{i}").cast("double").alias("median")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
