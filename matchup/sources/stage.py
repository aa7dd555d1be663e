"""Stage tables: Parquet between jobs, dynamic partition overwrite, one-file CSV export.

Writes go through Spark's file committer, so a failed write leaves no data
files in the target and a rerun with ``mode("overwrite")`` replaces the
earlier output instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Other partitions are left as they are; rerunning with the same rows
    gives the same files, so a restart never leaves two copies.
    """
    (df.write.mode("overwrite").format("parquet")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))


def empty_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the partition ``column=value`` of the table at ``path`` by one without rows.

    An overwrite of partitions leaves those alone that have no new rows;
    ``df`` gives the columns of the empty file written here instead.
    """
    df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet",
               schema=None) -> DataFrame:
    """Read a stage table written by ``write_stage``; one that may have no rows yet needs its schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def holds_parquet(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is there and has Parquet files directly in it."""
    fs, hpath = _fs(spark, folder)
    return bool(fs.exists(hpath)) and any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(hpath))


def export_single_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as one headed CSV file at ``target``, replacing an earlier export.

    Upstream work stays parallel: only the final exchange funnels rows into
    the single writer task that a one-file export needs. Text containing a
    comma, quote or line break is quoted, quotes are doubled, and null is an
    empty field. The file is written beside the target and then renamed.
    """
    spark = df.sparkSession
    staging = f"{target}.staging-{uuid.uuid4().hex[:8]}"
    (df.repartition(1).write.mode("overwrite")
       .option("header", True).option("escape", '"').option("quote", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(staging))
    fs, stage_path = _fs(spark, staging)
    _, target_path = _fs(spark, target)
    parts = [st.getPath() for st in fs.listStatus(stage_path)
             if st.getPath().getName().startswith("part-")]
    if fs.exists(target_path):
        fs.delete(target_path, False)
    if parts:
        fs.rename(parts[0], target_path)
    else:
        out = fs.create(target_path, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
    fs.delete(stage_path, True)
    return target
