"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # The jobs filter above wide aggregates of joined reports; deriving the
    # constraint set of such plans takes the optimizer seconds per query
    # (PruneFilters), while every null filter the joins need is written out.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Runtime settings applied to whatever session runs a job.
JOB_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
}


def tune_session(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs are planned with."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "matchup",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster, pass no master and let spark-submit decide; the shared
    checkpoint folder must then come from ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs.

    ``spark.checkpoint.dir`` names a folder every executor can reach. When it
    is unset on a local master (tests, a laptop) a fresh folder is made;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="matchup-ckpt-")
    sc.setCheckpointDir(folder)
    sc._conf.set("spark.checkpoint.dir", folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared checkpoint folder.

    Jobs that are registered without an explicit output location write there,
    so every run starts from an empty folder and never touches another run.
    """
    base = spark.conf.get("spark.matchup.workDir", None) or ensure_checkpoint_dir(spark)
    return join_path(base, "matchup-work", job, uuid.uuid4().hex[:12])


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under a fresh folder of the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but computes ``df`` in a single pass
    (a reliable checkpoint computes it a second time to write it), lets later
    readers prune columns, and gives the planner the real size of the data
    for its join choices. The folder is new for every call, so reruns and
    concurrent jobs never share files.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_numbers(df, name: str):
    """``df`` with a column ``name`` that numbers its rows from 0 on, with few gaps; write it before reading it twice.

    An id that grows within a partition holds the partition above its 33 lowest
    bits. Counting across partitions instead keeps the numbers short.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()
    return df.repartition(parts).withColumn(name, (row.bitwiseAND(F.lit((1 << 33) - 1)) * parts + F.shiftright(row, 33)).cast("int"))
