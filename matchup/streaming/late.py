"""Per-day game counts with a lateness bound, counting the reports that arrive too late.

The bound follows Spark's watermark rule: before each micro-batch the
watermark is the newest game date seen in earlier batches minus the allowed
lateness; a report dated before it is dropped from the day counts and
recorded in a separate table instead. Each batch writes its kept rows, its
dropped rows and its newest date into partitions named by the batch id, so
a batch replayed after a restart replaces its own partitions and nothing is
counted twice; the watermark is read back from the per-batch maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.session import join_path, materialize
from matchup.sources.stage import overwrite_partitions, path_exists, read_stage
from matchup.streaming.games import report_stream


REPORTS = "game_id bigint, game_date_est timestamp, day date, batch_id bigint"
NEWEST = "newest timestamp, batch_id bigint"


class LateWindowTables:
    def __init__(self, spark: SparkSession, out_dir: str, lateness_days: int):
        self.spark = spark
        self.out_dir = out_dir
        self.lateness_days = lateness_days

    def path(self, name: str) -> str:
        return join_path(self.out_dir, name)

    def watermark(self, batch_id: int):
        p = self.path("batch_max")
        if not path_exists(self.spark, p):
            return None
        newest = (read_stage(self.spark, p, schema=NEWEST).where(F.col("batch_id") < batch_id)
                  .agg(F.max("newest")).first()[0])
        return newest

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("game_id").isNotNull()).select(
            "game_id", "game_date_est", F.to_date("game_date_est").alias("day"),
            F.lit(batch_id).alias("batch_id"))
        newest = self.watermark(batch_id)
        if newest is None:
            late = F.lit(False)
        else:
            bound = F.lit(newest) - F.make_interval(days=F.lit(self.lateness_days))
            late = F.col("game_date_est") < bound
        rows = rows.withColumn("late", late).transform(materialize)
        overwrite_partitions(rows.where(~F.col("late")).drop("late"), self.path("kept"), ["batch_id"])
        overwrite_partitions(rows.where(F.col("late")).drop("late"), self.path("dropped"), ["batch_id"])
        overwrite_partitions(rows.groupBy("batch_id").agg(F.max("game_date_est").alias("newest")),
                             self.path("batch_max"), ["batch_id"])

    def _per_day(self, name: str, out: str) -> DataFrame:
        p = self.path(name)
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], f"day date, {out} bigint")
        return read_stage(self.spark, p, schema=REPORTS).groupBy("day").agg(
            F.count_distinct("game_id").cast("bigint").alias(out))

    def day_counts(self) -> DataFrame:
        """(day, games, late_reports): distinct games kept per day and reports dropped as late."""
        kept = self._per_day("kept", "games")
        dropped = read_stage(self.spark, self.path("dropped"), schema=REPORTS) if path_exists(
            self.spark, self.path("dropped")) else None
        if dropped is None:
            return kept.withColumn("late_reports", F.lit(0).cast("bigint"))
        late = dropped.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("late_reports"))
        return (kept.join(late, "day", "full")
                .select("day", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                        F.coalesce("late_reports", F.lit(0)).cast("bigint").alias("late_reports")))


def run_late_window_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                           lateness_days: int = 10, files_per_batch: int | None = None,
                           available_now: bool = True) -> LateWindowTables:
    """Count games per day as reports land, dropping reports later than ``lateness_days``."""
    tables = LateWindowTables(spark, out_dir, lateness_days)
    stream = report_stream(spark, landing, "line_score", files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(tables.merge_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return tables
