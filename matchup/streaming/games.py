"""Structured Streaming versions of the cleaning jobs.

Game reports arrive as Parquet files in a landing folder. Each micro-batch
is merged into season-partitioned tables with ``foreachBatch``:

* ``clean_games``  -- one row per game: the smallest valid report seen so far
  (the same choice the batch cleaning makes over all reports), with the full
  date of that report in ``game_day``;
* ``roster_records`` -- per season partition, each roster's games, wins,
  losses and ties over the clean games;
* ``daily_points`` -- per season partition, games and points per calendar day.

A batch rewrites only the season partitions its games touch (dynamic
partition overwrite), recomputing them from the merged rows, so a smaller
report arriving after a larger one replaces it, late reports count toward
their own day, and replaying a batch after a restart gives the same tables
(the merge keeps the smallest report, which is idempotent). Progress lives in
the query's checkpoint folder, so a restart processes only files not yet
committed.

Referee assignments are counted with Spark's own streaming state: duplicate
assignments are dropped by key and the per-referee, per-season counts are
kept in the state store, which is partitioned by key across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import roster_key
from matchup.operators.dedup import smallest_per_key
from matchup.plans.league import CLEAN_COLUMNS, add_outcome, clean_reports
from matchup.session import ensure_checkpoint_dir, join_path, materialize
from matchup.sources.raw import RAW_SCHEMAS, read_raw
from matchup.sources.stage import holds_parquet, overwrite_partitions, path_exists, read_stage

_REPORT_ORDER = [c for c in CLEAN_COLUMNS if c not in ("game_id", "result", "homeresult", "awayresult")]
STREAM_CLEAN_COLUMNS = CLEAN_COLUMNS + ["game_day"]


def raw_schema(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[name])


def report_stream(spark: SparkSession, landing: str, name: str = "line_score",
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows from the Parquet files arriving in ``landing``.

    Times without a time zone are taken as the session's, as when a whole
    table is read. Whether they have one is seen from the files there at the
    start; with none there yet, they are taken to have none.
    """
    declared = dict(RAW_SCHEMAS[name])
    found = dict(spark.read.parquet(landing).dtypes) if holds_parquet(spark, landing) else {}
    plain = {c for c, t in declared.items() if t == "timestamp" and found.get(c, "timestamp_ntz") == "timestamp_ntz"}
    reader = spark.readStream.schema(", ".join(f"`{c}` {'timestamp_ntz' if c in plain else t}" for c, t in declared.items()))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in declared.items()])


def clean_with_day(reports: DataFrame, game_summary: DataFrame) -> DataFrame:
    """Valid reports with season, outcome and full date, one (the smallest) per game."""
    dated = reports.withColumn("game_day", F.to_date("game_date_est"))
    valid = clean_reports(dated, game_summary, extra=["game_day"])
    order = [*_REPORT_ORDER, "game_day"]
    return add_outcome(smallest_per_key(valid.select("game_id", *order), ["game_id"], order)) \
        .select(*STREAM_CLEAN_COLUMNS)


def merge_smallest(existing: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged rows of the touched seasons, touched seasons) for a batch of clean rows."""
    keys = batch.select("game_id").distinct()
    old = existing.join(keys, "game_id", "left_semi")
    touched = old.select("season").unionByName(batch.select("season")).distinct()
    rows = existing.join(touched, "season", "left_semi").unionByName(batch.select(*existing.columns))
    order = [*_REPORT_ORDER, "game_day"]
    best = smallest_per_key(rows.select("game_id", *order), ["game_id"], order)
    return add_outcome(best).select(*STREAM_CLEAN_COLUMNS), touched


def roster_records(clean: DataFrame) -> DataFrame:
    """(season, roster, games, wins, losses, ties) over clean games, home and away."""
    sides = clean.select("season", F.inline(F.array(
        F.struct(roster_key("team_abbreviation_home", "season").alias("roster"),
                 F.col("homeresult").alias("won")),
        F.struct(roster_key("team_abbreviation_away", "season").alias("roster"),
                 F.col("awayresult").alias("won")))))
    return sides.groupBy("season", "roster").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("won") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("won") == 0, 1)).alias("losses"),
        F.count(F.when(F.col("won").isNull(), 1)).alias("ties"))


def daily_points(clean: DataFrame) -> DataFrame:
    """(season, day, games, points) over clean games."""
    return clean.groupBy("season", F.col("game_day").alias("day")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("pts_home") + F.col("pts_away")).alias("points"))


class GameStreamTables:
    """The output folder of ``run_game_stream`` and readers of its tables."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def path(self, name: str) -> str:
        return join_path(self.out_dir, name)

    def _read(self, name: str) -> DataFrame:
        """A table by its schema, for it has no files to tell it until a batch holds valid games."""
        def none(table: str) -> DataFrame:
            return self.spark.createDataFrame([], raw_schema(table))

        shape = clean_with_day(none("line_score"), none("game_summary"))
        shape = {"clean_games": lambda x: x, "roster_records": roster_records, "daily_points": daily_points}[name](shape)
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], shape.schema)
        return read_stage(self.spark, self.path(name), schema=shape.schema)

    def clean_games(self) -> DataFrame:
        df = self._read("clean_games")
        return df.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c)
                           for c in CLEAN_COLUMNS])

    def roster_records(self) -> DataFrame:
        df = self._read("roster_records")
        return df.select("roster", "games", "wins", "losses", "ties")

    def daily_points(self) -> DataFrame:
        df = self._read("daily_points")
        return df.groupBy("day").agg(F.sum("games").cast("bigint").alias("games"),
                                     F.sum("points").alias("points"))

    def merge_batch(self, batch: DataFrame, game_summary: DataFrame) -> None:
        """Merge one micro-batch of raw reports into the three tables."""
        cleaned = clean_with_day(batch, game_summary)
        existing = self._read("clean_games").select(*STREAM_CLEAN_COLUMNS)
        merged, _ = merge_smallest(existing, cleaned)
        # The overwrite replaces files the merged rows are read from.
        merged = merged.transform(materialize)
        overwrite_partitions(merged, self.path("clean_games"), ["season"])
        overwrite_partitions(roster_records(merged), self.path("roster_records"), ["season"])
        overwrite_partitions(daily_points(merged), self.path("daily_points"), ["season"])


def run_game_stream(spark: SparkSession, landing: str, summary_path: str, out_dir: str,
                    checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True):
    """Start the cleaning stream; with ``available_now`` process what has landed and stop.

    Returns the tables object; the query has finished when this returns if
    ``available_now`` is set.
    """
    ensure_checkpoint_dir(spark)
    tables = GameStreamTables(spark, out_dir)
    summary = read_raw(spark, summary_path, "game_summary")
    stream = report_stream(spark, landing, "line_score", files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: tables.merge_batch(df, summary)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return tables


# ---------------------------------------------------------------------------
# Referee workload
# ---------------------------------------------------------------------------

def run_workload_stream(spark: SparkSession, landing: str, summary_path: str, out_dir: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> str:
    """Count distinct games per referee and season as assignment rows land.

    A game's season is the smallest season among its summary rows; games
    without a summary are ignored. The counts table at ``out_dir`` is
    replaced after every batch with the complete counts from the state.
    """
    seasons = (read_raw(spark, summary_path, "game_summary").groupBy("game_id")
               .agg(F.min("season").alias("season")))
    rows = report_stream(spark, landing, "officials", files_per_batch)
    counts = (rows.select("game_id", "official_id").dropDuplicates(["game_id", "official_id"])
              .join(seasons, "game_id", "inner")
              .groupBy("official_id", "season").agg(F.count(F.lit(1)).alias("games")))

    def replace(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return out_dir


def read_workload(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_stage(spark, out_dir)
    return df.select("official_id", F.col("season").cast("int").alias("season"),
                     F.col("games").cast("bigint").alias("games"))


__all__ = ["run_game_stream", "run_workload_stream", "read_workload", "GameStreamTables"]
