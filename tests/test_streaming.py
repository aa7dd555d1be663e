"""Streaming jobs: after the whole stream, outputs equal the batch jobs, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchup.plans import core
from matchup.plans.league import League
from matchup.streaming.games import read_workload, run_game_stream, run_workload_stream
from matchup.streaming.late import run_late_window_stream
from tests.compare import canonical_rows, spark_rows


def same_rows(a, b) -> bool:
    cols = b.columns
    return canonical_rows(spark_rows(a.select(*cols)), cols) == canonical_rows(spark_rows(b), cols)


def land(df, landing, parts, first, last):
    """Append rows to the landing folder as one file per hash bucket, bucket by bucket."""
    bucket = F.abs(F.xxhash64("game_id", *[c for c in df.columns if c.startswith("pts")])) % parts
    bucket = F.coalesce(bucket, F.lit(0))
    for i in range(first, last):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(landing)


def test_game_stream_matches_batch_across_restart(spark, odd_dir, scratch_dir):
    ls = spark.read.parquet(f"{odd_dir}/line_score.parquet")
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    summary = f"{odd_dir}/game_summary.parquet"
    land(ls, landing, 4, 0, 2)
    run_game_stream(spark, landing, summary, out, ck, files_per_batch=1)
    land(ls, landing, 4, 2, 4)
    tables = run_game_stream(spark, landing, summary, out, ck, files_per_batch=1)
    assert same_rows(tables.clean_games(), core.clean_line_scores(spark, odd_dir))

    clean = core.clean_line_scores(spark, odd_dir)
    sides = clean.select(F.inline(F.array(
        F.struct(F.concat("team_abbreviation_home", F.col("season").cast("string")).alias("roster"),
                 F.col("homeresult").alias("won")),
        F.struct(F.concat("team_abbreviation_away", F.col("season").cast("string")).alias("roster"),
                 F.col("awayresult").alias("won")))))
    records = sides.groupBy("roster").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("won") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("won") == 0, 1)).alias("losses"),
        F.count(F.when(F.col("won").isNull(), 1)).alias("ties"))
    assert same_rows(tables.roster_records(), records)

    # The day of each game comes from its chosen report; rebuild it by brute force.
    pdf = ls.toPandas()
    chosen = clean.toPandas()
    days = {}
    for r in chosen.itertuples():
        cands = pdf[(pdf.game_id == r.game_id) & (pdf.pts_home == r.pts_home) & (pdf.pts_away == r.pts_away)
                    & (pdf.pts_qtr1_home == r.pts_qtr1_home) & (pdf.pts_qtr1_away == r.pts_qtr1_away)
                    & (pdf.game_date_est.dt.year == r.game_date_est)]
        day = min(cands.game_date_est).date()
        g, p = days.get(day, (0, 0.0))
        days[day] = (g + 1, p + r.pts_home + r.pts_away)
    got = {r["day"]: (r["games"], r["points"]) for r in tables.daily_points().collect()}
    assert got == days


def test_workload_stream_counts_distinct_games(spark, odd_dir, scratch_dir):
    off = spark.read.parquet(f"{odd_dir}/officials.parquet")
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    summary = f"{odd_dir}/game_summary.parquet"
    bucket = F.abs(F.xxhash64("game_id", "official_id")) % 3
    for i in range(2):
        off.where(bucket == i).coalesce(1).write.mode("append").parquet(landing)
    run_workload_stream(spark, landing, summary, out, ck, files_per_batch=1)
    off.where(bucket == 2).coalesce(1).write.mode("append").parquet(landing)
    run_workload_stream(spark, landing, summary, out, ck, files_per_batch=1)
    seasons = spark.read.parquet(summary).groupBy("game_id").agg(F.min("season").alias("season"))
    expected = (off.select("game_id", "official_id").distinct().join(seasons, "game_id")
                .groupBy("official_id", "season").agg(F.count(F.lit(1)).alias("games")))
    assert same_rows(read_workload(spark, out), expected)


def test_late_window_drops_only_late_reports(spark, scratch_dir):
    # Made-up reports: a second batch holds one report 30 days older than the first batch's newest.
    schema = "game_date_est string, game_id bigint"
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    first = spark.createDataFrame([("2020-01-01 00:00:00", 1), ("2020-02-01 00:00:00", 2)], schema) \
        .withColumn("game_date_est", F.to_timestamp("game_date_est"))
    second = spark.createDataFrame([("2020-01-02 00:00:00", 3), ("2020-01-30 00:00:00", 4)], schema) \
        .withColumn("game_date_est", F.to_timestamp("game_date_est"))
    first.coalesce(1).write.mode("append").parquet(landing)
    second.coalesce(1).write.mode("append").parquet(landing)
    tables = run_late_window_stream(spark, landing, out, ck, lateness_days=10, files_per_batch=1)
    got = {str(r["day"]): (r["games"], r["late_reports"]) for r in tables.day_counts().collect()}
    assert got == {"2020-01-01": (1, 0), "2020-02-01": (1, 0), "2020-01-30": (1, 0), "2020-01-02": (0, 1)}


def test_days_do_not_depend_on_the_time_zone(spark, scratch_dir):
    # Made-up reports at midnight, in files whose times have no time zone.
    landing = os.path.join(scratch_dir, "landing")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2020-10-22 00:00:00", 1)], "game_date_est string, game_id bigint")
        rows.withColumn("game_date_est", F.col("game_date_est").cast("timestamp_ntz")).write.parquet(landing)
        tables = run_late_window_stream(spark, landing, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"),
                                        lateness_days=10)
        assert [str(r["day"]) for r in tables.day_counts().collect()] == ["2020-10-22"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_supported_games_partition_by_season(spark, small_dir):
    games = League(spark, small_dir).supported
    assert games.where(F.col("season").isNull()).count() == 0
