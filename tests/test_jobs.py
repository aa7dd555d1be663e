"""The writing jobs: outputs equal the in-memory jobs, and reruns replace them."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from matchup.plans import core, jobs, maintenance
from matchup.plans.league import League
from matchup.sources.stage import write_stage
from tests.compare import canonical_rows, spark_rows


def same_rows(a, b) -> bool:
    cols = b.columns
    return canonical_rows(spark_rows(a.select(*cols)), cols) == canonical_rows(spark_rows(b), cols)


def test_ingest_and_analysis_write_the_chain(spark, small_dir, scratch_dir):
    counts = {r["table_name"]: r["rows"] for r in jobs.analysis_run(spark, small_dir, scratch_dir).collect()}
    expected = {"player_stats": core.player_career_stats, "org_stats": core.org_career_stats,
                "ref_player": core.official_player_stats, "ref_org": core.official_org_stats,
                "player_diff": core.official_player_diff, "org_diff": core.official_org_diff}
    for name, job in expected.items():
        written = spark.read.parquet(os.path.join(scratch_dir, "analysis", name))
        assert written.count() == counts[name]
        assert same_rows(written, job(spark, small_dir)), name
    games = maintenance.read_games(spark, os.path.join(scratch_dir, "ingest", "game_write"))
    assert same_rows(games, core.supported_games(spark, small_dir))
    # A rerun into the same folder replaces every output.
    again = {r["table_name"]: r["rows"] for r in jobs.analysis_run(spark, small_dir, scratch_dir).collect()}
    assert again == counts


def test_side_summary_rolls_up_to_roster_stats(spark, odd_dir):
    league = League(spark, odd_dir)
    sides = jobs.roster_side_summary(league.supported)
    rolled = jobs.summary_from_sides(sides)
    assert same_rows(rolled, league.roster_summary)


def test_csv_export_round_trip(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "org_diff.csv")
    back = maintenance.csv_export(spark, small_dir, target)
    assert os.path.isfile(target)
    assert same_rows(back, core.official_org_diff(spark, small_dir))
    with open(target, encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == ",".join(back.columns)
    maintenance.csv_export(spark, small_dir, target)
    assert same_rows(maintenance.csv_export(spark, small_dir, target), back)


def test_season_refresh_touches_one_partition(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "games")
    jobs.write_game_table(core.supported_games(spark, small_dir), table)
    season = maintenance.latest_season(spark, small_dir)
    others = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table)
              if d.startswith("season=") and d != f"season={season}"}
    rows = maintenance.season_partition_refresh(spark, small_dir, table, season)
    expected = core.supported_games(spark, small_dir).where(F.col("season") == season)
    assert same_rows(rows, expected)
    maintenance.refresh_season(spark, small_dir, table, season)
    assert same_rows(maintenance.read_games(spark, table).where(F.col("season") == season), expected)
    after = {d: sorted(os.listdir(os.path.join(table, d))) for d in others}
    assert after == others
    assert same_rows(maintenance.read_games(spark, table), core.supported_games(spark, small_dir))


def test_upsert_replaces_by_key(spark, scratch_dir):
    # Made-up table: three games in two seasons, then a correction and a new game.
    schema = "game_id bigint, pts double, season int"
    table = os.path.join(scratch_dir, "t")
    write_stage(spark.createDataFrame([(1, 10.0, 2000), (2, 20.0, 2000), (3, 30.0, 2001)],
                                                  schema), table, partition_by=["season"])
    before = sorted(os.listdir(os.path.join(table, "season=2001")))
    updates = spark.createDataFrame([(2, 21.0, 2000), (4, 40.0, 2002)], schema)
    merged = maintenance.upsert_games(spark, table, updates).toPandas()
    merged = merged.sort_values("game_id").reset_index(drop=True)
    expected = pd.DataFrame({"game_id": [1, 2, 3, 4], "pts": [10.0, 21.0, 30.0, 40.0],
                             "season": [2000, 2000, 2001, 2002]})
    assert merged[["game_id", "pts", "season"]].astype(expected.dtypes).equals(expected)
    assert sorted(os.listdir(os.path.join(table, "season=2001"))) == before
    again = maintenance.upsert_games(spark, table, updates).toPandas()
    assert len(again) == 4


def test_ingest_reads_csv_by_column_name(spark, small_dir, scratch_dir):
    raw_csv = os.path.join(scratch_dir, "raw")
    for name in ("line_score", "game_summary", "game", "officials", "all_seasons"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        # Columns in reverse order and one extra column: binding is by name.
        df = df.select(*reversed(df.columns)).withColumn("extra_column", F.lit("x"))
        df.write.option("header", True).csv(os.path.join(raw_csv, f"{name}.csv"))
    out = os.path.join(scratch_dir, "out")
    counts = {r["table_name"]: r["rows"] for r in jobs.ingest(spark, raw_csv, out, fmt="csv").collect()}
    games = maintenance.read_games(spark, os.path.join(out, "game_write"))
    assert counts["game_write"] == games.count()
    assert same_rows(games, core.supported_games(spark, small_dir))
