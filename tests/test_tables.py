"""Reading raw tables, and stage tables whose partitions become empty."""

from __future__ import annotations

import os

import pytest

from matchup.plans.maintenance import upsert_games
from matchup.plans.quality import quarantine_line_scores
from matchup.sources.raw import read_raw, read_raw_csv
from matchup.sources.stage import export_single_csv, read_stage, write_stage
from matchup.streaming.games import GameStreamTables
from matchup.streaming.late import LateWindowTables


def test_missing_columns_stop_the_read(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "game_id bigint, first_name string").write.parquet(f"{scratch_dir}/officials.parquet")
    with pytest.raises(ValueError, match="official_id, last_name, jersey_num"):
        read_raw(spark, f"{scratch_dir}/officials.parquet", "officials")


def test_whole_numbers_with_a_point_are_read_from_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "officials.csv")
    with open(path, "w") as file:
        file.write("game_id,official_id,first_name,last_name,jersey_num\n20500001.0,7,A,B,3\n")
    row = read_raw_csv(spark, path, "officials").first()
    assert (row.game_id, row.official_id, row.jersey_num) == (20500001, 7, 3.0)


def test_correction_that_empties_a_season(spark, scratch_dir):
    table = f"{scratch_dir}/games"
    write_stage(spark.createDataFrame([(1, 10, 2000), (2, 20, 2001)], "game_id int, pts int, season int"), table, ["season"])
    upsert_games(spark, table, spark.createDataFrame([(1, 11, 2001)], "game_id int, pts int, season int"))
    assert sorted(map(tuple, read_stage(spark, table).collect())) == [(1, 11, 2001), (2, 20, 2001)]


def test_export_keeps_spaces(spark, scratch_dir):
    path = export_single_csv(spark.createDataFrame([(" Ann Lee ",)], "name string"), f"{scratch_dir}/names.csv")
    assert spark.read.option("header", True).csv(path).first().name == " Ann Lee "


def test_quarantine_is_on_disk(spark, odd_dir, scratch_dir):
    found = quarantine_line_scores(spark, odd_dir, f"{scratch_dir}/rejected")
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == found.count() > 0


def test_stream_tables_without_rows(spark, odd_dir, scratch_dir):
    raw = read_raw(spark, f"{odd_dir}/line_score.parquet", "line_score")
    summary = read_raw(spark, f"{odd_dir}/game_summary.parquet", "game_summary")
    tables = GameStreamTables(spark, f"{scratch_dir}/games")
    for batch in (raw.limit(0), raw.limit(0)):
        tables.merge_batch(batch, summary)
    assert [x.count() for x in (tables.clean_games(), tables.roster_records(), tables.daily_points())] == [0, 0, 0]
    late = LateWindowTables(spark, f"{scratch_dir}/late", 10)
    late.merge_batch(raw, 0)
    assert late.day_counts().where("late_reports > 0").count() == 0
