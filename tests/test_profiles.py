"""Profiles of stored tables, the ranking of one org's referees and the coverage of seasons, against pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from matchup.operators.profile import profile
from matchup.plans import core, explore, jobs, quality
from matchup.plans.league import EXCLUDED_CODES
from tests.compare import canonical_rows, spark_rows


def test_stored_tables_are_profiled_together(spark, small_dir, scratch_dir):
    jobs.analysis_run(spark, small_dir, scratch_dir)
    tables = {name: os.path.join(scratch_dir, "analysis", name) for name in ("org_stats", "ref_org", "player_diff")}
    empty = os.path.join(scratch_dir, "none")
    spark.read.parquet(tables["org_stats"]).limit(0).write.parquet(empty)
    org = spark.read.parquet(tables["org_stats"]).first().org
    found = explore.profile_stored(spark, tables | {"none": empty}, {"ref_org": ["WLpct", "official_name"]}, org=org)
    columns = found.columns[1:]
    for name, path in {**tables, "none": empty}.items():
        table = spark.read.parquet(path)
        if "org" in table.columns:
            table = table.where(table["org"] == org)
        if name == "ref_org":
            table = table.select("WLpct", "official_name")
        own = found.where(found["table_name"] == name)
        assert [r.column for r in own.collect()] == table.columns
        assert canonical_rows(spark_rows(own), columns) == canonical_rows(spark_rows(profile(table)), columns), name
    assert {(r.rows, r.non_null, r["mean"], r.mode) for r in found.where("table_name = 'none'").collect()} == {(0, 0, None, None)}
    # An independent count of one column.
    names = spark.read.parquet(tables["player_diff"]).toPandas()["official_name"].value_counts()
    row = found.where("table_name = 'player_diff' and column = 'official_name'").first()
    assert (row.groups, row.mode_count, row.mode) == (len(names), names.max(), min(names.index[names == names.max()]))
    assert row["mean"] == pytest.approx(names.mean())


def test_profile_run_covers_the_result_tables(spark, small_dir):
    rows = explore.profile_run(spark, small_dir, player="nobody of this name").collect()
    assert {r.table_name for r in rows} == set(jobs.ANALYSIS_TABLES)
    assert {r.rows for r in rows if r.table_name == "player_diff"} == {0} and all(r.rows for r in rows if r.table_name == "org_diff")


def test_org_official_ranking(spark, small_dir):
    stats = core.official_org_stats(spark, small_dir).toPandas()
    sizes = stats.groupby("org").size()
    for org in (None, sizes.index[-1], "no such org"):
        name = min(sizes.index[sizes == sizes.max()]) if org is None else org
        expected = stats[stats["org"] == name].sort_values(["WLpct", "official_id"]).head(10)
        found = explore.org_official_ranking(spark, small_dir, org).toPandas().sort_values("rank")
        assert found["rank"].tolist() == list(range(1, len(expected) + 1)) and set(found["org"]) <= {name}
        assert found["official_id"].tolist() == expected["official_id"].tolist()
        assert found["WLpct"].tolist() == expected["WLpct"].tolist()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_season_game_coverage(spark, small_dir, which):
    folder = f"{small_dir}/../{which}"
    games = core.clean_line_scores(spark, folder).toPandas()
    boxed = games[games["game_id"].isin(pd.read_parquet(f"{folder}/game.parquet")["game_id"].dropna())]
    competing = boxed[~boxed["team_abbreviation_home"].isin(EXCLUDED_CODES) & ~boxed["team_abbreviation_away"].isin(EXCLUDED_CODES)]
    crewed = competing[competing["game_id"].isin(pd.read_parquet(f"{folder}/officials.parquet")["game_id"].dropna())]
    supported = core.supported_games(spark, folder).toPandas()
    for row in quality.season_game_coverage(spark, folder).collect():
        counts = [int((step["season"] == row.season).sum()) for step in (games, boxed, competing, crewed, supported)]
        assert list(row)[1:] == [*counts, pytest.approx(counts[-1] / counts[0])]
