"""Profiles, rankings and league summaries against pandas versions of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from matchup.operators.profile import profile
from matchup.plans import core, explore, insights, quality
from matchup.sources.raw import RawTables


def test_profile_column_matches_pandas(spark, odd_dir):
    got = explore.profile_column(spark, odd_dir).first()
    col = RawTables(spark, odd_dir).game.select("reb_home").toPandas()["reb_home"]
    values = col.dropna().sort_values().reset_index(drop=True)
    assert got["rows"] == len(col)
    assert got["non_null"] == len(values)
    assert got["mean"] == pytest.approx(values.mean())
    assert got["stddev"] == pytest.approx(values.std(ddof=1))
    assert got["min"] == values.min() and got["max"] == values.max()
    assert got["median"] == values[(len(values) - 1) // 2]
    counts = col.value_counts(dropna=False)
    top = counts.max()
    assert got["mode_count"] == top
    best = sorted(v for v, c in counts.items() if c == top and v == v)
    assert got["mode"] is None or float(got["mode"]) == best[0]


def test_profile_of_text_column_describes_frequencies(spark):
    # Made-up column with a null, a repeated value and a single value.
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("a",)], "name string")
    row = profile(df).first()
    assert row["kind"] == "frequency"
    assert (row["rows"], row["non_null"], row["groups"]) == (5, 4, 3)
    assert (row["mode"], row["mode_count"]) == ("a", 3)
    assert row["mean"] == pytest.approx(5 / 3)
    assert (row["min"], row["max"]) == (1.0, 3.0)


def test_lowest_and_highest_rows_are_the_extremes(spark, small_dir):
    diff = core.official_org_diff(spark, small_dir).toPandas()
    low = explore.lowest_rows(spark, small_dir).toPandas().sort_values("rank")
    high = explore.highest_rows(spark, small_dir).toPandas().sort_values("rank")
    ordered = diff.sort_values(["WLpct", "official_id", "org"])
    assert list(low.WLpct) == pytest.approx(list(ordered.WLpct[:10]))
    ordered = diff.sort_values(["WLpct", "official_id", "org"], ascending=[False, True, True])
    assert list(high.WLpct) == pytest.approx(list(ordered.WLpct[:10]))
    assert list(low["rank"]) == list(range(1, 11))


def test_season_standings_count_every_side(spark, small_dir):
    games = core.supported_games(spark, small_dir).toPandas()
    rows = []
    for g in games.itertuples():
        rows.append((g.rosterhome, g.homeresult))
        rows.append((g.rosteraway, g.awayresult))
    sides = pd.DataFrame(rows, columns=["roster", "won"])
    got = insights.season_standings(spark, small_dir).toPandas().set_index("roster")
    for roster, grp in sides.groupby("roster"):
        r = got.loc[roster]
        assert r.games == len(grp)
        assert r.wins == (grp.won == 1).sum()
        assert r.losses == (grp.won == 0).sum()
        assert r.ties == grp.won.isna().sum()
    for season, grp in got.groupby("season"):
        best = grp.win_pct.max()
        assert (grp[grp.win_pct == best]["rank"] == 1).all()


def test_quarantine_and_clean_account_for_every_report(spark, odd_dir):
    rejected = quality.quarantine_line_scores(spark, odd_dir).count()
    clean = core.clean_line_scores(spark, odd_dir).count()
    total = RawTables(spark, odd_dir).line_score.count()
    assert rejected + clean == total


def test_crew_pairs_match_pairs_within_games(spark, small_dir):
    crews = core.game_official_rows(spark, small_dir).select("game_id", "official_id").distinct().toPandas()
    counts = {}
    for _, grp in crews.groupby("game_id"):
        ids = sorted(grp.official_id)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    got = {(r["official_a"], r["official_b"]): r["games"]
           for r in insights.crew_pair_counts(spark, small_dir).collect()}
    assert got == counts
