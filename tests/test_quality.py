"""Data-quality jobs against plain versions over the odd rows."""

from __future__ import annotations

import pandas as pd
import pytest

from matchup.plans import quality


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {name: spark.read.parquet(f"{odd_dir}/{name}.parquet").toPandas()
            for name in ("line_score", "game_summary", "game", "officials", "all_seasons")}


def test_raw_input_checks(spark, odd_dir, tables):
    found = {(r.table_name, r.rule): r["rows"] for r in quality.raw_input_checks(spark, odd_dir).collect()}
    line = tables["line_score"]
    assert found["line_score", "null_game_id"] == line.game_id.isna().sum()
    assert found["line_score", "tied_score"] == (line.pts_home == line.pts_away).sum()
    for name, rule in found:
        table = tables[name].drop(columns="_c0", errors="ignore")
        if rule == "repeated_row":
            assert found[name, rule] == table.duplicated().sum()
        elif rule == "repeated_game_id":
            assert found[name, rule] == table.game_id.dropna().duplicated().sum()
        elif rule == "no_line_score":
            assert found[name, rule] == (~table.game_id.isin(line.game_id.dropna())).sum()


def test_score_consistency(spark, odd_dir, tables):
    expected = set()
    line = tables["line_score"].dropna(subset="game_id")
    both = line.merge(tables["game"].dropna(subset="game_id"), on="game_id", suffixes=("", "_box"))
    for s in ("home", "away"):
        periods = (line[[f"pts_qtr{i}_{s}" for i in range(1, 5)]].sum(axis=1, skipna=False)
                   + line[[f"pts_ot{i}_{s}" for i in range(1, 11)]].sum(axis=1))
        for name, ids, own, other in ((f"{s}_periods", line.game_id, line[f"pts_{s}"], periods),
                                      (f"box_{s}", both.game_id, both[f"pts_{s}"], both[f"pts_{s}_box"])):
            rows = pd.DataFrame({"id": ids, "own": own, "other": other}).dropna()
            expected |= {(r.id, name, r.own, r.other) for r in rows.itertuples() if r.own != r.other}
    found = quality.score_consistency(spark, odd_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
