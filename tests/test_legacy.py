"""Legacy arithmetic: every rate is the stated total over the game count, on odd data too."""

from __future__ import annotations

import pytest

from matchup.plans import legacy
from matchup.plans.legacy import LEGACY_RATE_SOURCES


@pytest.mark.parametrize("which", ["small", "odd"])
def test_legacy_rates_follow_their_sources(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    for job in (legacy.org_career_stats_legacy, legacy.official_player_stats_legacy):
        rows = job(spark, folder).toPandas()
        assert len(rows) > 0
        for r in rows.itertuples():
            gp = r.career_team_gp
            for name, src in LEGACY_RATE_SOURCES:
                total = getattr(r, f"career_team_{src}")
                rate = getattr(r, f"career_team_avg_{name}")
                if total is None or total != total:
                    continue
                assert rate == pytest.approx(total / gp)
            assert r.WLpct == pytest.approx(r.career_team_wins / gp)
            assert r.WinLoss == f"{int(r.career_team_wins)} - {int(r.career_team_losses)}"


def test_legacy_org_diff_doubles_baseline_points(spark, small_dir):
    pairs = legacy.official_org_stats_legacy(spark, small_dir).toPandas().set_index(["official_name", "org"])
    base = legacy.org_career_stats_legacy(spark, small_dir).toPandas().set_index("org")
    diff = legacy.official_org_diff_legacy(spark, small_dir).toPandas()
    assert len(diff) > 0
    for r in diff.itertuples():
        p = pairs.loc[(r.official_name, r.org)]
        b = base.loc[r.org]
        assert r.career_team_avg_opppts == pytest.approx(p.career_team_avg_pts - 2 * b.career_team_avg_pts)
        assert r.career_team_avg_ftm == pytest.approx(p.career_team_avg_ftm - b.career_team_avg_ftm)
        assert r.WinLoss == f"{p.WinLoss} ||| {b.WinLoss}"
