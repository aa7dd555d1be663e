"""The statistics chain against independently written DuckDB SQL.

The SQL aggregates every appearance directly, while the Spark jobs roll
players and team codes up from additive roster summaries, so agreement
checks that the roll-ups are exact. Each job runs on the small scale and on
the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from matchup.plans import core
from matchup.plans import expected_sql as sql
from tests.compare import diff_results, duck_connection

CASES = {
    "clean_line_scores": (core.clean_line_scores, sql.CLEAN_LINE_SCORES_SQL),
    "enriched_games": (core.enriched_games, sql.ENRICHED_GAMES_SQL),
    "supported_games": (core.supported_games, sql.SUPPORTED_GAMES_SQL),
    "official_dimension": (core.official_dimension, sql.OFFICIAL_DIMENSION_SQL),
    "player_seasons": (core.player_seasons, sql.PLAYER_SEASONS_SQL),
    "eligible_player_rosters": (core.eligible_player_rosters, sql.ELIGIBLE_PLAYER_ROSTERS_SQL),
    "roster_members": (core.roster_members, sql.ROSTER_MEMBERS_SQL),
    "game_official_rows": (core.game_official_rows, sql.GAME_OFFICIAL_ROWS_SQL),
    "roster_combined_stats": (core.roster_combined_stats, sql.ROSTER_COMBINED_STATS_SQL),
    "official_roster_summary": (core.official_roster_summary, sql.OFFICIAL_ROSTER_SUMMARY_SQL),
    "player_roster_attribution": (core.player_roster_attribution, sql.PLAYER_ROSTER_ATTRIBUTION_SQL),
    "player_career_stats": (core.player_career_stats, sql.PLAYER_CAREER_STATS_SQL),
    "org_career_stats": (core.org_career_stats, sql.ORG_CAREER_STATS_SQL),
    "official_player_stats": (core.official_player_stats, sql.OFFICIAL_PLAYER_STATS_SQL),
    "official_org_stats": (core.official_org_stats, sql.OFFICIAL_ORG_STATS_SQL),
    "official_player_diff": (core.official_player_diff, sql.OFFICIAL_PLAYER_DIFF_SQL),
    "official_org_diff": (core.official_org_diff, sql.OFFICIAL_ORG_DIFF_SQL),
    "official_roster_diff": (core.official_roster_diff, sql.OFFICIAL_ROSTER_DIFF_SQL),
    "official_org_diff_regulation": (core.official_org_diff_regulation,
                                     sql.OFFICIAL_ORG_DIFF_REGULATION_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, odd_dir, which, name):
    folder = small_dir if which == "small" else odd_dir
    job, query = CASES[name]
    df = job(spark, folder)
    problem = diff_results(df, duck_connection(folder), query)
    assert problem == "", problem
