"""Expected results of the statistics chain as DuckDB SQL, written independently of the Spark plans.

Each constant is one DuckDB query over the raw tables registered as views
under their own names (``line_score``, ``game_summary``, ``game``,
``officials``, ``all_seasons``). The tests run them and compare the results
with the Spark jobs of the same name.

Where the Spark jobs roll players and team codes up from additive roster
summaries, these queries aggregate every appearance directly, so the two
routes only agree if the roll-up is exact.
"""

from __future__ import annotations

SIDES = ("home", "away")
QUARTERS = [f"pts_qtr{i}" for i in range(1, 5)]
BOX = ("ftm", "fta", "pf", "fg3_pct", "reb", "ast", "stl", "blk", "tov")
# Team codes of exhibition and specialty teams.
EXCLUDED = ("PHO", "WST", "EST", "DRT", "GNS", "STP", "LBN", "AST", "UTH", "PHL", "SAN", "GOS")

_SIDE_COLS = {s: [f"team_id_{s}", f"team_abbreviation_{s}", *[f"{q}_{s}" for q in QUARTERS],
                  f"pts_{s}"] for s in SIDES}
_REPORT_COLS = ["game_date_est", "game_id", *_SIDE_COLS["home"], *_SIDE_COLS["away"]]
_CLEAN_COLS = [*_REPORT_COLS, "season", "result", "homeresult", "awayresult"]
_BOX_COLS = [f"{m}_{s}" for s in SIDES for m in BOX]
_GAME_COLS = [*_CLEAN_COLS, *_BOX_COLS, "official_id", "rosterhome", "rosteraway"]
_POINTS = [f"{q}_{s}" for s in SIDES for q in QUARTERS] + [f"pts_{s}" for s in SIDES]
_EXCLUDED_LIST = ", ".join(f"'{c}'" for c in EXCLUDED)


def _cols(cols, prefix=""):
    return ", ".join(f"{prefix}{c}" for c in cols)


_CLEAN = f"""
valid_reports AS (
  SELECT CAST(year(game_date_est) AS INTEGER) AS game_date_est,
         {_cols(_REPORT_COLS[1:])}
  FROM line_score
  WHERE year(game_date_est) > 1995
    AND team_id_home > 1610612700 AND team_id_away > 1610612700
    AND game_id IS NOT NULL
    AND team_abbreviation_home IS NOT NULL AND team_abbreviation_away IS NOT NULL
    AND {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in _POINTS)}
),
summary_seasons AS (
  SELECT DISTINCT game_id, season FROM game_summary WHERE season > 1995
),
ranked_reports AS (
  SELECT r.*, s.season,
         row_number() OVER (PARTITION BY r.game_id
                            ORDER BY {_cols([c for c in _REPORT_COLS if c != 'game_id'], 'r.')}, s.season) AS rn
  FROM valid_reports r JOIN summary_seasons s ON r.game_id = s.game_id
),
clean_line_scores AS (
  SELECT {_cols(_REPORT_COLS)}, season,
         CASE WHEN pts_home > pts_away THEN 'H' WHEN pts_home < pts_away THEN 'A' ELSE '' END AS result,
         CASE WHEN pts_home > pts_away THEN 1 WHEN pts_home < pts_away THEN 0 END AS homeresult,
         CASE WHEN pts_home < pts_away THEN 1 WHEN pts_home > pts_away THEN 0 END AS awayresult
  FROM ranked_reports WHERE rn = 1
)"""

_ENRICH = f"""
box_scores AS (
  SELECT game_id, {_cols(_BOX_COLS)} FROM (
    SELECT DISTINCT game_id, {_cols(_BOX_COLS)} FROM game WHERE game_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY game_id
                             ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in _BOX_COLS)}) = 1
),
crew_text AS (
  SELECT game_id, string_agg(CAST(official_id AS VARCHAR), ',' ORDER BY official_id) AS official_id
  FROM (SELECT DISTINCT game_id, official_id FROM officials) GROUP BY game_id
),
enriched_games AS (
  SELECT {_cols(_CLEAN_COLS, 'c.')}, {_cols(_BOX_COLS, 'b.')}, t.official_id,
         c.team_abbreviation_home || CAST(c.season AS VARCHAR) AS rosterhome,
         c.team_abbreviation_away || CAST(c.season AS VARCHAR) AS rosteraway
  FROM clean_line_scores c
  JOIN box_scores b ON b.game_id = c.game_id
  JOIN crew_text t ON t.game_id = c.game_id
  WHERE c.team_abbreviation_home NOT IN ({_EXCLUDED_LIST})
    AND c.team_abbreviation_away NOT IN ({_EXCLUDED_LIST})
),
roster_counts AS (
  SELECT roster, count(*) AS games FROM (
    SELECT game_id, rosterhome AS roster FROM enriched_games
    UNION
    SELECT game_id, rosteraway AS roster FROM enriched_games) GROUP BY roster
),
supported_games AS (
  SELECT * FROM enriched_games
  WHERE rosterhome IN (SELECT roster FROM roster_counts WHERE games > 19)
    AND rosteraway IN (SELECT roster FROM roster_counts WHERE games > 19)
)"""

_DIMENSION = """
official_dimension AS (
  SELECT official_id, first_name, last_name FROM (
    SELECT DISTINCT official_id, first_name, last_name FROM officials
    WHERE game_id IN (SELECT game_id FROM clean_line_scores))
  QUALIFY row_number() OVER (PARTITION BY official_id
                             ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST) = 1
),
game_official_rows AS (
  SELECT g.game_id, o.official_id, concat_ws(' ', d.first_name, d.last_name) AS official_name,
         g.season, g.rosterhome, g.rosteraway
  FROM supported_games g
  JOIN (SELECT DISTINCT game_id, official_id FROM officials) o ON o.game_id = g.game_id
  JOIN official_dimension d ON d.official_id = o.official_id
)"""

_PLAYER_KEEP = ("player_name", "team_abbreviation", "country", "gp", "pts", "reb", "ast",
                "net_rating", "usg_pct", "season")
_PLAYER_DOUBLES = ("pts", "reb", "ast", "net_rating", "usg_pct")

_PLAYERS = f"""
player_seasons AS (
  SELECT DISTINCT {_cols(_PLAYER_KEEP)}, team_abbreviation || substring(season, 1, 4) AS roster
  FROM all_seasons
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _PLAYER_KEEP)}
    AND {' AND '.join(f'NOT isnan({c})' for c in _PLAYER_DOUBLES)}
    AND team_abbreviation || substring(season, 1, 4) IN (SELECT roster FROM roster_counts WHERE games > 19)
),
eligible_player_rosters AS (
  SELECT DISTINCT player_name, roster FROM player_seasons
  WHERE player_name IN (SELECT player_name FROM player_seasons GROUP BY player_name HAVING sum(gp) > 60)
)"""

_SIDE_ROWS = """
side_rows AS (
  SELECT game_id, season, rosterhome AS roster, 'home' AS side,
         pts_home AS pts, ftm_home AS ftm, fta_home AS fta, pf_home AS pf, reb_home AS reb,
         ast_home AS ast, blk_home AS blk, tov_home AS tov,
         pts_away AS opppts, ftm_away AS oppftm, fta_away AS oppfta, pf_away AS opppf,
         homeresult AS result
  FROM supported_games
  UNION ALL
  SELECT game_id, season, rosteraway, 'away',
         pts_away, ftm_away, fta_away, pf_away, reb_away, ast_away, blk_away, tov_away,
         pts_home, ftm_home, fta_home, pf_home, awayresult
  FROM supported_games
),
official_side_rows AS (
  SELECT o.official_id, o.official_name, s.*
  FROM game_official_rows o JOIN side_rows s ON s.game_id = o.game_id
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


def _combined(keys: str) -> str:
    return f"""
  SELECT {keys}, substring(roster, 1, 3) AS org,
         count(*) FILTER (WHERE side = 'home') AS homecount,
         count(*) FILTER (WHERE side = 'away') AS awaycount,
         count(*) AS totalcount,
         avg(pts) AS pts_avg, avg(result) AS result_avg, avg(fta) AS fta_avg, avg(ftm) AS ftm_avg,
         avg(pf) AS pf_avg, avg(reb) AS reb_avg, avg(ast) AS ast_avg, avg(blk) AS blk_avg,
         avg(tov) AS tov_avg, avg(opppts) AS opp_pts_avg, avg(oppftm) AS opp_ftm_avg,
         avg(oppfta) AS opp_fta_avg, avg(opppf) AS opp_pf_avg, avg(1 - result) AS opp_result_avg,
         sum(pts) AS total_pts, count(*) FILTER (WHERE result = 1) AS total_wins,
         sum(ftm) AS total_ftm, sum(fta) AS total_fta, sum(pf) AS total_pf, sum(reb) AS total_reb,
         sum(ast) AS total_ast, sum(blk) AS total_blk, sum(tov) AS total_tov,
         sum(opppts) AS total_opppts, sum(oppftm) AS total_oppftm, sum(oppfta) AS total_oppfta,
         sum(opppf) AS total_opppf, count(*) FILTER (WHERE result = 0) AS total_losses"""


def _career(keys: str, source: str, having: str = "") -> str:
    wins = "count(*) FILTER (WHERE result = 1)"
    losses = "count(*) FILTER (WHERE result = 0)"
    return f"""
  SELECT {keys}, count(*) AS career_team_gp, sum(pts) AS career_team_pts,
         {wins} AS career_team_wins, sum(ftm) AS career_team_ftm, sum(fta) AS career_team_fta,
         sum(pf) AS career_team_pf, sum(reb) AS career_team_reb, sum(ast) AS career_team_ast,
         sum(blk) AS career_team_blk, sum(tov) AS career_team_tov,
         sum(opppts) AS career_team_opppts, sum(oppftm) AS career_team_oppftm,
         sum(oppfta) AS career_team_oppfta, sum(opppf) AS career_team_opppf,
         {losses} AS career_team_losses,
         avg(pts) AS career_team_avg_pts, CAST({wins} AS DOUBLE) / count(*) AS career_team_avg_wins,
         avg(ftm) AS career_team_avg_ftm, avg(fta) AS career_team_avg_fta,
         avg(pf) AS career_team_avg_pf, avg(reb) AS career_team_avg_reb,
         avg(ast) AS career_team_avg_ast, avg(tov) AS career_team_avg_tov,
         avg(opppts) AS career_team_avg_opppts, avg(oppftm) AS career_team_avg_oppftm,
         avg(oppfta) AS career_team_avg_oppfta, avg(opppf) AS career_team_avg_opppf,
         CAST({wins} AS DOUBLE) / count(*) AS WLpct,
         CAST({wins} AS VARCHAR) || ' - ' || CAST({losses} AS VARCHAR) AS WinLoss
  FROM {source} GROUP BY {keys} {having}"""


_RATES = ("pts", "ftm", "fta", "pf", "reb", "ast", "tov", "opppts", "oppftm", "oppfta", "opppf")


def _diff(keys: str, pair: str, base: str, on: str) -> str:
    rates = ", ".join(f"p.career_team_avg_{m} - b.career_team_avg_{m} AS career_team_avg_{m}"
                      for m in _RATES)
    return f"""
  SELECT {keys}, {rates}, p.WLpct - b.WLpct AS WLpct,
         p.WinLoss || ' ||| ' || b.WinLoss AS WinLoss, p.career_team_gp
  FROM {pair} p JOIN {base} b ON p.{on} = b.{on}"""


_CHAIN = (_CLEAN, _ENRICH, _DIMENSION, _PLAYERS, _SIDE_ROWS)

_STATS = f"""
player_app AS (
  SELECT e.player_name, s.* FROM eligible_player_rosters e JOIN side_rows s ON s.roster = e.roster
),
official_player_app AS (
  SELECT e.player_name, s.* FROM eligible_player_rosters e JOIN official_side_rows s ON s.roster = e.roster
),
org_app AS (SELECT substring(roster, 1, 3) AS org, * FROM side_rows),
official_org_app AS (SELECT substring(roster, 1, 3) AS org, * FROM official_side_rows),
player_career_stats AS ({_career('player_name', 'player_app')}),
org_career_stats AS ({_career('org', 'org_app', 'HAVING count(*) > 10')}),
official_player_stats AS (
  {_career('official_id, official_name, player_name', 'official_player_app', 'HAVING count(*) > 5')}),
official_org_stats AS (
  {_career('official_id, official_name, org', 'official_org_app', 'HAVING count(*) > 10')}),
roster_combined_stats AS ({_combined('roster')} FROM side_rows GROUP BY roster),
official_roster_summary AS (
  {_combined('official_id, official_name, roster')}
  FROM official_side_rows GROUP BY official_id, official_name, roster)"""

_FULL = _CHAIN + (_STATS,)


CLEAN_LINE_SCORES_SQL = _with(_CLEAN) + "SELECT * FROM clean_line_scores"
ENRICHED_GAMES_SQL = _with(_CLEAN, _ENRICH) + "SELECT * FROM enriched_games"
SUPPORTED_GAMES_SQL = _with(_CLEAN, _ENRICH) + "SELECT * FROM supported_games"
OFFICIAL_DIMENSION_SQL = _with(_CLEAN, _ENRICH, _DIMENSION) + "SELECT * FROM official_dimension"
PLAYER_SEASONS_SQL = _with(_CLEAN, _ENRICH, _PLAYERS) + "SELECT * FROM player_seasons"
ELIGIBLE_PLAYER_ROSTERS_SQL = (_with(_CLEAN, _ENRICH, _PLAYERS)
                               + "SELECT * FROM eligible_player_rosters")
ROSTER_MEMBERS_SQL = _with(_CLEAN, _ENRICH, _PLAYERS) + """
SELECT roster, list_sort(list(DISTINCT player_name)) AS players,
       count(DISTINCT player_name) AS player_count
FROM eligible_player_rosters GROUP BY roster"""
GAME_OFFICIAL_ROWS_SQL = _with(_CLEAN, _ENRICH, _DIMENSION) + "SELECT * FROM game_official_rows"
ROSTER_COMBINED_STATS_SQL = _with(*_FULL) + "SELECT * FROM roster_combined_stats"
OFFICIAL_ROSTER_SUMMARY_SQL = _with(*_FULL) + "SELECT * FROM official_roster_summary"
PLAYER_ROSTER_ATTRIBUTION_SQL = _with(*_FULL) + """
SELECT e.player_name, r.roster, r.org, r.totalcount, r.total_pts, r.total_wins, r.total_ftm,
       r.total_fta, r.total_pf, r.total_reb, r.total_ast, r.total_blk, r.total_tov,
       r.total_opppts, r.total_oppftm, r.total_oppfta, r.total_opppf, r.total_losses
FROM eligible_player_rosters e JOIN roster_combined_stats r ON r.roster = e.roster"""
PLAYER_CAREER_STATS_SQL = _with(*_FULL) + "SELECT * FROM player_career_stats"
ORG_CAREER_STATS_SQL = _with(*_FULL) + "SELECT * FROM org_career_stats"
OFFICIAL_PLAYER_STATS_SQL = _with(*_FULL) + "SELECT * FROM official_player_stats"
OFFICIAL_ORG_STATS_SQL = _with(*_FULL) + "SELECT * FROM official_org_stats"
OFFICIAL_PLAYER_DIFF_SQL = _with(*_FULL) + _diff(
    "p.official_id, p.official_name, p.player_name",
    "official_player_stats", "player_career_stats", "player_name")
OFFICIAL_ORG_DIFF_SQL = _with(*_FULL) + _diff(
    "p.official_id, p.official_name, p.org", "official_org_stats", "org_career_stats", "org")
OFFICIAL_ROSTER_DIFF_SQL = _with(*_FULL) + f"""
SELECT p.official_id, p.official_name, p.roster, p.totalcount,
       {', '.join(f'p.{c} - b.{c} AS {c}' for c in (
           'pts_avg', 'ftm_avg', 'fta_avg', 'pf_avg', 'reb_avg', 'ast_avg', 'blk_avg', 'tov_avg',
           'opp_pts_avg', 'opp_ftm_avg', 'opp_fta_avg', 'opp_pf_avg'))},
       CAST(p.total_wins AS DOUBLE) / p.totalcount - CAST(b.total_wins AS DOUBLE) / b.totalcount AS WLpct
FROM official_roster_summary p JOIN roster_combined_stats b ON b.roster = p.roster"""

# Team-code statistics over regular-season and playoff games only.
_REGULATION = f"""
regulation_games AS (
  SELECT * FROM supported_games
  WHERE game_id IN (SELECT game_id FROM game WHERE season_type IN ('Regular Season', 'Playoffs'))
),
reg_side_rows AS (
  SELECT game_id, rosterhome AS roster, pts_home AS pts, ftm_home AS ftm, fta_home AS fta,
         pf_home AS pf, reb_home AS reb, ast_home AS ast, blk_home AS blk, tov_home AS tov,
         pts_away AS opppts, ftm_away AS oppftm, fta_away AS oppfta, pf_away AS opppf,
         homeresult AS result FROM regulation_games
  UNION ALL
  SELECT game_id, rosteraway, pts_away, ftm_away, fta_away, pf_away, reb_away, ast_away,
         blk_away, tov_away, pts_home, ftm_home, fta_home, pf_home, awayresult FROM regulation_games
),
reg_org_app AS (SELECT substring(roster, 1, 3) AS org, * FROM reg_side_rows),
reg_official_org_app AS (
  SELECT o.official_id, o.official_name, substring(s.roster, 1, 3) AS org, s.*
  FROM game_official_rows o JOIN reg_side_rows s ON s.game_id = o.game_id
),
reg_org_stats AS ({_career('org', 'reg_org_app', 'HAVING count(*) > 10')}),
reg_official_org_stats AS (
  {_career('official_id, official_name, org', 'reg_official_org_app', 'HAVING count(*) > 10')})"""

OFFICIAL_ORG_DIFF_REGULATION_SQL = _with(_CLEAN, _ENRICH, _DIMENSION, _REGULATION) + _diff(
    "p.official_id, p.official_name, p.org", "reg_official_org_stats", "reg_org_stats", "org")


def chain_sql(*extra: str) -> str:
    """The full CTE chain followed by ``extra`` CTEs, for queries built on top of it."""
    return _with(*_FULL, *extra)
