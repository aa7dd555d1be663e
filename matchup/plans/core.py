"""Named jobs of the cleaning and per-referee statistics chain.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame. Jobs that branch from the clean games several times
write the shared stages once to the shared work folder while they are
built (see ``League``); jobs whose result is a single stage stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.plans.league import League, RegulationLeague


def clean_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid game reports, one per game, with season and home/away outcome."""
    return League(spark, data_dir, keep_stages=False).clean


def enriched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean games with box score and crew text, exhibition teams removed, roster keys added."""
    return League(spark, data_dir, keep_stages=False).enriched


def supported_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose two rosters both played more than 19 enriched games."""
    return League(spark, data_dir).supported


def official_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per referee id of the clean games, with its smallest spelling."""
    return League(spark, data_dir, keep_stages=False).officials_dim


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete player seasons on supported rosters, with their roster key."""
    return League(spark, data_dir).players


def roster_combined_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster, home and away pooled: counts, means and totals."""
    return League(spark, data_dir).roster_stats


def game_official_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per supported game and referee of its crew."""
    return League(spark, data_dir).crews


def official_roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referee and roster: pooled statistics over the games that referee worked."""
    league = League(spark, data_dir)
    cols = ["official_id", "official_name", "roster"]
    return league.official_roster_stats.select(
        *cols, *[c for c in league.official_roster_stats.columns if c not in cols])


def eligible_player_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player, roster) pairs of players with more than 60 games played in total."""
    return League(spark, data_dir).eligible_pairs


def roster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster, the sorted list of its eligible players."""
    pairs = League(spark, data_dir).eligible_pairs
    return (pairs.groupBy("roster").agg(F.array_sort(F.collect_set("player_name")).alias("players"))
            .select("roster", "players", F.size("players").cast("bigint").alias("player_count")))


def player_roster_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible player credited with the totals of every roster they belonged to."""
    league = League(spark, data_dir)
    stats = league.roster_stats.select(
        "roster", "org", "totalcount",
        *[c for c in league.roster_stats.columns if c.startswith("total_")])
    return league.eligible_pairs.join(stats, "roster", "inner").select(
        "player_name", "roster", *stats.columns[1:])


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career team totals, rates and record of each eligible player (player_stats)."""
    return League(spark, data_dir).player_stats


def org_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals, rates and record of each team code with more than 10 games (org_stats)."""
    return League(spark, data_dir).org_stats


def official_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player career statistics restricted to one referee's games, more than 5 games (ref_player)."""
    return League(spark, data_dir).official_player_stats


def official_org_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-code statistics restricted to one referee's games, more than 10 games (ref_org)."""
    return League(spark, data_dir).official_org_stats


def official_player_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee-versus-career differences per player (player_diff)."""
    return League(spark, data_dir).player_diff


def official_org_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee-versus-career differences per team code (org_diff)."""
    return League(spark, data_dir).org_diff


def official_roster_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee-versus-season differences per roster."""
    return League(spark, data_dir).roster_diff


def official_org_diff_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``official_org_diff`` over regular-season and playoff games only."""
    return RegulationLeague(spark, data_dir).org_diff
