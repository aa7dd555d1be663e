"""Exploration jobs: profiles, rankings and approximate summaries of the results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.operators.profile import PROFILE_COLUMNS, approx_medians, numeric_columns, profile, profile_tables
from matchup.operators.ranking import top_k, top_k_per_group
from matchup.plans.jobs import ANALYSIS_TABLES, analysis_run
from matchup.plans.league import League
from matchup.session import join_path, materialize, work_dir
from matchup.sources.raw import RawTables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the raw player-season table."""
    return profile(RawTables(spark, data_dir).all_seasons).select(*PROFILE_COLUMNS)


def profile_column(spark: SparkSession, data_dir: str, column: str = "reb_home") -> DataFrame:
    """Profile of one numeric column of the raw box-score table."""
    prof = profile(RawTables(spark, data_dir).game.select(column))
    return prof.select("column", "rows", "non_null", "mean", "stddev", "min", "max", "median",
                       F.col("mode").cast("double").alias("mode"), "mode_count")


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of every numeric column of the raw box-score table, in one pass."""
    game = RawTables(spark, data_dir).game
    return approx_medians(game, numeric_columns(game))


def most_profiled_player(stats: DataFrame) -> DataFrame:
    """One row: the player with the most per-referee rows, ties to the smallest name."""
    counts = stats.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("player_name").asc()).limit(1).select("player_name")


def _of_player(league: League, player: str | None) -> DataFrame:
    """Per-referee rows of one player, by default of the most-profiled one.

    The default is found from the counts of games alone. Statistics are then
    computed for this player only and written once, as a profile reads them twice.
    """
    if player is None:
        found = most_profiled_player(league.official_player_stats).first()
        player = found.player_name if found else None
    return materialize(league.official_stats_of(league.eligible_pairs.where(F.col("player_name") == F.lit(player).cast("string"))), "player")


def player_official_ranking(spark: SparkSession, data_dir: str, player: str | None = None) -> DataFrame:
    """The ten referees under whom a player's teams win least; without a name, for the most-profiled player."""
    ranked = top_k(_of_player(League(spark, data_dir), player), [F.col("WLpct").asc(), F.col("official_id").asc()], 10)
    return ranked.select("rank", "player_name", "official_id", "official_name")


def player_official_profile(spark: SparkSession, data_dir: str, player: str | None = None) -> DataFrame:
    """Profile of a player's per-referee statistics; without a name, of the most-profiled player's."""
    return profile(_of_player(League(spark, data_dir), player)).select(*PROFILE_COLUMNS)


def org_official_ranking(spark: SparkSession, data_dir: str, org: str | None = None) -> DataFrame:
    """The ten referees under whom an org wins least; without a code, for the org with the most per-referee rows."""
    stats = League(spark, data_dir).official_org_stats.transform(materialize)
    if org is None:
        most = stats.groupBy("org").count().orderBy(F.desc("count"), "org").first()
        org = most["org"] if most else None
    ranked = top_k(stats.where(F.col("org") == org), [F.col("WLpct").asc(), F.col("official_id").asc()], 10)
    return ranked.select("rank", "org", "official_id", "official_name", "career_team_gp", "WLpct")


def org_official_profile(spark: SparkSession, data_dir: str, org: str) -> DataFrame:
    """Profile of an org's per-referee statistics."""
    return profile(League(spark, data_dir).official_org_stats.where(F.col("org") == org)).select(*PROFILE_COLUMNS)


def profile_file(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Profile of the columns, by default all, of any Parquet table."""
    return profile(spark.read.parquet(path).select(*(columns or ["*"]))).select(*PROFILE_COLUMNS)


def profile_stored(spark: SparkSession, tables: Mapping[str, str], columns: Mapping[str, list[str]] | None = None,
                   player: str | None = None, org: str | None = None) -> DataFrame:
    """(table_name, then the columns of a profile): every column of several stored tables, profiled together.

    ``tables`` gives each table's name and Parquet folder, ``columns`` the
    wanted columns of some of them, the others having all. With a ``player`` or
    an ``org``, compared exactly, only these rows count in tables that have a
    column ``player_name`` or ``org``; the scan itself leaves out the rest.
    """
    chosen = {}
    for name, path in tables.items():
        table = spark.read.parquet(path)
        for column, value in (("player_name", player), ("org", org)):
            if value is not None and column in table.columns:
                table = table.where(F.col(column) == value)
        chosen[name] = table.select(*(columns or {}).get(name, table.columns))
    return profile_tables(chosen).select("table_name", *PROFILE_COLUMNS)


def profile_run(spark: SparkSession, data_dir: str, columns: Mapping[str, list[str]] | None = None,
                player: str | None = None, org: str | None = None) -> DataFrame:
    """Profile of the six result tables, which are written first; see ``profile_stored`` for the choices."""
    folder = work_dir(spark, "profile")
    analysis_run(spark, data_dir, folder)
    return profile_stored(spark, {name: join_path(folder, "analysis", name) for name in ANALYSIS_TABLES}, columns, player, org)


def lowest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten referee-org pairs whose win rate falls furthest below the org's usual rate."""
    diff = League(spark, data_dir).org_diff
    ranked = top_k(diff, [F.col("WLpct").asc_nulls_first(), F.col("official_id").asc(),
                          F.col("org").asc()], 10)
    return ranked.select("rank", "official_id", "org", "WLpct")


def highest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten referee-org pairs whose win rate rises furthest above the org's usual rate."""
    diff = League(spark, data_dir).org_diff
    ranked = top_k(diff, [F.col("WLpct").desc_nulls_last(), F.col("official_id").asc(),
                          F.col("org").asc()], 10)
    return ranked.select("rank", "official_id", "org", "WLpct")


def org_top_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org, the three referees with the largest and the three with the smallest difference."""
    diff = League(spark, data_dir).org_diff.select("org", "official_id", "WLpct")
    top = top_k_per_group(diff, ["org"], [F.col("WLpct").desc_nulls_last(), F.col("official_id")], 3)
    bottom = top_k_per_group(diff, ["org"], [F.col("WLpct").asc_nulls_last(), F.col("official_id")], 3)
    cols = ["org", "direction", "rank", "official_id", "WLpct"]
    return (top.withColumn("direction", F.lit("top")).select(*cols)
            .unionByName(bottom.withColumn("direction", F.lit("bottom")).select(*cols)))


def player_worst_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the ten referees under whom the player's teams did worst relative to career."""
    diff = League(spark, data_dir).player_diff
    ranked = top_k_per_group(diff, ["player_name"],
                             [F.col("WLpct").asc(), F.col("official_id").asc()], 10)
    return ranked.select("player_name", "rank", "official_id", "official_name", "WLpct")


def approx_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the referee-versus-baseline win-rate difference over referee-org pairs."""
    diff = League(spark, data_dir).org_diff.where(F.col("WLpct").isNotNull())
    q = diff.agg(F.percentile_approx("WLpct", DECILES, 20000).alias("values"))
    return q.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def approx_official_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct eligible players each referee officiated through their rosters.

    Referee-roster pairs are made distinct before the member fan-out, and the
    distinct count is a mergeable sketch, so no task holds a referee's players.
    """
    league = League(spark, data_dir)
    crews = league.crews
    pairs = (crews.select("official_id", F.explode(F.array("rosterhome", "rosteraway")).alias("roster"))
             .distinct())
    reached = pairs.join(league.eligible_pairs, "roster", "inner")
    return reached.groupBy("official_id").agg(
        F.approx_count_distinct("player_name", rsd=0.01).cast("bigint").alias("players_est"))
