"""Table maintenance: one-file CSV export, refreshing one season, merging corrected reports.

The clean game tables are Parquet folders partitioned by ``season``. Both
the season refresh and the merge rewrite only the season partitions they
touch (dynamic partition overwrite), so other seasons keep their files, and
rerunning either job with the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.operators.sketches import combine, summarise
from matchup.plans.league import CLEAN_COLUMNS, GAME_COLUMNS, SEASON_AFTER, League
from matchup.session import ensure_checkpoint_dir, join_path, materialize, work_dir
from matchup.sources.raw import RawTables
from matchup.sources.stage import empty_partition, export_single_csv, overwrite_partitions, read_stage, write_stage

ORG_DIFF_SCHEMA = (
    "official_id bigint, official_name string, org string, career_team_avg_pts double, "
    "career_team_avg_ftm double, career_team_avg_fta double, career_team_avg_pf double, "
    "career_team_avg_reb double, career_team_avg_ast double, career_team_avg_tov double, "
    "career_team_avg_opppts double, career_team_avg_oppftm double, career_team_avg_oppfta double, "
    "career_team_avg_opppf double, WLpct double, WinLoss string, career_team_gp bigint"
)


# ---------------------------------------------------------------------------
# CSV export
# ---------------------------------------------------------------------------

def csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the referee-versus-career differences per org as one headed CSV file.

    Returns the rows read back from the file with the declared column types,
    which equal the rows of ``official_org_diff``.
    """
    target = target or join_path(work_dir(spark, "csv_export"), "org_diff.csv")
    export_single_csv(League(spark, data_dir).org_diff, target)
    return (spark.read.schema(ORG_DIFF_SCHEMA).option("header", True)
            .option("escape", '"').option("nullValue", "").option("emptyValue", "")
            .option("multiLine", True).csv(target))


# ---------------------------------------------------------------------------
# Season refresh
# ---------------------------------------------------------------------------

def game_seasons(game_summary: DataFrame) -> DataFrame:
    """(game_id, season): each game's smallest summary season after the period filter.

    This is the season the cleaning attaches to a game, so the games of one
    season can be selected before any cleaning work is done.
    """
    return (game_summary.where(F.col("season") > SEASON_AFTER)
            .groupBy("game_id").agg(F.min("season").alias("season")))


def latest_season(spark: SparkSession, data_dir: str) -> int:
    """The largest season value in ``game_summary``."""
    return RawTables(spark, data_dir).game_summary.agg(F.max("season")).first()[0]


def season_games(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """The supported games of one season, computed from that season's raw rows only.

    Roster keys include the season, so every roster count and support
    decision for these games depends on games of the same season alone.
    """
    raw = RawTables(spark, data_dir)
    ids = game_seasons(raw.game_summary).where(F.col("season") == season).select("game_id")
    return League(spark, data_dir, raw=raw, game_ids=ids).supported


def refresh_season(spark: SparkSession, data_dir: str, table: str, season: int) -> None:
    """Replace partition ``season`` of the game table at ``table``; leave the others untouched."""
    games = materialize(season_games(spark, data_dir, season), "season")
    if games.isEmpty():
        empty_partition(games, table, "season", season)
    else:
        overwrite_partitions(games, table, ["season"])


def read_games(spark: SparkSession, table: str) -> DataFrame:
    """A season-partitioned game table with its columns in the usual order."""
    games = read_stage(spark, table)
    return games.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c)
                          for c in GAME_COLUMNS])


def season_partition_refresh(spark: SparkSession, data_dir: str, table: str | None = None,
                             season: int | None = None) -> DataFrame:
    """Rebuild one season (the latest by default) of the game table and return its rows.

    Without ``table`` the full game table is first written to a fresh work
    folder, so the refresh runs against a table holding every season.
    """
    from matchup.plans.jobs import write_game_table

    if table is None:
        table = join_path(work_dir(spark, "season_refresh"), "game_write")
        write_game_table(League(spark, data_dir).supported, table)
    season = latest_season(spark, data_dir) if season is None else season
    refresh_season(spark, data_dir, table, season)
    return read_games(spark, table).where(F.col("season") == season)


# ---------------------------------------------------------------------------
# Merging corrected reports
# ---------------------------------------------------------------------------

def clean_batch(spark: SparkSession, reports: DataFrame, game_summary: DataFrame) -> DataFrame:
    """Clean a batch of raw reports exactly as the full cleaning does (one row per game)."""
    from matchup.plans.league import clean_games

    return clean_games(reports, game_summary)


def upsert_games(spark: SparkSession, table: str, updates: DataFrame,
                 key: str = "game_id", partition: str = "season") -> DataFrame:
    """Merge ``updates`` (one row per ``key``) into the partitioned table at ``table``.

    Every row of the table whose key appears in ``updates`` is replaced by
    the update; other rows stay. Only the partitions holding an old or a
    new version of an updated key are rewritten. The merged partitions are
    checkpointed before the overwrite, because the overwrite replaces the
    files they are read from. Returns the merged table.
    """
    ensure_checkpoint_dir(spark)
    columns = read_stage(spark, table).columns
    existing = read_stage(spark, table)
    keys = updates.select(key).distinct()
    touched = (existing.join(keys, key, "left_semi").select(partition)
               .unionByName(updates.select(partition)).distinct())
    kept = (existing.join(touched, partition, "left_semi")
            .join(keys, key, "left_anti"))
    merged = kept.unionByName(updates.select(*columns)).transform(materialize)
    # A partition whose only games moved elsewhere has no new rows to replace it.
    emptied = touched.join(merged.select(partition).distinct(), partition, "left_anti").collect()
    overwrite_partitions(merged, table, [partition])
    for row in emptied:
        empty_partition(merged, table, partition, row[0])
    return read_stage(spark, table)


def write_clean_table(df: DataFrame, table: str) -> None:
    """Write a clean-report table partitioned by season."""
    write_stage(df.repartitionByRange("season", "game_id"), table, partition_by=["season"])


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    df = read_stage(spark, table)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c)
                       for c in CLEAN_COLUMNS])


# ---------------------------------------------------------------------------
# Season summaries
# ---------------------------------------------------------------------------

def store_season_summaries(games: DataFrame, table: str) -> None:
    """Add summaries of the games' columns to ``table``, one set for each season of ``games``; other seasons stay as they are."""
    overwrite_partitions(summarise(games, "season").withColumn("part", F.col("season")), table, ["part"])


def profile_seasons(spark: SparkSession, table: str, ranges: list[tuple[int, int]]) -> DataFrame:
    """(first_season, last_season, column, non_null, distinct_values, median) of the games of each range, from the stored summaries alone."""
    summaries = read_stage(spark, table).drop("part")
    wanted = F.array(*(F.struct(F.lit(first).alias("first_season"), F.lit(last).alias("last_season")) for first, last in sorted(set(ranges))))
    inside = F.filter(wanted, lambda r: F.col("season").between(r["first_season"], r["last_season"]))
    return combine(summaries.select("*", F.inline(inside)), "first_season", "last_season")


def season_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians and distinct counts of the supported games from each season on, from stored season summaries."""
    table = join_path(work_dir(spark, "season_summaries"), "summaries")
    store_season_summaries(League(spark, data_dir).supported, table)
    seasons = sorted(row["part"] for row in read_stage(spark, table).select("part").distinct().collect())
    return profile_seasons(spark, table, [(season, seasons[-1]) for season in seasons]).drop("last_season")
