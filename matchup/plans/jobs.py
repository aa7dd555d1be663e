"""The two batch jobs that write tables: ingest (raw -> four clean tables) and analysis.

``ingest`` writes

* ``game_write``   -- supported games, partitioned by season, crew as text;
* ``ref_write``    -- one row per referee id, with one chosen spelling;
* ``player_write`` -- complete player seasons on supported rosters;
* ``gbr_write``    -- per roster, home and away summaries side by side.

``analysis`` reads those four tables and writes ``player_stats``,
``org_stats``, ``ref_player``, ``ref_org``, ``player_diff`` and ``org_diff``.

Every write replaces its target through Spark's file committer, so a rerun
after a failure replaces each output instead of adding to it, and a failed
write leaves no partial data files. Stages used by several outputs are
written once to the shared work folder, so each job reads its input once and
a lost executor recomputes from those files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import org_of, rate
from matchup.operators.differences import compare_tables
from matchup.operators.sides import unpivot_sides
from matchup.plans.league import (
    GAME_COLUMNS,
    MEASURES,
    OPP,
    OWN,
    QUARTERS,
    SIDES,
    League,
    career_difference,
    crews_from_text,
)
from matchup.plans.legacy import LegacyLeague
from matchup.session import ensure_checkpoint_dir, join_path, work_dir
from matchup.sources.raw import RawTables
from matchup.sources.stage import read_stage, write_stage

INGEST_TABLES = ("game_write", "ref_write", "player_write", "gbr_write")
ANALYSIS_TABLES = ("player_stats", "org_stats", "ref_player", "ref_org", "player_diff", "org_diff")
#: What tells the rows of each result table apart when referees are known by name only.
RESULT_KEYS = {"player_stats": ("player_name",), "org_stats": ("org",),
               "ref_player": ("official_name", "player_name"), "player_diff": ("official_name", "player_name"),
               "ref_org": ("official_name", "org"), "org_diff": ("official_name", "org")}


# ---------------------------------------------------------------------------
# Per-roster home/away summary
# ---------------------------------------------------------------------------

def _side_summary_rows(games: DataFrame) -> DataFrame:
    cols = {"roster": ("rosterhome", "rosteraway")}
    for m in OWN:
        cols[m] = (f"{m}_home", f"{m}_away")
    for m in OPP:
        cols[f"opp{m}"] = (f"{m}_away", f"{m}_home")
    for i, q in enumerate(QUARTERS, start=1):
        cols[f"q{i}"] = (f"{q}_home", f"{q}_away")
    cols["result"] = ("homeresult", "awayresult")
    return unpivot_sides(games, cols)


def roster_side_summary(games: DataFrame) -> DataFrame:
    """Per roster, its home and its away games summarized side by side.

    For each side ``s``: ``{s}count``; for each measure ``m`` the mean
    ``{s}{m}_avg`` (own measures) or ``{s}_{m}_avg`` (opponent measures),
    the sum ``{s}_{m}_total`` and the non-null count ``{s}_{m}_n``; the mean
    points of each quarter ``{s}ptsq{i}_avg``; the shares of wins and losses
    ``{s}result_avg`` and ``{s}_oppresult_avg`` with ``{s}_wins_total`` and ``{s}_oppresult_total``
    (losses). A roster seen on one side only keeps its row, with a count of
    0 and null means for the other side. One aggregate over the unpivoted
    sides computes both sides, so the games are scanned and shuffled once.
    """
    rows = _side_summary_rows(games)
    aggs = []
    for s in SIDES:
        on = F.col("side") == s

        def only(c, on=on):
            return F.when(on, F.col(c))

        aggs.append(F.count(F.when(on, 1)).alias(f"{s}count"))
        for m in MEASURES:
            prefix = f"{s}_" if m.startswith("opp") else s
            aggs += [F.avg(only(m)).alias(f"{prefix}{m}_avg"),
                     F.sum(only(m)).alias(f"{s}_{m}_total"),
                     F.count(only(m)).alias(f"{s}_{m}_n")]
        for i in range(1, len(QUARTERS) + 1):
            aggs.append(F.avg(only(f"q{i}")).alias(f"{s}ptsq{i}_avg"))
        aggs += [F.avg(only("result")).alias(f"{s}result_avg"),
                 F.avg(F.when(on, 1 - F.col("result"))).alias(f"{s}_oppresult_avg"),
                 F.count(F.when(on & (F.col("result") == 1), 1)).alias(f"{s}_wins_total"),
                 F.count(F.when(on & (F.col("result") == 0), 1)).alias(f"{s}_oppresult_total")]
    out = rows.groupBy("roster").agg(*aggs)
    return out.select("roster", org_of("roster").alias("org"),
                      (F.col("homecount") + F.col("awaycount")).alias("totalcount"),
                      *[c for c in out.columns if c != "roster"])


def _add(a: str, b: str) -> F.Column:
    """Sum of two nullable sums: null only when both are null."""
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))


def summary_from_sides(side_summary: DataFrame) -> DataFrame:
    """The additive roster summary (``additive_summary`` columns) from a side-by-side one."""
    h, a = SIDES
    wins = F.col(f"{h}_wins_total") + F.col(f"{a}_wins_total")
    losses = F.col(f"{h}_oppresult_total") + F.col(f"{a}_oppresult_total")
    cols = [
        (F.col(f"{h}count") + F.col(f"{a}count")).alias("games"),
        F.col(f"{h}count").alias("homecount"), F.col(f"{a}count").alias("awaycount"),
        wins.alias("wins"), losses.alias("losses"), (wins + losses).alias("decided"),
    ]
    for m in MEASURES:
        cols += [_add(f"{h}_{m}_total", f"{a}_{m}_total").alias(f"s_{m}"),
                 (F.col(f"{h}_{m}_n") + F.col(f"{a}_{m}_n")).alias(f"n_{m}")]
    return side_summary.select("roster", *cols)


# ---------------------------------------------------------------------------
# Reading the ingest tables back
# ---------------------------------------------------------------------------

class StagedLeague(League):
    """The statistics chain over the four tables written by ``ingest``."""

    def __init__(self, spark: SparkSession, stage_dir: str, keep_stages: bool = True):
        super().__init__(spark, stage_dir, keep_stages=keep_stages)
        self.stage_dir = stage_dir

    def table(self, name: str) -> DataFrame:
        return read_stage(self.spark, join_path(self.stage_dir, name))

    @cached_property
    def supported(self) -> DataFrame:
        g = self.table("game_write")
        return g.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c)
                          for c in GAME_COLUMNS])

    @cached_property
    def officials_dim(self) -> DataFrame:
        return self.table("ref_write")

    @cached_property
    def players(self) -> DataFrame:
        return self.table("player_write")

    @cached_property
    def crews(self) -> DataFrame:
        return crews_from_text(self.supported, self.officials_dim)

    @cached_property
    def roster_summary(self) -> DataFrame:
        return summary_from_sides(self.table("gbr_write"))

    @cached_property
    def official_roster_summary(self) -> DataFrame:
        return self._stage(super().official_roster_summary)

    @cached_property
    def clean(self) -> DataFrame:
        raise AttributeError("the staged tables hold supported games only")

    @cached_property
    def enriched(self) -> DataFrame:
        raise AttributeError("the staged tables hold supported games only")


# ---------------------------------------------------------------------------
# The jobs
# ---------------------------------------------------------------------------

def _counts(spark: SparkSession, out_dir: str, names) -> DataFrame:
    rows = [(n, read_stage(spark, join_path(out_dir, n)).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def write_game_table(games: DataFrame, path: str) -> None:
    """Write games partitioned by season.

    Range partitioning on (season, game_id) gives every task a contiguous
    slice of seasons, so each task writes few season folders, and a large
    season spreads over several tasks.
    """
    write_stage(games.repartitionByRange("season", "game_id"), path, partition_by=["season"])


def ingest(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the ingest job from ``raw_dir`` into ``out_dir``; returns (table_name, rows).

    ``fmt`` is ``parquet`` (``<table>.parquet``) or ``csv`` (headed ``<table>.csv``
    files, read as text and cast by name to the declared types).
    """
    ensure_checkpoint_dir(spark)
    league = League(spark, raw_dir, raw=RawTables(spark, raw_dir, fmt), keep_stages=True)
    game_path = join_path(out_dir, "game_write")
    write_game_table(league.supported, game_path)
    write_stage(league.officials_dim, join_path(out_dir, "ref_write"))
    write_stage(league.players, join_path(out_dir, "player_write"))
    games = read_stage(spark, game_path)
    write_stage(roster_side_summary(games), join_path(out_dir, "gbr_write"))
    return _counts(spark, out_dir, INGEST_TABLES)


def write_results(league: League, store: Callable[[str, DataFrame], DataFrame]) -> None:
    """Write the six result tables; ``store`` writes one under its name and returns it as read back.

    The differences join the stored tables, so the statistics are not recomputed.
    """
    player, org = store("player_stats", league.player_stats), store("org_stats", league.org_stats)
    ref_player, ref_org = store("ref_player", league.official_player_stats), store("ref_org", league.official_org_stats)
    keys = ["official_id", "official_name"]
    store("player_diff", career_difference(ref_player, player, [*keys, "player_name"], "player_name"))
    store("org_diff", career_difference(ref_org, org, [*keys, "org"], "org"))


def analysis(spark: SparkSession, stage_dir: str, out_dir: str) -> DataFrame:
    """Run the analysis job over the ingest tables in ``stage_dir``; returns (table_name, rows)."""
    ensure_checkpoint_dir(spark)
    league = StagedLeague(spark, stage_dir)

    def out(name: str) -> str:
        return join_path(out_dir, name)

    def store(name: str, df: DataFrame) -> DataFrame:
        write_stage(df, out(name))
        return read_stage(spark, out(name))

    write_results(league, store)
    return _counts(spark, out_dir, ANALYSIS_TABLES)


def ingest_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest job; writes under ``out_dir`` (a fresh work folder when not given)."""
    return ingest(spark, data_dir, out_dir or work_dir(spark, "ingest"))


def analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest then analysis from the raw tables; both write under ``out_dir``."""
    base = out_dir or work_dir(spark, "analysis")
    stage = join_path(base, "ingest")
    ingest(spark, data_dir, stage)
    return analysis(spark, stage, join_path(base, "analysis"))


def legacy_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the six result tables with the legacy arithmetic; the differences are taken from the stored tables."""
    league = LegacyLeague(spark, data_dir)

    def store(name: str, df: DataFrame) -> DataFrame:
        write_stage(df, join_path(out_dir, name))
        return read_stage(spark, join_path(out_dir, name))

    # Set on the league, whose differences then join what is stored.
    league.player_stats = store("player_stats", league.player_stats)
    league.org_stats = store("org_stats", league.org_stats)
    league.official_player_stats = store("ref_player", league.official_player_stats)
    league.official_org_stats = store("ref_org", league.official_org_stats)
    store("player_diff", league.player_diff)
    store("org_diff", league.org_diff)


def compare_stored(spark: SparkSession, first_dir: str, second_dir: str, keys: dict[str, tuple[str, ...]] = RESULT_KEYS) -> DataFrame:
    """Compare the tables named in ``keys`` as stored in two folders, column by column."""
    first, second = ({name: read_stage(spark, join_path(folder, name)) for name in keys} for folder in (first_dir, second_dir))
    return compare_tables(first, second, keys)


def result_comparison_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far the legacy figures are from the intended ones: writes both sets of result tables and compares them."""
    base = out_dir or work_dir(spark, "comparison")
    legacy_analysis(spark, data_dir, join_path(base, "legacy"))
    analysis_run(spark, data_dir, base)
    return compare_stored(spark, join_path(base, "legacy"), join_path(base, "analysis"))


def roster_side_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-roster home/away summary of the supported games (the ``gbr_write`` table)."""
    return roster_side_summary(League(spark, data_dir).supported)
