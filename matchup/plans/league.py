"""The basketball jobs: raw league tables -> clean games -> per-referee statistics.

``League`` builds every stage lazily from one data folder and remembers each
DataFrame, so that jobs sharing a stage share its plan. Nothing here calls an
action; the functions at the bottom of the module are the named jobs, each
taking ``(spark, data_dir)`` and returning a DataFrame.

Scale notes
-----------
* Every stage keyed by game joins on ``game_id`` only, so the clean report,
  box score and crew joins reuse one hash partitioning of the games.
* Roster support is computed on a narrow (game_id, roster) projection; wide
  game rows are never shuffled by roster.
* Summaries are additive (sums and non-null counts). Players and team codes
  are rolled up from roster summaries after aggregation, so the member fan-out
  multiplies roster rows, not game rows.
* Joins against per-roster or per-referee tables carry no broadcast hint:
  adaptive execution broadcasts them at run time when their measured size
  is under the threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import (
    away_flag,
    full_name,
    home_flag,
    org_of,
    outcome_label,
    paired_record,
    rate,
    record_label,
    roster_key,
    season_start,
)
from matchup.operators.dedup import drop_incomplete, smallest_per_key
from matchup.operators.sides import additive_summary, attribute, numbered, roll_up, unpivot_sides
from matchup.session import ensure_checkpoint_dir, materialize, tune_session
from matchup.sources.raw import RawTables

SIDES = ("home", "away")

# Thresholds. Every comparison is strict: "more than 19 games" keeps 20 and up.
SEASON_AFTER = 1995
TEAM_ID_FLOOR = 1610612700
ROSTER_MIN_GAMES = 19
PLAYER_MIN_GP = 60
OFFICIAL_PLAYER_MIN_GAMES = 5
ORG_MIN_GAMES = 10
OFFICIAL_ORG_MIN_GAMES = 10

# Team codes of exhibition and specialty teams; games involving them are dropped.
EXCLUDED_CODES = ("PHO", "WST", "EST", "DRT", "GNS", "STP", "LBN", "AST", "UTH", "PHL", "SAN", "GOS")

# Box-score measures attached to each clean game, per side, in output order.
BOX_MEASURES = ("ftm", "fta", "pf", "fg3_pct", "reb", "ast", "stl", "blk", "tov")

# Player-season columns that the membership table does not use.
PLAYER_DROPPED = ("_c0", "age", "player_height", "player_weight", "college", "draft_year",
                  "draft_round", "draft_number", "oreb_pct", "dreb_pct", "ts_pct", "ast_pct")

QUARTERS = tuple(f"pts_qtr{i}" for i in range(1, 5))


def _side_cols(s: str) -> list[str]:
    return [f"team_id_{s}", f"team_abbreviation_{s}", *[f"{q}_{s}" for q in QUARTERS], f"pts_{s}"]


CLEAN_COLUMNS = (["game_date_est", "game_id"] + _side_cols("home") + _side_cols("away")
                 + ["season", "result", "homeresult", "awayresult"])
BOX_COLUMNS = [f"{m}_{s}" for s in SIDES for m in BOX_MEASURES]
GAME_COLUMNS = CLEAN_COLUMNS + BOX_COLUMNS + ["official_id", "rosterhome", "rosteraway"]

# Measures of the side summary: the side's own values, then its opponent's.
OWN = ("pts", "ftm", "fta", "pf", "reb", "ast", "blk", "tov")
OPP = ("pts", "ftm", "fta", "pf")
MEASURES = OWN + tuple(f"opp{m}" for m in OPP)

# Career columns: sums in output order, then the rates.
CAREER_TOTALS = ("pts", "wins", "ftm", "fta", "pf", "reb", "ast", "blk", "tov",
                 "opppts", "oppftm", "oppfta", "opppf", "losses")
CAREER_RATES = ("pts", "wins", "ftm", "fta", "pf", "reb", "ast", "tov",
                "opppts", "oppftm", "oppfta", "opppf")
DIFF_RATES = ("pts", "ftm", "fta", "pf", "reb", "ast", "tov",
              "opppts", "oppftm", "oppfta", "opppf")

# Roster statistics, home and away pooled.
ROSTER_MEANS = (("pts_avg", "pts"), ("result_avg", None), ("fta_avg", "fta"), ("ftm_avg", "ftm"),
                ("pf_avg", "pf"), ("reb_avg", "reb"), ("ast_avg", "ast"), ("blk_avg", "blk"),
                ("tov_avg", "tov"), ("opp_pts_avg", "opppts"), ("opp_ftm_avg", "oppftm"),
                ("opp_fta_avg", "oppfta"), ("opp_pf_avg", "opppf"), ("opp_result_avg", None))
ROSTER_TOTALS = (("total_pts", "pts"), ("total_wins", "wins"), ("total_ftm", "ftm"),
                 ("total_fta", "fta"), ("total_pf", "pf"), ("total_reb", "reb"),
                 ("total_ast", "ast"), ("total_blk", "blk"), ("total_tov", "tov"),
                 ("total_opppts", "opppts"), ("total_oppftm", "oppftm"),
                 ("total_oppfta", "oppfta"), ("total_opppf", "opppf"),
                 ("total_losses", "losses"))
ROSTER_DIFFS = ("pts_avg", "ftm_avg", "fta_avg", "pf_avg", "reb_avg", "ast_avg", "blk_avg",
                "tov_avg", "opp_pts_avg", "opp_ftm_avg", "opp_fta_avg", "opp_pf_avg")


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def valid_reports(line_score: DataFrame) -> DataFrame:
    """Raw line_score rows that pass the period, team-id and completeness checks.

    Each condition stands alone on a plain column, so that all but the last
    reach the Parquet scan.
    """
    after = F.lit(f"{SEASON_AFTER + 1}-01-01").cast(line_score.schema["game_date_est"].dataType)
    points = F.array(*[F.col(f"{q}_{s}") for s in SIDES for q in QUARTERS], *[F.col(f"pts_{s}") for s in SIDES])
    return (line_score.where(F.col("game_date_est") >= after).where(F.col("game_id").isNotNull())
            .where((F.col("team_id_home") > TEAM_ID_FLOOR) & (F.col("team_id_away") > TEAM_ID_FLOOR))
            .where(F.col("team_abbreviation_home").isNotNull() & F.col("team_abbreviation_away").isNotNull())
            # One predicate over an array keeps the optimizer's constraint set small.
            .where(F.forall(points, lambda x: x.isNotNull() & ~F.isnan(x))))


def summary_seasons(game_summary: DataFrame) -> DataFrame:
    """Distinct (game_id, season) pairs of summaries after the period filter."""
    return (game_summary.where(F.col("season") > SEASON_AFTER)
            .select("game_id", "season").distinct())


def clean_reports(line_score: DataFrame, game_summary: DataFrame, extra=()) -> DataFrame:
    """Valid reports with their season, the year as an integer, before choosing one per game.

    ``extra`` columns of ``line_score`` are carried along unchanged.
    """
    kept = [c for c in CLEAN_COLUMNS if c not in ("season", "result", "homeresult", "awayresult")]
    kept += list(extra)
    valid = (valid_reports(line_score)
             .withColumn("game_date_est", F.year("game_date_est"))
             .select(*kept))
    return valid.join(summary_seasons(game_summary), "game_id", "inner")


def add_outcome(df: DataFrame) -> DataFrame:
    return (df.withColumn("result", outcome_label("pts_home", "pts_away"))
              .withColumn("homeresult", home_flag("result"))
              .withColumn("awayresult", away_flag("result")))


def clean_games(line_score: DataFrame, game_summary: DataFrame) -> DataFrame:
    """One clean report per game: the smallest valid report, with season and outcome."""
    reports = clean_reports(line_score, game_summary)
    order = [c for c in reports.columns if c != "game_id"]
    one = smallest_per_key(reports.select("game_id", *order), ["game_id"], order)
    return add_outcome(one).select(*CLEAN_COLUMNS)


def box_scores(game: DataFrame) -> DataFrame:
    """One box score per game: identical copies count once, else the smallest, nulls last."""
    box = game.where(F.col("game_id").isNotNull()).select("game_id", *BOX_COLUMNS)
    return smallest_per_key(box, ["game_id"], BOX_COLUMNS, nulls_last=True)


def crew_lists(officials: DataFrame) -> DataFrame:
    """Per game, its distinct official ids in ascending order, joined by commas."""
    crews = officials.groupBy("game_id").agg(F.array_sort(F.collect_set("official_id")).alias("ids"))
    return crews.select(
        "game_id",
        F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").alias("official_id"),
    )


def enrich_games(clean: DataFrame, game: DataFrame, officials: DataFrame,
                 excluded=EXCLUDED_CODES) -> DataFrame:
    """Add the box score, drop exhibition teams, attach the crew and both roster keys."""
    excluded = list(excluded)
    games = (clean.join(box_scores(game), "game_id", "inner")
             .where(~F.col("team_abbreviation_home").isin(excluded)
                    & ~F.col("team_abbreviation_away").isin(excluded)))
    games = games.join(crew_lists(officials), "game_id", "inner")
    games = (games.withColumn("rosterhome", roster_key("team_abbreviation_home", "season"))
                  .withColumn("rosteraway", roster_key("team_abbreviation_away", "season")))
    return games.select(*GAME_COLUMNS)


def roster_appearances(games: DataFrame) -> DataFrame:
    """(game_id, roster): each roster once per game it played, home or away."""
    return games.select(
        "game_id",
        F.explode(F.array_distinct(F.array("rosterhome", "rosteraway"))).alias("roster"),
    )


def roster_game_counts(games: DataFrame) -> DataFrame:
    """(roster, games): games in which the roster played, home and away together."""
    return roster_appearances(games).groupBy("roster").agg(F.count(F.lit(1)).alias("games"))


def supported_game_ids(games: DataFrame, counts: DataFrame, more_than: int) -> DataFrame:
    """Ids of games whose every roster has more than ``more_than`` games in ``counts``."""
    return (roster_appearances(games).join(counts, "roster", "inner")
            .groupBy("game_id").agg(F.min("games").alias("fewest"))
            .where(F.col("fewest") > more_than).select("game_id"))


def filter_by_support(games: DataFrame, more_than: int = ROSTER_MIN_GAMES) -> DataFrame:
    """Keep games whose home and away rosters both have more than ``more_than`` games.

    Counts are taken once on the input; removing games does not trigger a
    recount (see ``roster_support_fixpoint`` for the repeated version).
    """
    ids = supported_game_ids(games, roster_game_counts(games), more_than)
    return games.join(ids, "game_id", "left_semi").select(*games.columns)


def official_dimension(officials: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per official id of the clean games, with its smallest spelling (nulls last)."""
    rows = officials.join(clean.select("game_id"), "game_id", "left_semi")
    return smallest_per_key(rows.select("official_id", "first_name", "last_name"),
                            ["official_id"], ["first_name", "last_name"], nulls_last=True)


def player_seasons(all_seasons: DataFrame, counts: DataFrame,
                   more_than: int = ROSTER_MIN_GAMES) -> DataFrame:
    """Complete player-season rows on supported rosters, with their roster key, distinct."""
    kept = [c for c in all_seasons.columns if c not in PLAYER_DROPPED]
    rows = drop_incomplete(all_seasons.select(*kept))
    rows = rows.withColumn("roster", roster_key("team_abbreviation", season_start("season")))
    rosters = counts.where(F.col("games") > more_than).select("roster")
    return rows.join(rosters, "roster", "left_semi").select(*kept, "roster").distinct()


def game_officials(games: DataFrame, officials: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per game and distinct official of its crew, with the display name."""
    crew = officials.select("game_id", "official_id").distinct()
    names = dimension.select("official_id",
                             full_name("first_name", "last_name").alias("official_name"))
    rows = (games.select("game_id", "season", "rosterhome", "rosteraway")
            .join(crew, "game_id", "inner").join(names, "official_id", "inner"))
    return rows.select("game_id", "official_id", "official_name", "season",
                       "rosterhome", "rosteraway")


def crews_from_text(games: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per game and referee, from the comma-separated crew of each game row.

    The crew text holds the game's distinct referee ids, so this gives the
    same rows as ``game_officials`` without another scan of the assignments.
    """
    names = dimension.select("official_id",
                             full_name("first_name", "last_name").alias("official_name"))
    rows = games.select("game_id", "season", "rosterhome", "rosteraway",
                        F.explode(F.split("official_id", ",")).alias("_id"))
    rows = rows.where(F.length("_id") > 0).withColumn("official_id", F.col("_id").cast("bigint"))
    return (rows.drop("_id").distinct().join(names, "official_id", "inner")
            .select("game_id", "official_id", "official_name", "season", "rosterhome", "rosteraway"))


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def side_rows(games: DataFrame, carry=("game_id", "season")) -> DataFrame:
    """One row per game and side, seen from that side: own, opponent and outcome columns."""
    cols = {"roster": ("rosterhome", "rosteraway")}
    for m in OWN:
        cols[m] = (f"{m}_home", f"{m}_away")
    for m in OPP:
        cols[f"opp{m}"] = (f"{m}_away", f"{m}_home")
    cols["result"] = ("homeresult", "awayresult")
    return unpivot_sides(games, cols, carry=carry)


def roster_summary(sides: DataFrame) -> DataFrame:
    return additive_summary(sides, ["roster"], MEASURES)


def official_roster_summary(sides: DataFrame, crews: DataFrame, near: str | None = None) -> DataFrame:
    """Additive summary per (official, roster) over the games that official worked.

    With ``near``, rows are brought together by this column as they are and
    summarized there. A referee meets most rosters once or twice, so combining
    rows before they move would only widen them: each measure becomes a sum and
    a count.
    """
    rows = sides.join(crews.select("game_id", "official_id", "official_name"), "game_id", "inner")
    if near is not None:
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.select("official_id", "official_name", "roster", "side", "result", *MEASURES).repartition(parts, near)
    return additive_summary(rows, ["official_id", "official_name", "roster"], MEASURES)


def combined_columns(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Pooled home/away statistics of a roster summary."""
    avgs = []
    for name, m in ROSTER_MEANS:
        if name == "result_avg":
            avgs.append(rate("wins", "decided").alias(name))
        elif name == "opp_result_avg":
            avgs.append(rate("losses", "decided").alias(name))
        else:
            avgs.append(rate(f"s_{m}", f"n_{m}").alias(name))
    totals = []
    for name, m in ROSTER_TOTALS:
        if m in ("wins", "losses"):
            totals.append(F.col(m).cast("bigint").alias(name))
        else:
            totals.append(F.col(f"s_{m}").alias(name))
    return summary.select(
        *keys, org_of("roster").alias("org"),
        F.col("homecount").cast("bigint").alias("homecount"),
        F.col("awaycount").cast("bigint").alias("awaycount"),
        F.col("games").cast("bigint").alias("totalcount"),
        *avgs, *totals,
    )


def career_columns(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Career totals, per-game rates and record from an additive summary."""
    totals = []
    for m in CAREER_TOTALS:
        src = F.col(m).cast("bigint") if m in ("wins", "losses") else F.col(f"s_{m}")
        totals.append(src.alias(f"career_team_{m}"))
    rates = []
    for m in CAREER_RATES:
        if m == "wins":
            rates.append(rate("wins", "games").alias("career_team_avg_wins"))
        else:
            rates.append(rate(f"s_{m}", f"n_{m}").alias(f"career_team_avg_{m}"))
    return summary.select(
        *keys,
        F.col("games").cast("bigint").alias("career_team_gp"),
        *totals, *rates,
        rate("wins", "games").alias("WLpct"),
        record_label("wins", "losses").alias("WinLoss"),
    )


def career_difference(conditional: DataFrame, baseline: DataFrame, keys: list[str],
                      on: str, how: str = "inner") -> DataFrame:
    """Conditional minus baseline for each rate and the win share; records side by side."""
    base = baseline.select(
        on, *[F.col(f"career_team_avg_{m}").alias(f"b_{m}") for m in DIFF_RATES],
        F.col("WLpct").alias("b_WLpct"), F.col("WinLoss").alias("b_WinLoss"))
    joined = conditional.join(base, on, how)
    return joined.select(
        *keys,
        *[(F.col(f"career_team_avg_{m}") - F.col(f"b_{m}")).alias(f"career_team_avg_{m}")
          for m in DIFF_RATES],
        (F.col("WLpct") - F.col("b_WLpct")).alias("WLpct"),
        paired_record("WinLoss", "b_WinLoss").alias("WinLoss"),
        "career_team_gp",
    )


# ---------------------------------------------------------------------------
# One data folder
# ---------------------------------------------------------------------------

class League:
    """Every stage of the jobs over one folder of raw tables, built lazily once.

    ``game_ids`` optionally restricts the raw game reports to a set of games
    (a season being refreshed, for example). With ``keep_stages`` (the
    default) the clean, enriched and supported games and the crews are
    written as Parquet to the shared work folder the first time they are
    used (``matchup.session.materialize``). Statistics branch from these stages many times (support, sides,
    crews, baselines); reading one materialized copy keeps every raw table
    to a single scan per job, instead of one per branch, and a lost executor
    recomputes from the checkpoint rather than from the raw files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, raw: RawTables | None = None,
                 game_ids: DataFrame | None = None, keep_stages: bool = True):
        self.spark = spark
        tune_session(spark)
        self.raw = raw or RawTables(spark, data_dir)
        self.game_ids = game_ids
        self.keep_stages = keep_stages

    def _stage(self, df: DataFrame) -> DataFrame:
        if not self.keep_stages:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.transform(materialize)

    # -- ingest ------------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        """Raw game reports, restricted to ``game_ids`` when given."""
        ls = self.raw.line_score
        if self.game_ids is None:
            return ls
        return ls.join(self.game_ids.select("game_id"), "game_id", "left_semi").select(*ls.columns)

    @cached_property
    def clean(self) -> DataFrame:
        return self._stage(clean_games(self.reports, self.raw.game_summary))

    @cached_property
    def enriched(self) -> DataFrame:
        return self._stage(enrich_games(self.clean, self.raw.game, self.raw.officials))

    @cached_property
    def roster_counts(self) -> DataFrame:
        return roster_game_counts(self.enriched)

    @cached_property
    def supported(self) -> DataFrame:
        ids = supported_game_ids(self.enriched, self.roster_counts, ROSTER_MIN_GAMES)
        return self._stage(self.enriched.join(ids, "game_id", "left_semi").select(*GAME_COLUMNS))

    @cached_property
    def officials_dim(self) -> DataFrame:
        return official_dimension(self.raw.officials, self.clean)

    @cached_property
    def players(self) -> DataFrame:
        return player_seasons(self.raw.all_seasons, self.roster_counts)

    @cached_property
    def crews(self) -> DataFrame:
        return self._stage(crews_from_text(self.supported, self.officials_dim))

    # -- statistics ------------------------------------------------------------
    @property
    def stat_games(self) -> DataFrame:
        """Games the statistics are computed on (all supported games here)."""
        return self.supported

    @cached_property
    def sides(self) -> DataFrame:
        return side_rows(self.stat_games)

    @cached_property
    def stat_crews(self) -> DataFrame:
        return self.crews.join(self.stat_games.select("game_id"), "game_id", "left_semi") \
            if self.stat_games is not self.supported else self.crews

    @cached_property
    def roster_summary(self) -> DataFrame:
        return roster_summary(self.sides)

    @cached_property
    def official_roster_summary(self) -> DataFrame:
        return official_roster_summary(self.sides, self.stat_crews, near="official_id")

    @cached_property
    def eligible_pairs(self) -> DataFrame:
        totals = (self.players.groupBy("player_name").agg(F.sum("gp").alias("career_gp"))
                  .where(F.col("career_gp") > PLAYER_MIN_GP).select("player_name"))
        return (self.players.join(totals, "player_name", "left_semi")
                .select("player_name", "roster").distinct())

    @cached_property
    def roster_stats(self) -> DataFrame:
        return combined_columns(self.roster_summary, ["roster"])

    @cached_property
    def official_roster_stats(self) -> DataFrame:
        return combined_columns(self.official_roster_summary,
                                ["official_id", "official_name", "roster"])

    @cached_property
    def player_stats(self) -> DataFrame:
        members = attribute(self.roster_summary, self.eligible_pairs, "roster")
        return career_columns(roll_up(members, ["player_name"], MEASURES), ["player_name"])

    @cached_property
    def org_stats_all(self) -> DataFrame:
        by_org = self.roster_summary.withColumn("org", org_of("roster"))
        return career_columns(roll_up(by_org, ["org"], MEASURES), ["org"])

    @cached_property
    def org_stats(self) -> DataFrame:
        return self.org_stats_all.where(F.col("career_team_gp") > ORG_MIN_GAMES)

    def official_stats_of(self, pairs: DataFrame) -> DataFrame:
        """Per official and player, the career statistics of the players in ``pairs`` (player_name, roster)."""
        keys = ["official_id", "official_name"]
        ensure_checkpoint_dir(self.spark)
        members, names = numbered(pairs, "player_name")
        under = roll_up(attribute(self.official_roster_summary, members, "roster", near="official_id"), [*keys, "member"], MEASURES)
        return career_columns(under.where(F.col("games") > OFFICIAL_PLAYER_MIN_GAMES).join(names, "member"), [*keys, "player_name"])

    @cached_property
    def official_player_stats(self) -> DataFrame:
        return self.official_stats_of(self.eligible_pairs)

    @cached_property
    def official_org_stats(self) -> DataFrame:
        keys = ["official_id", "official_name", "org"]
        by_org = self.official_roster_summary.withColumn("org", org_of("roster"))
        return (career_columns(roll_up(by_org, keys, MEASURES), keys)
                .where(F.col("career_team_gp") > OFFICIAL_ORG_MIN_GAMES))

    @cached_property
    def player_diff(self) -> DataFrame:
        return career_difference(self.official_player_stats, self.player_stats,
                                 ["official_id", "official_name", "player_name"], "player_name")

    @cached_property
    def org_diff(self) -> DataFrame:
        return career_difference(self.official_org_stats, self.org_stats,
                                 ["official_id", "official_name", "org"], "org")

    @cached_property
    def roster_diff(self) -> DataFrame:
        base = self.roster_stats.select(
            "roster", *[F.col(c).alias(f"b_{c}") for c in ROSTER_DIFFS],
            rate("total_wins", "totalcount").alias("b_share"))
        pair = self.official_roster_stats.join(base, "roster", "inner")
        return pair.select(
            "official_id", "official_name", "roster", "totalcount",
            *[(F.col(c) - F.col(f"b_{c}")).alias(c) for c in ROSTER_DIFFS],
            (rate("total_wins", "totalcount") - F.col("b_share")).alias("WLpct"),
        )


class RegulationLeague(League):
    """As ``League``, with statistics over regular-season and playoff games only."""

    SEASON_TYPES = ("Regular Season", "Playoffs")

    @cached_property
    def regulation_games(self) -> DataFrame:
        ids = (self.raw.game.where(F.col("season_type").isin(list(self.SEASON_TYPES)))
               .select("game_id"))
        return self.supported.join(ids, "game_id", "left_semi")

    @property
    def stat_games(self) -> DataFrame:
        return self.regulation_games
