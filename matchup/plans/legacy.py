"""Legacy arithmetic: the career statistics computed by the rules of the legacy tables.

These jobs let tables written under the legacy rules be compared with new
runs, row for row. The legacy rules, defects included, are:

(a) repeated box-score rows are kept, so such a game counts once per copy,
    also toward support; support counts only rosters seen home and away;
(b) a roster's totals exist only if it has home and away games, each total is
    home sum + away sum (null if either is null), and wins and losses sum the
    1/0 outcome columns;
(c) career sums add roster totals, skipping nulls;
(d) ``career_team_blk`` holds the assist sum and there is no assist total;
(e) every rate divides by the game count, and seven of them use another
    measure's total as numerator (see ``LEGACY_RATE_SOURCES``).

Referees are grouped by display name (namesakes merge, a second spelling of
one id forms its own group), repeated assignment rows count a game again, and
repeated player-season rows credit a roster twice. The differences reuse the
already differenced points for ``career_team_avg_opppts``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import full_name, org_of, paired_record, rate, record_label, roster_key
from matchup.functions.columns import season_start
from matchup.operators.dedup import drop_incomplete
from matchup.operators.sides import attribute, numbered
from matchup.plans.league import (
    BOX_COLUMNS,
    EXCLUDED_CODES,
    GAME_COLUMNS,
    OFFICIAL_ORG_MIN_GAMES,
    OFFICIAL_PLAYER_MIN_GAMES,
    ORG_MIN_GAMES,
    PLAYER_DROPPED,
    PLAYER_MIN_GP,
    ROSTER_MIN_GAMES,
    League,
)

# Totals per roster, as (output name, own-side column stem, opponent flag).
LEGACY_TOTALS = ("pts", "wins", "ftm", "fta", "pf", "reb", "ast", "blk", "tov",
                 "opppts", "oppftm", "oppfta", "opppf", "losses")

# Career sums in output order: (career column, roster total it sums).
LEGACY_CAREER = (("pts", "pts"), ("wins", "wins"), ("ftm", "ftm"), ("fta", "fta"), ("pf", "pf"),
                 ("reb", "reb"), ("blk", "ast"), ("tov", "tov"), ("opppts", "opppts"),
                 ("oppftm", "oppftm"), ("oppfta", "oppfta"), ("opppf", "opppf"),
                 ("losses", "losses"))

# Numerator of each legacy rate (a career sum), all divided by career_team_gp.
LEGACY_RATE_SOURCES = (("pts", "pts"), ("wins", "wins"), ("ftm", "ftm"), ("fta", "fta"),
                       ("pf", "pf"), ("reb", "ftm"), ("ast", "pts"), ("tov", "wins"),
                       ("opppts", "ftm"), ("oppftm", "pts"), ("oppfta", "wins"),
                       ("opppf", "ftm"))

DIFF_RATES = ("pts", "ftm", "fta", "pf", "reb", "ast", "tov",
              "opppts", "oppftm", "oppfta", "opppf")


def legacy_side_rows(games: DataFrame, carry=("game_id",)) -> DataFrame:
    """One row per game side with the 1/0 outcome of the side and of its opponent."""
    def side(s: str, o: str, label: str):
        return F.struct(
            F.lit(label).alias("side"), F.col(f"roster{s}").alias("roster"),
            F.col(f"pts_{s}").alias("pts"), F.col(f"{s}result").alias("wins"),
            *[F.col(f"{m}_{s}").alias(m) for m in ("ftm", "fta", "pf", "reb", "ast", "blk", "tov")],
            *[F.col(f"{m}_{o}").alias(f"opp{m}") for m in ("pts", "ftm", "fta", "pf")],
            F.col(f"{o}result").alias("losses"),
            *[F.col(c) for c in carry],
        )
    return games.select(F.inline(F.array(side("home", "away", "home"), side("away", "home", "away"))))


def legacy_roster_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (which include ``roster``): home + away totals of groups seen on both sides."""
    per_side = rows.groupBy(*keys, "side").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in LEGACY_TOTALS])
    home = per_side.where(F.col("side") == "home").drop("side")
    away = per_side.where(F.col("side") == "away").drop("side")
    home = home.select(*keys, *[F.col(c).alias(f"h_{c}") for c in ["n", *LEGACY_TOTALS]])
    away = away.select(*keys, *[F.col(c).alias(f"a_{c}") for c in ["n", *LEGACY_TOTALS]])
    both = home.join(away, keys, "inner")
    return both.select(
        *keys, org_of("roster").alias("org"),
        (F.col("h_n") + F.col("a_n")).alias("totalcount"),
        *[(F.col(f"h_{m}") + F.col(f"a_{m}")).alias(f"total_{m}") for m in LEGACY_TOTALS],
    )


def legacy_career(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Career sums and the legacy rates from roster totals."""
    sums = totals.groupBy(*keys).agg(
        F.sum("totalcount").alias("career_team_gp"),
        *[F.sum(f"total_{src}").alias(f"career_team_{name}") for name, src in LEGACY_CAREER])
    gp = F.col("career_team_gp")
    return sums.select(
        *keys, "career_team_gp", *[f"career_team_{name}" for name, _ in LEGACY_CAREER],
        *[(F.col(f"career_team_{src}") / gp).alias(f"career_team_avg_{name}")
          for name, src in LEGACY_RATE_SOURCES],
        (F.col("career_team_wins") / gp).alias("WLpct"),
        record_label("career_team_wins", "career_team_losses").alias("WinLoss"),
    )


def legacy_difference(pair: DataFrame, base: DataFrame, keys: list[str], on: str) -> DataFrame:
    """Pair minus baseline, with the doubled-points defect in ``career_team_avg_opppts``."""
    b = base.select(on, *[F.col(f"career_team_avg_{m}").alias(f"b_{m}") for m in DIFF_RATES],
                    F.col("WLpct").alias("b_WLpct"), F.col("WinLoss").alias("b_WinLoss"))
    joined = pair.join(b, on, "inner")
    cols = []
    for m in DIFF_RATES:
        if m == "opppts":
            value = F.col("career_team_avg_pts") - 2 * F.col("b_pts")
        else:
            value = F.col(f"career_team_avg_{m}") - F.col(f"b_{m}")
        cols.append(value.alias(f"career_team_avg_{m}"))
    return joined.select(*keys, *cols, (F.col("WLpct") - F.col("b_WLpct")).alias("WLpct"),
                         paired_record("WinLoss", "b_WinLoss").alias("WinLoss"), "career_team_gp")


class LegacyLeague:
    """The legacy chain over one data folder; cleaning is shared with ``League``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.base = League(spark, data_dir)
        self.raw = self.base.raw

    @cached_property
    def assignments(self) -> DataFrame:
        """Officials rows of clean games, repeats kept."""
        return self.raw.officials.join(self.base.clean.select("game_id"), "game_id", "left_semi")

    @cached_property
    def enriched(self) -> DataFrame:
        box = self.raw.game.where(F.col("game_id").isNotNull()).select("game_id", *BOX_COLUMNS)
        excluded = list(EXCLUDED_CODES)
        games = (self.base.clean.join(box, "game_id", "inner")
                 .where(~F.col("team_abbreviation_home").isin(excluded)
                        & ~F.col("team_abbreviation_away").isin(excluded)))
        crews = self.assignments.groupBy("game_id").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list("official_id")),
                                     lambda x: x.cast("string")), ",").alias("official_id"))
        games = (games.join(crews, "game_id", "inner")
                 .withColumn("rosterhome", roster_key("team_abbreviation_home", "season"))
                 .withColumn("rosteraway", roster_key("team_abbreviation_away", "season")))
        return games.select(*GAME_COLUMNS)

    @cached_property
    def kept_rosters(self) -> DataFrame:
        home = self.enriched.groupBy(F.col("rosterhome").alias("roster")).agg(F.count(F.lit(1)).alias("h"))
        away = self.enriched.groupBy(F.col("rosteraway").alias("roster")).agg(F.count(F.lit(1)).alias("a"))
        return (home.join(away, "roster", "inner")
                .where(F.col("h") + F.col("a") > ROSTER_MIN_GAMES).select("roster"))

    @cached_property
    def supported(self) -> DataFrame:
        kept = self.kept_rosters
        return self.base._stage(
            self.enriched
            .join(kept.withColumnRenamed("roster", "rosterhome"), "rosterhome", "left_semi")
            .join(kept.withColumnRenamed("roster", "rosteraway"), "rosteraway", "left_semi")
            .select(*GAME_COLUMNS))

    @cached_property
    def official_names(self) -> DataFrame:
        """Distinct (id, spelling) rows, each with its display name."""
        return (self.assignments.select("official_id", "first_name", "last_name").distinct()
                .select("official_id", full_name("first_name", "last_name").alias("official_name")))

    @cached_property
    def crew_rows(self) -> DataFrame:
        """One row per listed crew entry of each kept game copy, per spelling of the id."""
        exploded = self.supported.select(
            "*", F.explode(F.split("official_id", ",")).alias("_crew_id"))
        exploded = exploded.drop("official_id").withColumn(
            "official_id", F.col("_crew_id").cast("bigint")).drop("_crew_id")
        return exploded.join(self.official_names, "official_id", "inner")

    @cached_property
    def roster_totals(self) -> DataFrame:
        return legacy_roster_totals(legacy_side_rows(self.supported), ["roster"])

    @cached_property
    def official_roster_totals(self) -> DataFrame:
        rows = legacy_side_rows(self.crew_rows, carry=("game_id", "official_name"))
        return legacy_roster_totals(rows, ["official_name", "roster"])

    @cached_property
    def player_rows(self) -> DataFrame:
        kept = [c for c in self.raw.all_seasons.columns if c not in PLAYER_DROPPED]
        rows = drop_incomplete(self.raw.all_seasons.select(*kept))
        rows = rows.withColumn("roster", roster_key("team_abbreviation", season_start("season")))
        return rows.join(self.kept_rosters, "roster", "left_semi")

    @cached_property
    def members(self) -> DataFrame:
        """(player_name, roster) per kept player-season row of an eligible player, repeats kept."""
        eligible = (self.player_rows.groupBy("player_name").agg(F.sum("gp").alias("career_gp"))
                    .where(F.col("career_gp") > PLAYER_MIN_GP).select("player_name"))
        return self.player_rows.join(eligible, "player_name", "left_semi").select("player_name", "roster")

    @cached_property
    def org_stats(self) -> DataFrame:
        return legacy_career(self.roster_totals, ["org"]).where(F.col("career_team_gp") > ORG_MIN_GAMES)

    @cached_property
    def player_stats(self) -> DataFrame:
        return legacy_career(self.roster_totals.join(self.members, "roster", "inner"), ["player_name"])

    @cached_property
    def official_org_stats(self) -> DataFrame:
        return (legacy_career(self.official_roster_totals, ["official_name", "org"])
                .where(F.col("career_team_gp") > OFFICIAL_ORG_MIN_GAMES))

    @cached_property
    def official_player_stats(self) -> DataFrame:
        members, names = numbered(self.members, "player_name")
        fanned = attribute(self.official_roster_totals, members, "roster", near="official_name")
        career = legacy_career(fanned, ["official_name", "member"]).where(F.col("career_team_gp") > OFFICIAL_PLAYER_MIN_GAMES)
        return career.join(names, "member").select("official_name", "player_name", *career.columns[2:])

    @cached_property
    def org_diff(self) -> DataFrame:
        return legacy_difference(self.official_org_stats, self.org_stats, ["official_name", "org"], "org")

    @cached_property
    def player_diff(self) -> DataFrame:
        return legacy_difference(self.official_player_stats, self.player_stats,
                                 ["official_name", "player_name"], "player_name")


def org_career_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """org_stats with the legacy arithmetic, defects included."""
    return LegacyLeague(spark, data_dir).org_stats


def player_career_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_stats with the legacy arithmetic, defects included."""
    return LegacyLeague(spark, data_dir).player_stats


def official_org_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """ref_org with the legacy arithmetic, referees grouped by display name."""
    return LegacyLeague(spark, data_dir).official_org_stats


def official_player_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """ref_player with the legacy arithmetic, referees grouped by display name."""
    return LegacyLeague(spark, data_dir).official_player_stats


def official_org_diff_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """org_diff with the legacy arithmetic, defects included."""
    return LegacyLeague(spark, data_dir).org_diff


def official_player_diff_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_diff with the legacy arithmetic, defects included."""
    return LegacyLeague(spark, data_dir).player_diff
