"""League insight jobs built on the supported games and their crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import org_of, rate
from matchup.operators.ranking import rank_descending
from matchup.plans.league import League, side_rows


def _with_league_value(df: DataFrame, league_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row league-wide aggregate to every row.

    The aggregate has exactly one row by construction, so it is broadcast on
    a constant key instead of planning a cartesian product.
    """
    return (df.withColumn("_all", F.lit(1))
            .join(F.broadcast(league_row.withColumn("_all", F.lit(1))), "_all", "inner")
            .drop("_all"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster's games, wins, losses, ties and win share, ranked within its season."""
    sides = side_rows(League(spark, data_dir).supported)
    records = sides.groupBy("roster", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("result") == 0, 1)).alias("losses"),
        F.count(F.when(F.col("result").isNull(), 1)).alias("ties"))
    records = records.withColumn("win_pct", rate("wins", "games"))
    ranked = rank_descending(records, ["season"], "win_pct")
    return ranked.select("roster", "season", org_of("roster").alias("org"),
                         *[F.col(c).cast("bigint").alias(c) for c in ("games", "wins", "losses", "ties")],
                         "win_pct", "rank")


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record and average margin for every pair of orgs that met."""
    g = League(spark, data_dir).supported
    home, away = org_of("rosterhome"), org_of("rosteraway")
    home_first = home < away
    games = g.where(home != away).select(
        F.least(home, away).alias("org_a"), F.greatest(home, away).alias("org_b"),
        F.when(home_first, F.col("homeresult")).otherwise(F.col("awayresult")).alias("a_result"),
        F.when(home_first, F.col("pts_home") - F.col("pts_away"))
         .otherwise(F.col("pts_away") - F.col("pts_home")).alias("margin"))
    return games.groupBy("org_a", "org_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("a_result") == 1, 1)).alias("wins_a"),
        F.count(F.when(F.col("a_result") == 0, 1)).alias("wins_b"),
        F.count(F.when(F.col("a_result").isNull(), 1)).alias("ties"),
        F.avg("margin").alias("avg_margin_a"))


def official_home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate in each referee's games against the league-wide home win rate."""
    league = League(spark, data_dir)
    outcomes = league.supported.select("game_id", "homeresult")
    per_official = (league.crews.join(outcomes, "game_id", "inner")
                    .groupBy("official_id", "official_name").agg(
                        F.count(F.lit(1)).alias("games"),
                        F.count(F.when(F.col("homeresult") == 1, 1)).alias("home_wins"),
                        F.count(F.when(F.col("homeresult") == 0, 1)).alias("home_losses")))
    overall = outcomes.agg(rate(F.count(F.when(F.col("homeresult") == 1, 1)),
                                F.count("homeresult")).alias("league_home_win_rate"))
    out = _with_league_value(per_official, overall).withColumn(
        "home_win_rate", rate("home_wins", F.col("home_wins") + F.col("home_losses")))
    return out.select("official_id", "official_name", "games", "home_wins", "home_losses",
                      "home_win_rate", "league_home_win_rate",
                      (F.col("home_win_rate") - F.col("league_home_win_rate")).alias("difference"))


def _game_fouls(games: DataFrame) -> DataFrame:
    fouls = F.col("pf_home") + F.col("pf_away")
    fta = F.col("fta_home") + F.col("fta_away")
    return games.select("game_id", "season", fouls.alias("fouls"), fta.alias("fta"))


def official_foul_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fouls and free-throw attempts per game in each referee's games, against the season's average."""
    league = League(spark, data_dir)
    per_game = _game_fouls(league.supported)
    season = per_game.groupBy("season").agg(F.avg("fouls").alias("season_avg_fouls"),
                                            F.avg("fta").alias("season_avg_fta"))
    per_official = (league.crews.select("game_id", "official_id")
                    .join(per_game, "game_id", "inner")
                    .groupBy("official_id", "season").agg(
                        F.count(F.lit(1)).alias("games"),
                        F.avg("fouls").alias("avg_fouls"), F.avg("fta").alias("avg_fta")))
    out = per_official.join(season, "season", "inner")
    return out.select("official_id", "season", "games", "avg_fouls", "avg_fta",
                      "season_avg_fouls", "season_avg_fta",
                      (F.col("avg_fouls") - F.col("season_avg_fouls")).alias("foul_diff"),
                      (F.col("avg_fta") - F.col("season_avg_fta")).alias("fta_diff"))


def official_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referee and season: distinct games, rosters, orgs and home rosters seen."""
    crews = League(spark, data_dir).crews
    rows = crews.select("official_id", "season", "game_id", "rosterhome",
                        F.explode(F.array("rosterhome", "rosteraway")).alias("roster"))
    return rows.groupBy("official_id", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("roster").alias("rosters"),
        F.count_distinct(org_of("roster")).alias("orgs"),
        F.count_distinct("rosterhome").alias("home_rosters"))


def crew_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of referees worked the same game.

    The self-join on ``game_id`` pairs the members of one crew only; a crew
    has a handful of distinct referees, so the pairs per game are bounded.
    """
    crews = League(spark, data_dir).crews.select("game_id", "official_id", "season").distinct()
    a = crews.select("game_id", F.col("official_id").alias("official_a"), "season")
    b = crews.select("game_id", F.col("official_id").alias("official_b"))
    pairs = a.join(b, "game_id", "inner").where(F.col("official_a") < F.col("official_b"))
    return pairs.groupBy("official_a", "official_b").agg(
        F.count(F.lit(1)).alias("games"), F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def official_overtime_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each referee's games that went to overtime, against the league-wide share."""
    league = League(spark, data_dir)
    overtime = (league.raw.line_score.where(F.col("game_id").isNotNull())
                .groupBy("game_id").agg(F.max(F.coalesce(
                    (F.col("pts_ot1_home") > 0) | (F.col("pts_ot1_away") > 0), F.lit(False))
                ).alias("overtime")))
    games = league.supported.select("game_id").join(overtime, "game_id", "left") \
        .withColumn("overtime", F.coalesce("overtime", F.lit(False)))
    per_official = (league.crews.select("game_id", "official_id").join(games, "game_id", "inner")
                    .groupBy("official_id").agg(
                        F.count(F.lit(1)).alias("games"),
                        F.count(F.when(F.col("overtime"), 1)).alias("overtime_games")))
    overall = games.agg(rate(F.count(F.when(F.col("overtime"), 1)), F.count(F.lit(1)))
                        .alias("league_overtime_rate"))
    out = _with_league_value(per_official, overall).withColumn(
        "overtime_rate", rate("overtime_games", "games"))
    return out.select("official_id", "games", "overtime_games", "overtime_rate",
                      "league_overtime_rate",
                      (F.col("overtime_rate") - F.col("league_overtime_rate")).alias("difference"))


def official_org_win_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised surprise of an org's wins under a referee, given its career win rate."""
    league = League(spark, data_dir)
    pairs = league.org_diff.select("official_id", "org")
    wins = league.official_org_stats.select("official_id", "org",
                                            F.col("career_team_gp").alias("games"),
                                            F.col("career_team_wins").alias("wins"))
    base = league.org_stats.select("org", F.col("WLpct").alias("p"))
    out = pairs.join(wins, ["official_id", "org"], "inner").join(base, "org", "inner")
    expected = F.col("games") * F.col("p")
    spread = F.sqrt(F.col("games") * F.col("p") * (1 - F.col("p")))
    return out.select("official_id", "org", "games", "wins", expected.alias("expected_wins"),
                      F.when((F.col("p") > 0) & (F.col("p") < 1),
                             (F.col("wins") - expected) / spread).alias("z"))


def org_home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each org's home and away records and average scoring margins."""
    sides = side_rows(League(spark, data_dir).supported).withColumn("org", org_of("roster"))
    home = F.col("side") == "home"
    away = F.col("side") == "away"
    margin = F.col("pts") - F.col("opppts")
    per_org = sides.groupBy("org").agg(
        F.count(F.when(home, 1)).alias("home_games"),
        F.count(F.when(home & (F.col("result") == 1), 1)).alias("home_wins"),
        F.count(F.when(away, 1)).alias("away_games"),
        F.count(F.when(away & (F.col("result") == 1), 1)).alias("away_wins"),
        F.avg(F.when(home, margin)).alias("home_margin"),
        F.avg(F.when(away, margin)).alias("away_margin"))
    return per_org.select("org", "home_games", "home_wins",
                          rate("home_wins", "home_games").alias("home_win_pct"),
                          "away_games", "away_wins",
                          rate("away_wins", "away_games").alias("away_win_pct"),
                          "home_margin", "away_margin")
