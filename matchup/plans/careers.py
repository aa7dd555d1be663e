"""Referee-versus-career differences of subjects that keep their identity when their name or code changes.

* A franchise is a team id, through all the codes it has used.
* A person is a player's name in any spelling, with the draft position, which
  tells most namesakes apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import org_of, roster_key, season_start
from matchup.operators.dedup import drop_incomplete
from matchup.operators.resampling import share_difference_interval
from matchup.operators.sides import attribute, numbered, roll_up, unpivot_sides
from matchup.plans.league import (
    MEASURES,
    OFFICIAL_ORG_MIN_GAMES,
    OFFICIAL_PLAYER_MIN_GAMES,
    ORG_MIN_GAMES,
    PLAYER_DROPPED,
    PLAYER_MIN_GP,
    ROSTER_MIN_GAMES,
    League,
    career_columns,
    career_difference,
    official_roster_summary,
    roster_summary,
    side_rows,
)
from matchup.session import materialize

DRAFT = ["draft_year", "draft_round", "draft_number"]


def _difference(summary: DataFrame, under: DataFrame, subject: str, more_than: int, under_more_than: int) -> DataFrame:
    """Career differences from the additive summaries of each ``subject``, over all games and under each official."""
    keys, games = ["official_id", "official_name", subject], F.col("career_team_gp")
    return career_difference(career_columns(under, keys).where(games > under_more_than),
                             career_columns(summary, [subject]).where(games > more_than), keys, subject)


def official_franchise_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each franchise performs under each referee against its whole career, whatever codes it played under.

    ``codes`` counts the codes over all its games; a franchise that isn't in the
    team table has no ``team_name``.
    """
    league = League(spark, data_dir)
    # The team id takes the place of the roster, so every summary is by franchise at once.
    games = league.supported.withColumns({f"roster{side}": F.col(f"team_id_{side}") for side in ("home", "away")})
    sides = side_rows(games)
    diff = _difference(roster_summary(sides).withColumnRenamed("roster", "team_id"),
                       official_roster_summary(sides, league.crews).withColumnRenamed("roster", "team_id"),
                       "team_id", ORG_MIN_GAMES, OFFICIAL_ORG_MIN_GAMES)
    codes = (unpivot_sides(games, {"team_id": ("team_id_home", "team_id_away"), "code": ("team_abbreviation_home", "team_abbreviation_away")})
             .groupBy("team_id").agg(F.count_distinct("code").alias("codes")))
    names = league.raw.team.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name"))
    first = ["official_id", "official_name", "team_id"]
    return (diff.join(codes, "team_id").join(names, "team_id", "left")
            .select(*first, "team_name", "codes", *(c for c in diff.columns if c not in first)))


def person_seasons(all_seasons: DataFrame, counts: DataFrame) -> DataFrame:
    """(person, player_name, gp, roster, draft columns): complete player seasons on supported rosters, one per person and season row."""
    kept = [c for c in all_seasons.columns if c not in PLAYER_DROPPED]
    rows = drop_incomplete(all_seasons.select(*kept, *DRAFT), kept)
    rows = rows.withColumn("roster", roster_key("team_abbreviation", season_start("season")))
    rows = rows.join(counts.where(F.col("games") > ROSTER_MIN_GAMES).select("roster"), "roster", "left_semi")
    # As text, a missing draft position equals another one.
    person = F.to_json(F.struct(F.lower(F.trim("player_name")).alias("name"), *DRAFT))
    facts = [c for c in kept if c != "player_name"]
    return rows.withColumn("person", person).groupBy("person", "roster", *DRAFT, *facts).agg(F.min("player_name").alias("player_name"))


def official_person_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each player's teams perform under each referee against the player's career, with spellings united and namesakes apart."""
    league = League(spark, data_dir)
    seasons = materialize(person_seasons(league.raw.all_seasons, league.roster_counts), "persons")
    people = (seasons.groupBy("person", *DRAFT).agg(F.min("player_name").alias("player_name"), F.sum("gp").alias("gp"))
              .where(F.col("gp") > PLAYER_MIN_GP).drop("gp"))
    rosters = seasons.select("person", "roster").distinct().join(people.select("person"), "person", "left_semi")
    members, names = numbered(rosters, "person")
    under = roll_up(attribute(league.official_roster_summary, members, "roster", near="official_id"), ["official_id", "official_name", "member"], MEASURES)
    under = under.where(F.col("games") > OFFICIAL_PLAYER_MIN_GAMES).join(names, "member")
    diff = _difference(roll_up(attribute(league.roster_summary, rosters, "roster"), ["person"], MEASURES), under, "person", 0, OFFICIAL_PLAYER_MIN_GAMES)
    return diff.join(people, "person").select("official_id", "official_name", "player_name", *DRAFT, *diff.columns[3:])


def official_org_diff_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far chance alone moves each org's win-rate difference under a referee: a 95% interval over resampled games.

    A resample's difference depends only on how many games of each kind were
    drawn: the kinds are how often the org appears in a game, how often it wins,
    and whether the referee works it. So games are counted once by kind, and each
    pair's resamples are drawn from its few counts.
    """
    league = League(spark, data_dir)
    sides = league.sides.withColumn("org", org_of("roster"))
    played = sides.groupBy("game_id", "org").agg(F.count("*").alias("appearances"), F.count_if(F.col("result") == 1).alias("wins"))
    kinds = [(1, 0), (1, 1), (2, 0), (2, 1)]
    counts = F.array(*(F.count_if((F.col("appearances") == a) & (F.col("wins") == w)) for a, w in kinds))
    whole = played.groupBy("org").agg(counts.alias("whole"))
    pairs = (played.join(league.crews.select("game_id", "official_id").distinct(), "game_id")
             .groupBy("official_id", "org").agg(counts.alias("own")))
    diff = league.org_diff.select("official_id", "org", F.col("career_team_gp").alias("games"), F.col("WLpct").alias("difference"))
    interval = share_difference_interval(kinds, "own", "whole", F.lit(league.supported.count()), F.xxhash64("official_id", "org"))
    return (diff.join(pairs, ["official_id", "org"]).join(whole, "org").withColumn("interval", interval)
            .select("official_id", "org", "games", "difference", "interval.lower", "interval.upper"))
