"""Data-quality jobs over the raw tables: quarantine, rule checks and consistency reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import full_name, is_blank
from matchup.plans.league import (
    CLEAN_COLUMNS,
    EXCLUDED_CODES,
    QUARTERS,
    SEASON_AFTER,
    SIDES,
    TEAM_ID_FLOOR,
    League,
    summary_seasons,
)
from matchup.session import join_path, work_dir
from matchup.sources.raw import RawTables
from matchup.sources.stage import read_stage, write_stage

_POINTS = [f"{q}_{s}" for s in SIDES for q in QUARTERS] + [f"pts_{s}" for s in SIDES]
_CODES = [f"team_abbreviation_{s}" for s in SIDES]
_REPORT_KEY = [c for c in CLEAN_COLUMNS if c not in ("season", "result", "homeresult", "awayresult")]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _bad_team_id() -> Column:
    return _any([F.col(f"team_id_{s}").isNull() | (F.col(f"team_id_{s}") <= TEAM_ID_FLOOR)
                 for s in SIDES])


def _incomplete_report() -> Column:
    return _any([F.col(c).isNull() for c in _CODES] + [is_blank(c) for c in _POINTS])


def quarantine_line_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every line_score row that cleaning rejects to ``target``, and return them.

    Each has the first reason that applies. Without ``target`` the table goes
    to a fresh work folder.

    Clean rows plus these rows account for every input row: among equal
    reports (equal in every column cleaning keeps) one copy stands for the
    group and the others are duplicates; the standing copy is either the
    chosen report of its game or superseded by it.
    """
    league = League(spark, data_dir)
    ls = league.raw.line_score
    year = F.year("game_date_est")
    early = (F.when(F.col("game_id").isNull(), "null_game_id")
             .when(F.col("game_date_est").isNull() | (year <= SEASON_AFTER), "old_date")
             .when(_bad_team_id(), "team_id")
             .when(_incomplete_report(), "incomplete"))
    tagged = ls.withColumn("reason", early)
    rejected = tagged.where(F.col("reason").isNotNull()).select("game_id", "game_date_est", "reason")
    passing = tagged.where(F.col("reason").isNull()).drop("reason")

    seasons = summary_seasons(league.raw.game_summary).select("game_id").distinct()
    no_summary = (passing.join(seasons, "game_id", "left_anti")
                  .select("game_id", "game_date_est", F.lit("no_summary").alias("reason")))
    candidates = (passing.join(seasons, "game_id", "left_semi")
                  .select(F.col("game_date_est").alias("read_date"),
                          *[F.year("game_date_est").alias("game_date_est") if c == "game_date_est"
                            else F.col(c) for c in _REPORT_KEY]))

    copies = candidates.groupBy(*_REPORT_KEY, "read_date").agg(F.count(F.lit(1)).alias("n"))
    first = copies.groupBy(*_REPORT_KEY).agg(F.min("read_date").alias("first_date"))
    chosen = league.clean.select(*_REPORT_KEY).withColumn("chosen", F.lit(True))
    groups = (copies.join(first, _REPORT_KEY, "inner").join(chosen, _REPORT_KEY, "left")
              .withColumn("standing", F.col("read_date") == F.col("first_date")))
    duplicates = F.when(F.col("standing"), F.col("n") - 1).otherwise(F.col("n")).cast("int")
    superseded = F.when(F.col("standing") & F.col("chosen").isNull(), 1).otherwise(0)
    row = F.struct(F.col("game_id"), F.col("read_date").alias("game_date_est"))
    emitted = groups.select(F.explode(F.concat(
        F.array_repeat(F.struct(row.alias("r"), F.lit("duplicate").alias("reason")), duplicates),
        F.array_repeat(F.struct(row.alias("r"), F.lit("superseded").alias("reason")), superseded),
    )).alias("e")).select("e.r.game_id", "e.r.game_date_est", "e.reason")
    found = rejected.unionByName(no_summary).unionByName(emitted)
    target = target or join_path(work_dir(spark, "quarantine"), "line_score")
    write_stage(found, target)
    return read_stage(spark, target, schema=found.schema)


def _distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows with their number ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _rows_where(cond: Column) -> Column:
    """How many rows meet ``cond``, over distinct rows with their number."""
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))


def _repeated_rows() -> Column:
    return F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row")


def _repeated_ids() -> Column:
    return (_rows_where(F.col("game_id").isNotNull()) - F.count_distinct("game_id")).alias("repeated_game_id")


def _metrics(table: str, counts: DataFrame) -> DataFrame:
    """(table_name, rule, rows) from one row with a count for each rule."""
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("rows")) for rule in counts.columns])))


def raw_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each raw table break each data rule, before any cleaning."""
    raw = RawTables(spark, data_dir)
    others = {"game_summary": raw.game_summary, "game": raw.game, "officials": raw.officials}
    player_cols = ["player_name", "team_abbreviation", "country", "gp", "pts", "reb", "ast",
                   "net_rating", "usg_pct", "season"]
    doubles = {"pts", "reb", "ast", "net_rating", "usg_pct"}
    player_incomplete = _any([is_blank(c) if c in doubles else F.col(c).isNull() for c in player_cols])

    ids = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), "game_id") for name, df in others.items()])
    line_ids = raw.line_score.where(F.col("game_id").isNotNull()).select("game_id").distinct().withColumn("known", F.lit(True))
    unknown = (ids.groupBy("table_name", "game_id").agg(F.count(F.lit(1)).alias("_n")).join(line_ids, "game_id", "left")
               .agg(*[_rows_where((F.col("table_name") == name) & F.col("known").isNull()).alias(name) for name in others]))
    parts = [
        _metrics("line_score", _distinct_rows(raw.line_score).agg(
            _rows_where(F.col("game_id").isNull()).alias("null_game_id"),
            _rows_where(_bad_team_id()).alias("bad_team_id"),
            _rows_where(_incomplete_report()).alias("incomplete"),
            _rows_where(F.col("pts_home") == F.col("pts_away")).alias("tied_score"),
            _repeated_rows(), _repeated_ids())),
        *[_metrics(name, others[name].groupBy("game_id").agg(F.count(F.lit(1)).alias("_n")).agg(_repeated_ids()))
          for name in ("game_summary", "game")],
        _metrics("officials", _distinct_rows(raw.officials).agg(_repeated_rows())),
        unknown.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit("no_line_score").alias("rule"), F.col(name).cast("bigint").alias("rows"))
            for name in others]))),
        # The row number in the file tells copies apart, so it is left out.
        _metrics("all_seasons", _distinct_rows(raw.all_seasons.drop("_c0")).agg(
            _rows_where(player_incomplete).alias("incomplete"), _repeated_rows())),
    ]
    return reduce(DataFrame.unionByName, parts)


def _disagreements(rows: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """(game_id, check, line_value, other_value) where both values are there and differ."""
    found = rows.select("game_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), line.alias("line_value"), other.alias("other_value"))
        for name, line, other in checks])))
    return found.where(F.col("line_value") != F.col("other_value"))


def score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game reports whose final score disagrees with its periods or with the box score."""
    raw = RawTables(spark, data_dir)
    ls = raw.line_score.where(F.col("game_id").isNotNull())

    def periods(s: str) -> Column:
        overtime = reduce(lambda a, b: a + b, [F.coalesce(f"pts_ot{i}_{s}", F.lit(0.0)) for i in range(1, 11)])
        return reduce(lambda a, b: a + b, [F.col(f"{q}_{s}") for q in QUARTERS]) + overtime

    by_period = _disagreements(ls, [(f"{s}_periods", F.col(f"pts_{s}"), periods(s)) for s in SIDES])
    box = (raw.game.where(F.col("game_id").isNotNull())
           .select("game_id", *[F.col(f"pts_{s}").alias(f"box_{s}") for s in SIDES]).distinct())
    both = ls.select("game_id", *[f"pts_{s}" for s in SIDES]).distinct().join(box, "game_id", "inner")
    by_box = _disagreements(both, [(f"box_{s}", F.col(f"pts_{s}"), F.col(f"box_{s}")) for s in SIDES])
    return by_period.unionByName(by_box).distinct()


def cross_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games missing from some of the four game tables, with the tables that hold them."""
    raw = RawTables(spark, data_dir)
    tables = {"line_score": raw.line_score, "game_summary": raw.game_summary,
              "game": raw.game, "officials": raw.officials}
    ids = [df.where(F.col("game_id").isNotNull()).select(
        "game_id", *[F.lit(n == name).alias(f"in_{n}") for n in tables])
        for name, df in tables.items()]
    present = reduce(DataFrame.unionByName, ids).groupBy("game_id").agg(
        *[F.max(f"in_{n}").alias(f"in_{n}") for n in tables])
    return present.where(~reduce(lambda a, b: a & b, [F.col(f"in_{n}") for n in tables]))


def official_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee ids with several spellings, and full names shared by several ids."""
    off = RawTables(spark, data_dir).officials
    names = off.select("official_id", full_name("first_name", "last_name").alias("name")).distinct()
    ids_by_name = names.groupBy("name").agg(F.collect_set("official_id").alias("ids"))
    joined = names.join(ids_by_name, "name", "inner")
    per_id = joined.groupBy("official_id").agg(
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("all_ids"))
    out = per_id.select("official_id", "spellings",
                        F.array_remove("all_ids", F.col("official_id")).alias("shared_with"))
    return out.where((F.size("spellings") > 1) | (F.size("shared_with") > 0))


def team_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which codes each team id used, and when."""
    ls = RawTables(spark, data_dir).line_score.where(F.col("game_id").isNotNull())
    sides = ls.select("game_id", "game_date_est", F.inline(F.array(*[
        F.struct(F.col(f"team_id_{s}").alias("team_id"),
                 F.col(f"team_abbreviation_{s}").alias("team_abbreviation")) for s in SIDES])))
    sides = sides.where(F.col("team_abbreviation").isNotNull() & (F.col("team_id") > TEAM_ID_FLOOR))
    return sides.groupBy("team_id", "team_abbreviation").agg(
        F.min("game_date_est").alias("first_date"), F.max("game_date_est").alias("last_date"),
        F.count_distinct("game_id").alias("games"))


def duplicate_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, team and season combinations listed more than once, and whether the copies agree."""
    seasons = RawTables(spark, data_dir).all_seasons
    keys = ["player_name", "team_abbreviation", "season"]
    rest = [c for c in seasons.columns if c not in keys and c != "_c0"]
    groups = seasons.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*rest)).alias("versions"))
    return (groups.where(F.col("rows") > 1)
            .select(*keys, "rows", (F.col("versions") == 1).alias("identical")))


def season_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how many clean games are left after each step towards the analysis, and the share that all steps keep.

    The steps need a box score, two league teams, a crew, and two rosters with
    enough games. Each counts among the games that the one before left.
    """
    league = League(spark, data_dir)
    marks = [league.raw.game.select("game_id", F.lit(True).alias("has_box")).distinct(),
             league.raw.officials.select("game_id", F.lit(True).alias("has_crew")).distinct(),
             league.supported.select("game_id", F.lit(True).alias("is_supported"))]
    games = league.clean.select("game_id", "season", *_CODES)
    for mark in marks:
        games = games.join(mark, "game_id", "left")
    boxed = F.col("has_box").isNotNull()
    competing = boxed & ~_any([F.col(code).isin(*EXCLUDED_CODES) for code in _CODES])
    crewed = competing & F.col("has_crew").isNotNull()
    steps = {"clean_games": F.lit(True), "with_box_score": boxed, "without_exhibition": competing, "with_crew": crewed,
             "supported": crewed & F.col("is_supported").isNotNull()}
    counts = games.groupBy("season").agg(*(F.count_if(kept).alias(name) for name, kept in steps.items()))
    return counts.withColumn("kept_share", F.col("supported") / F.col("clean_games"))
