"""The ten tables as releases: written in full from all raw rows, or brought up to date by one season's.

Besides the ten tables a release keeps ``referee_rosters``: for each referee and
roster, sums and counts over the games that the referee worked. Rosters belong to
one season, so a new season adds rows to it and changes none. All career figures
are sums of these rows and of ``gbr_write``. A yearly update therefore reads the
new season's raw rows and these two small tables, and no earlier game again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.functions import full_name, season_start
from matchup.operators.dedup import smallest_per_key
from matchup.operators.sides import additive_summary, summary_columns
from matchup.plans.jobs import ANALYSIS_TABLES, INGEST_TABLES, StagedLeague, roster_side_summary, write_results
from matchup.plans.league import MEASURES, League, side_rows
from matchup.session import ensure_checkpoint_dir
from matchup.sources.raw import RawTables
from matchup.sources.releases import ReleaseStore, StoredTable

TABLES = INGEST_TABLES + ANALYSIS_TABLES
REFEREE_ROSTERS = "referee_rosters"


class ReleasedLeague(StagedLeague):
    """The statistics over stored tables, with the referees' sums read instead of computed from games."""

    def __init__(self, store: ReleaseStore, tables: dict[str, StoredTable]):
        super().__init__(store.spark, store.folder)
        self.store, self.tables = store, tables

    def table(self, name: str) -> DataFrame:
        return self.store.load(name, self.tables[name])

    @cached_property
    def official_roster_summary(self) -> DataFrame:
        names = self.officials_dim.select("official_id", full_name("first_name", "last_name").alias("official_name"))
        return self._stage(self.table(REFEREE_ROSTERS).join(names, "official_id")
                           .select("official_id", "official_name", "roster", *summary_columns(MEASURES)))


def _write_seasons(store: ReleaseStore, raw: RawTables) -> tuple[dict[str, StoredTable], DataFrame]:
    """The tables that have a part for each season, from raw rows of whole seasons, and the names of their referees."""
    league = League(store.spark, "", raw=raw)
    written = {"game_write": store.write("game_write", league.supported.repartitionByRange("season", "game_id"), F.col("season"))}
    games = store.load("game_write", written["game_write"])
    of_roster = F.right("roster", F.lit(4))
    written["player_write"] = store.write("player_write", league.players, season_start("season"))
    written["gbr_write"] = store.write("gbr_write", roster_side_summary(games), of_roster)
    worked = side_rows(games).join(league.crews.select("game_id", "official_id"), "game_id")
    written[REFEREE_ROSTERS] = store.write(REFEREE_ROSTERS, additive_summary(worked, ["official_id", "roster"], MEASURES), of_roster)
    return written, league.officials_dim


def _publish(store: ReleaseStore, tables: dict[str, StoredTable], run: str) -> int:
    """Add the six result tables, which follow from the stored ones, and publish all."""
    league, results = ReleasedLeague(store, tables), {}

    def write(name: str, df: DataFrame) -> DataFrame:
        results[name] = store.write(name, df)
        return store.load(name, results[name])

    write_results(league, write)
    return store.publish(tables | results, run)


def release_tables(spark: SparkSession, raw: RawTables, folder: str, run: str) -> int:
    """Compute all ten tables from ``raw`` and publish them in ``folder`` as one release; returns its number.

    ``run`` names the run. Started again after a stop, it publishes its release
    if it hadn't yet, and otherwise only returns the number.
    """
    ensure_checkpoint_dir(spark)
    store = ReleaseStore(spark, folder)
    if done := store.published(run):
        return done
    tables, referees = _write_seasons(store, raw)
    return _publish(store, tables | {"ref_write": store.write("ref_write", referees)}, run)


def append_season(spark: SparkSession, new_rows: RawTables, folder: str, season: int) -> int:
    """Bring the latest release in ``folder`` up to date with the raw rows of one season; returns the new release's number.

    ``new_rows`` holds all raw rows of the games and player seasons of
    ``season``, and no others. The result is what ``release_tables`` gives for
    the raw rows of all seasons. Whatever the release had of this season is
    replaced, so repeating an update, or correcting it later, never counts a row
    twice. Other seasons' folders are taken over as they are.
    """
    ensure_checkpoint_dir(spark)
    store = ReleaseStore(spark, folder)
    before = store.tables()
    written, referees = _write_seasons(store, new_rows)
    if strange := {part for table in written.values() for part in table.parts} - {str(season)}:
        raise ValueError(f"the new rows belong to {', '.join(sorted(strange))} and not only to {season}")
    tables = {name: before[name].without(str(season)).joined(table) for name, table in written.items()}
    # A referee keeps the smallest spelling, whichever season it comes from.
    spellings = store.load("ref_write", before["ref_write"]).unionByName(referees)
    referees = smallest_per_key(spellings, ["official_id"], ["first_name", "last_name"], nulls_last=True)
    return _publish(store, tables | {"ref_write": store.write("ref_write", referees)}, f"season {season}")


def release_counts(spark: SparkSession, folder: str, number: int | None = None) -> DataFrame:
    """(release, table_name, rows) of a release's ten tables, by default of the latest."""
    store = ReleaseStore(spark, folder)
    number = store.numbers()[-1] if number is None else number
    tables = store.tables(number)
    counts = [store.load(name, tables[name]).agg(F.count("*").alias("rows"))
              .select(F.lit(number).alias("release"), F.lit(name).alias("table_name"), "rows") for name in TABLES]
    found = counts[0]
    for other in counts[1:]:
        found = found.unionByName(other)
    return found
