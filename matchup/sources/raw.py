"""Raw league tables with declared schemas.

Columns are bound by name and cast to the declared type, so extra columns
are ignored and a file whose columns arrive in another order still reads
correctly. Parquet is the default format; CSV input is read as text and
cast with ``try_cast`` so that a stray value becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIDES = ("home", "away")


def _line_score_schema() -> list[tuple[str, str]]:
    cols = [("game_date_est", "timestamp"), ("game_sequence", "int"), ("game_id", "bigint")]
    for s in SIDES:
        cols += [
            (f"team_id_{s}", "bigint"),
            (f"team_abbreviation_{s}", "string"),
            (f"team_city_name_{s}", "string"),
            (f"team_nickname_{s}", "string"),
            (f"team_wins_losses_{s}", "string"),
        ]
        cols += [(f"pts_qtr{i}_{s}", "double") for i in range(1, 5)]
        cols += [(f"pts_ot{i}_{s}", "double") for i in range(1, 11)]
        cols += [(f"pts_{s}", "double")]
    return cols


BOX_MEASURES = (
    "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
)


def _game_schema() -> list[tuple[str, str]]:
    cols = [("season_id", "int"), ("game_id", "bigint"), ("game_date", "timestamp"),
            ("season_type", "string"), ("min", "int")]
    for s in SIDES:
        cols += [
            (f"team_id_{s}", "bigint"),
            (f"team_abbreviation_{s}", "string"),
            (f"team_name_{s}", "string"),
            (f"matchup_{s}", "string"),
            (f"wl_{s}", "string"),
        ]
        cols += [(f"{m}_{s}", "double") for m in BOX_MEASURES]
        cols += [(f"video_available_{s}", "int")]
    return cols


RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "line_score": _line_score_schema(),
    "game_summary": [
        ("game_date_est", "timestamp"), ("game_sequence", "int"), ("game_id", "bigint"),
        ("game_status_id", "int"), ("game_status_text", "string"), ("gamecode", "string"),
        ("home_team_id", "bigint"), ("visitor_team_id", "bigint"), ("season", "int"),
        ("live_period", "int"), ("live_pc_time", "string"),
        ("natl_tv_broadcaster_abbreviation", "string"), ("live_period_time_bcast", "string"),
        ("wh_status", "int"),
    ],
    "game": _game_schema(),
    "officials": [
        ("game_id", "bigint"), ("official_id", "bigint"), ("first_name", "string"),
        ("last_name", "string"), ("jersey_num", "double"),
    ],
    "all_seasons": [
        ("_c0", "bigint"), ("player_name", "string"), ("team_abbreviation", "string"),
        ("age", "double"), ("player_height", "double"), ("player_weight", "double"),
        ("college", "string"), ("country", "string"), ("draft_year", "string"),
        ("draft_round", "string"), ("draft_number", "string"), ("gp", "int"),
        ("pts", "double"), ("reb", "double"), ("ast", "double"), ("net_rating", "double"),
        ("oreb_pct", "double"), ("dreb_pct", "double"), ("usg_pct", "double"),
        ("ts_pct", "double"), ("ast_pct", "double"), ("season", "string"),
    ],
    "team": [
        ("id", "bigint"), ("full_name", "string"), ("abbreviation", "string"),
        ("nickname", "string"), ("city", "string"), ("state", "string"),
        ("year_founded", "double"),
    ],
}


def _bind(df: DataFrame, name: str, lenient: bool) -> DataFrame:
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if missing := [col for col, _ in RAW_SCHEMAS[name] if col not in present]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    exprs = []
    for col, typ in RAW_SCHEMAS[name]:
        c = F.col(f"`{col}`")
        if present[col] == typ:
            exprs.append(c)
        elif lenient and typ in ("int", "bigint"):
            # Whole numbers may be written with a decimal point, as 2005.0.
            exprs.append(c.try_cast("decimal(38,6)").try_cast(typ).alias(col))
        else:
            exprs.append((c.try_cast(typ) if lenient else c.cast(typ)).alias(col))
    return df.select(*exprs)


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet table and bind its columns by name to the declared types.

    A table that lacks a declared column is an error, which names them all.
    """
    return _bind(spark.read.parquet(path), name, lenient=False)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headed raw CSV file as text and cast it to the declared types."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return _bind(df, name, lenient=True)


class RawTables:
    """The raw tables of one data folder (``<folder>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        """The bound table; listed and bound once per instance, as every job reuses it."""
        if name not in self._tables:
            if self.fmt == "csv":
                self._tables[name] = read_raw_csv(self.spark, self.path(name), name)
            else:
                self._tables[name] = read_raw(self.spark, self.path(name), name)
        return self._tables[name]

    @property
    def line_score(self) -> DataFrame:
        return self.table("line_score")

    @property
    def game_summary(self) -> DataFrame:
        return self.table("game_summary")

    @property
    def game(self) -> DataFrame:
        return self.table("game")

    @property
    def officials(self) -> DataFrame:
        return self.table("officials")

    @property
    def all_seasons(self) -> DataFrame:
        return self.table("all_seasons")

    @property
    def team(self) -> DataFrame:
        return self.table("team")


class GivenTables(RawTables):
    """Raw tables handed over as DataFrames, by name, such as the rows of one season."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._tables = {name: _bind(df, name, lenient=False) for name, df in tables.items()}
