"""Two-sided events: one row per side, and an additive summary over sides.

A game row carries every measure twice (``*_home`` and ``*_away``). Instead of
aggregating each side separately and joining the results, the rows are
unpivoted once into (side, own measures, opponent measures) and summarized in
a single aggregate: one scan and one exchange per summary, whatever the keys.

The summary is additive: per measure it keeps a sum and a non-null count, so
means at any coarser grain are exact re-aggregations of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup.session import materialize, with_numbers


def unpivot_sides(games: DataFrame, columns: Mapping[str, tuple[str, str]],
                  carry: Sequence[str] = (), side_col: str = "side") -> DataFrame:
    """One row per game and side.

    ``columns`` maps an output name to the (home view, away view) pair of
    input columns; for an opponent measure the pair is simply swapped.
    ``carry`` columns are copied to both rows.
    """
    def side(label: str, pick: int) -> Column:
        return F.struct(
            F.lit(label).alias(side_col),
            *[F.col(pair[pick]).alias(name) for name, pair in columns.items()],
            *[F.col(c).alias(c) for c in carry],
        )

    return games.select(F.inline(F.array(side("home", 0), side("away", 1))))


def additive_summary(rows: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     outcome: str = "result", side_col: str = "side") -> DataFrame:
    """Summarize side rows per ``keys``.

    Output per group: ``games``, ``homecount``, ``awaycount``; for each measure
    ``m``: ``s_m`` (sum, null when all values are null) and ``n_m`` (non-null
    count); for the 1/0/null ``outcome``: ``wins``, ``losses`` and ``decided``.
    """
    o = F.col(outcome)
    aggs = [
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col(side_col) == "home", 1)).alias("homecount"),
        F.count(F.when(F.col(side_col) == "away", 1)).alias("awaycount"),
        F.count(F.when(o == 1, 1)).alias("wins"),
        F.count(F.when(o == 0, 1)).alias("losses"),
        F.count(o).alias("decided"),
    ]
    for m in measures:
        aggs += [F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"n_{m}")]
    return rows.groupBy(*keys).agg(*aggs)


def summary_columns(measures: Sequence[str]) -> list[str]:
    """The additive columns of a summary built by ``additive_summary``."""
    cols = ["games", "homecount", "awaycount", "wins", "losses", "decided"]
    for m in measures:
        cols += [f"s_{m}", f"n_{m}"]
    return cols


def roll_up(summary: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Re-aggregate an additive summary at a coarser grain (sums of sums and counts)."""
    return summary.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in summary_columns(measures)]
    )


def attribute(summary: DataFrame, bridge: DataFrame, on: str, near: str | None = None) -> DataFrame:
    """Copy each group's summary to every member listed for it in ``bridge``.

    The summary is aggregated before the fan-out, so the join multiplies
    summary rows (one per group), never event rows.

    With ``near``, rows are first brought together by this column, each with the
    list of its group's members, and only then copied. Grouping the copies by
    ``near`` and other columns moves none of them again. A group's members have
    to fit in one row, as those of a roster do.
    """
    if near is None:
        return summary.join(bridge, on=on, how="inner")
    columns = [c for c in bridge.columns if c != on]
    members = bridge.groupBy(on).agg(F.collect_list(F.struct(*columns)).alias("_members")).select(
        on, *(F.col("_members")[c].alias(f"_{i}") for i, c in enumerate(columns)))
    lists = [F.col(f"_{i}") for i in range(len(columns))]
    # Counts beside counts and sums beside sums take less room when a row is compressed.
    alike = [c for c, _ in sorted(summary.dtypes, key=lambda column: column[1])]
    # The copies take many times the room of the rows moved, so these aren't merged into fewer tasks.
    parts = int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = summary.join(members, on=on, how="inner").select(*alike, *lists).repartition(parts, near)
    return moved.select(*summary.columns, F.inline(F.arrays_zip(*lists)).alias(*columns))


def numbered(bridge: DataFrame, member: str, number: str = "member") -> tuple[DataFrame, DataFrame]:
    """``bridge`` with a number in place of each ``member``, and the table (number, member) to name them again.

    ``attribute`` moves every group's members once for each of its summary rows.
    As numbers they take a fraction of the room that names do. A null member has a number too.
    """
    bridge = materialize(bridge, "members")
    names = materialize(with_numbers(bridge.select(member).distinct(), number), "names")
    same = bridge[member].eqNullSafe(names[member])
    return bridge.join(names, same).select(number, *(bridge[c] for c in bridge.columns if c != member)), names
