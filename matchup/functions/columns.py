"""Column expressions: keys, outcome flags, records and rates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def roster_key(code, season) -> Column:
    """A roster is one team code in one season: the code immediately followed by the season."""
    return F.concat_ws("", _c(code), _c(season).cast("string"))


def season_start(label) -> Column:
    """First four characters of a season label such as ``1996-97``."""
    return F.substring(_c(label), 1, 4)


def org_of(roster) -> Column:
    """The team code of a roster key: its first three characters."""
    return F.substring(_c(roster), 1, 3)


def full_name(first, last) -> Column:
    """First and last name joined by one space; a null part is left out with its space."""
    return F.concat_ws(" ", _c(first), _c(last))


def outcome_label(home_pts, away_pts) -> Column:
    """``'H'`` for a home win, ``'A'`` for an away win, ``''`` for a tie."""
    h, a = _c(home_pts), _c(away_pts)
    return F.when(h > a, F.lit("H")).when(h < a, F.lit("A")).otherwise(F.lit(""))


def home_flag(result) -> Column:
    """1 for a home win, 0 for a home loss, null for a tie."""
    r = _c(result)
    return F.when(r == "H", F.lit(1)).when(r == "A", F.lit(0))


def away_flag(result) -> Column:
    """1 for an away win, 0 for an away loss, null for a tie."""
    r = _c(result)
    return F.when(r == "A", F.lit(1)).when(r == "H", F.lit(0))


def record_label(wins, losses) -> Column:
    """A win-loss record such as ``'12 - 7'``; a null part is left out."""
    return F.concat_ws(" - ", _c(wins).cast("bigint").cast("string"),
                       _c(losses).cast("bigint").cast("string"))


def paired_record(conditional, baseline) -> Column:
    """Two records side by side: ``'2 - 0 ||| 2 - 1'``."""
    return F.concat_ws(" ||| ", _c(conditional), _c(baseline))


def rate(numerator, denominator) -> Column:
    """Division that gives null instead of failing when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def is_blank(col, numeric: bool = True) -> Column:
    """Null, or (for a floating column) NaN."""
    c = _c(col)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()
