"""How surprising many measured differences are, taken one by one and all together."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup.operators.prefix import running_minimum, running_total
from matchup.session import materialize


def two_sided_p(z: str) -> Column:
    """The probability that a standard normal value is at least as far from 0 as ``z``; null for null."""
    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.abs().map(lambda value: math.erfc(value / math.sqrt(2)))
    return F.when(F.col(z).isNotNull(), tail(F.col(z)))


def false_discovery(tests: DataFrame, p_value: str = "p_value", out: str = "q_value") -> DataFrame:
    """Add ``out``: the share of false finds among all rows whose p-value is as low as this row's, at most.

    That is the smallest p * m / rank over all p-values from the row's own on,
    where m counts the tests and rank those with a p-value up to p. Rows without
    a p-value are no tests and have none. Ranks and minima are taken slice by
    slice over the different p-values, so no task holds them all.
    """
    tests = materialize(tests, "tests")
    values = tests.where(F.col(p_value).isNotNull()).groupBy(F.col(p_value).alias("_p")).agg(F.count("*").alias("_n"))
    m = tests.where(F.col(p_value).isNotNull()).count()
    ranked = running_total(values, [], ["_p"], "_n", out="_rank")
    ranked = ranked.select((-F.col("_p")).alias("_down"), (F.col("_p") * m / F.col("_rank")).alias("_share"))
    lowest = running_minimum(ranked, [], ["_down"], "_share", out=out).select((-F.col("_down")).alias(p_value), out)
    return tests.join(lowest, p_value, "left").select(*tests.columns, out)
