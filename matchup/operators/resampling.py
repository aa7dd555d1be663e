"""Intervals for differences between shares, over all resamples of the events they count."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Resamples for each interval. Its ends then lie within half a percent of the wanted shares.
DRAWS = 4000


def share_difference_interval(kinds: Sequence[tuple[int, int]], own: str, whole: str, events: Column, seed: Column,
                              draws: int = DRAWS) -> Column:
    """(lower, upper): the middle 95% of a part's success share minus the whole's when events are drawn anew.

    An event of each kind (trials, successes) adds that much; the columns ``own``
    and ``whole`` hold arrays of how many events of each kind the part and the
    whole have, out of ``events`` altogether. As many events are drawn with
    replacement. Draws without any of the part's trials don't count. Equal
    counts and ``seed`` give equal intervals, whatever the order of rows.
    """
    trials, successes = np.array(kinds).T

    @F.pandas_udf("lower double, upper double")
    def interval(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for own_counts, whole_counts, total, seeds in parts:
            ends = []
            for part, every, n, start in zip(own_counts, whole_counts, total, seeds, strict=True):
                counts = np.concatenate([part, np.subtract(every, part)])
                dice = np.random.default_rng(start % (1 << 63))
                drawn = dice.multinomial(n, np.append(counts, n - counts.sum()) / n, draws)
                drawn = drawn[drawn[:, :len(part)] @ trials > 0]
                inside = drawn[:, :len(part)]
                both = inside + drawn[:, len(part):-1]
                difference = inside @ successes / (inside @ trials) - both @ successes / (both @ trials)
                # Rounded, as equal differences of other shares may differ in the last digit.
                ends.append(np.quantile(np.round(difference, 12), [0.025, 0.975], method="inverted_cdf"))
            yield pd.DataFrame(np.array(ends).reshape(-1, 2), columns=["lower", "upper"])
    return interval(F.col(own), F.col(whole), events, seed)
