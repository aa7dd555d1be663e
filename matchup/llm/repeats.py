"""Passages in which a few words repeat over and over, found in one walk along each text's diagonals.

Every word looks back to its latest earlier occurrence. The distance is a lag,
and each further word that looks back equally far makes the match on that
diagonal one word longer. A word with another lag, or none, ends it, and a match
that was long enough is a run.

Within one period a word may occur several times, as in "a b a c a b a c", and
then it doesn't look back a whole period. The walk is therefore repeated with
1, 2, 4 ... words taken together: such a factor occurs just once in a period of
at most its own length, so its lag is the period. Only factors that occur twice
can be part of a longer one that does. Ordinary text drops out after a few
rounds, and the time stays near n log n however often a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.words import parts

#: A run has so many words at least, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def find_runs(words: np.ndarray, texts: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start, then period, of several texts in a row.

    Equal numbers in ``words`` are equal words; ``texts`` numbers the text of
    each. ``least_periods`` is 4 at least, which makes every run's lag show.
    """
    number = np.zeros(len(words), np.int64)
    at = np.arange(len(words))
    key = words.astype(np.int64) * (int(texts.max(initial=0)) + 1) + texts
    found, width = [np.zeros((3, 0), np.int64)], 1
    while len(at):
        order = np.argsort(key, kind="stable")
        again = np.diff(key[order]) == 0
        later, earlier = order[1:][again], order[:-1][again]
        lag = np.zeros(len(at), np.int64)
        lag[later] = at[later] - at[earlier]

        # Shorter periods are found in an earlier round, longer ones in a later one.
        fits = np.flatnonzero((lag > width // 2) & (lag <= width))
        place, period = at[fits], lag[fits]
        first = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        matches, period = np.diff(first, append=len(fits)), period[first]
        length = matches + period + width - 1
        enough = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([place[first] - period, length, period])[:, enough])

        # Two neighbouring factors that both occur again make one of twice the width.
        repeated = np.zeros(len(at), bool)
        repeated[later] = repeated[earlier] = True
        number[:] = -1
        number[at[order]] = np.where(repeated[order], np.cumsum(np.append(0, ~again)), -1)
        at = at[repeated]
        at = at[at + width < len(words)]
        at = at[number[at + width] >= 0]
        key = number[at] * len(words) + number[at + width]
        width *= 2
    start, length, period = np.hstack(found)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in parts(whole, "text")):
        split = pc.ascii_split_whitespace(batch.column("text").fill_null(""))
        words = split.flatten()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        first = np.append(0, np.cumsum(real))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        words = words.filter(pa.array(real))
        texts = np.repeat(np.arange(len(split)), np.diff(first))
        start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), texts)

        # How many runs repeat a word: up by one after a run's first period, down again at its end.
        repeating = np.cumsum(np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1))
        kept = repeating[:len(words)] == 0
        ends = np.append(0, np.cumsum(kept))[first]
        short = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept))), " ")

        run_ends = np.searchsorted(start, first).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(start - first[texts[start]]), pa.array(length), pa.array(period)], names=_RUN.names)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(run_ends), runs), short],
                                         names=["doc_id", "runs", "collapsed"])


def collapse_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed), one row for each row of ``docs``, whatever other columns it has.

    A run is a stretch of words, cut at ASCII white space, in which words one
    period apart are equal and which no neighbour continues; the period is the
    smallest such distance. It has ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods at least. ``runs`` lists (start, length, period) in words, the first
    word being 0, by start, then period. ``collapsed`` has the text's words
    joined by single spaces, with only the first period of each run.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Rows
    that repeat an id, or have none, are treated one by one. Texts are searched
    whole; a task holds a few megabytes of text at once, or one longer text.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(_collapse, T.StructType([
        T.StructField("doc_id", source.schema["id"].dataType), T.StructField("runs", T.ArrayType(_RUN)),
        T.StructField("collapsed", T.StringType())]))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one with the smaller period.
    """
    found = collapse_repeats(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return found.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
