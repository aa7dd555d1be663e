"""Column expressions over long arrays and texts that take time in proportion to their length.

Appending to an array copies it, and a substring is looked for from the
text's start. Doing either once for every element of an array takes time with
the square of its length, so both are done here in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are appended to one array, and characters that are searched for the start of a substring.
BLOCK = 128
CHUNK_CHARS = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (array<bigint>) all those before it, combined from 0; and last, all of them.

    ``combine`` must be associative, with 0 changing nothing: a sum, or the greatest of numbers from 0 up.
    """
    def short(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, combine(done[F.size(done) - 1], x)))

    def joined(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(whole) / BLOCK).cast("int"))
        return let(F.transform(starts, lambda i: short(F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)))), lambda blocks: let(
            short(F.transform(blocks, lambda x: x[F.size(x) - 1])), lambda before: F.flatten(F.transform(
                blocks, lambda x, i: F.transform(F.slice(x, F.lit(1), F.least(F.size(x), F.lit(BLOCK))), lambda y: combine(before[i], y))))))
    return let(values, joined)


def substrings(text: Column, spans: Column) -> Column:
    """The stretches ``spans`` (start, length; characters from 0) of ``text``."""
    def cut(chunks: Column, x: Column) -> Column:
        first = F.floor(x["start"] / CHUNK_CHARS).cast("int")
        last = F.floor((x["start"] + x["length"]) / CHUNK_CHARS).cast("int")
        return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""),
                           (x["start"] - first * CHUNK_CHARS + 1).cast("int"), x["length"].cast("int"))
    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0)),
               lambda chunks: F.transform(spans, lambda x: cut(chunks, x)))
