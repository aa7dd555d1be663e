"""Word hashes of whole texts, for one Arrow batch at a time.

Texts are UTF-8, in which every byte of a non-ASCII character is 0x80 or
more. A word class that takes all non-ASCII characters can therefore be
stated over bytes, and a batch is cut into words and hashed with a few numpy
passes over its bytes, without a Python object per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)

#: Words end at ASCII white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK + 256), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= CHUNK + 256:
            _powers[base] = table
    return table


class Words(NamedTuple):
    """Hashes of all words of a batch; text ``i`` has those from ``first[i]`` to ``first[i + 1]``.

    ``tails`` are hashes of the last bytes of each word, three at most.
    """

    hashes: np.ndarray
    first: np.ndarray
    tails: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return text, at - at[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, is_word: np.ndarray) -> Words:
    """Cut texts into lower-cased (A-Z only) words of the class ``is_word`` and hash each."""
    data, at = utf8(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    opens = ~inside[:-1]
    opens[at] = True
    starts = np.flatnonzero(inside[1:-1] & opens[:-1])
    opens = ~inside[1:]
    opens[at] = True
    ends = np.flatnonzero(inside[1:-1] & opens[1:]) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK)))
        a, b = starts[i], ends[j - 1]
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[a:b]] * _power_table(_BASE, b - a)[:b - a], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * _power_table(inverse, b - a)[starts[i:j] - a]
        i = j
    tails = np.zeros(len(starts), dtype=np.uint64)
    for k in range(1, 4):
        tails = mix(tails + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)], 0).astype(np.uint64))
    return Words(mix(hashes), np.searchsorted(starts, at), tails)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; fewer words, but not none, are one run."""
    length = min(length, len(words))
    if not length:
        return words
    found = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        found += words[k:len(words) - length + 1 + k] * np.uint64(2 * k + 1) * _STEP
        found = (found << np.uint64(7)) ^ (found >> np.uint64(57)) ^ found * np.uint64(3)
    return mix(found)


def parts(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> list[pa.RecordBatch]:
    """Cut a batch into consecutive parts with about ``most`` bytes of text, one row at least."""
    at = utf8(batch.column(column))[1]
    cuts = [0]
    while cuts[-1] < batch.num_rows:
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(at, at[cuts[-1]] + most, side="right")) - 1))
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
