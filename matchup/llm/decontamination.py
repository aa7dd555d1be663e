"""Benchmark passages inside documents, found by a prefix-filtered join of word windows.

A benchmark item is cut into windows of ten consecutive words. A window can
only occur where its rarest word does, so that one word is the whole prefix
needed to find it. Documents are probed for these rare words alone; a hit is
kept if the window fits between the document's ends at that position, and is
then compared word by word.

How rare a word is comes from counts over all documents, kept in a table of
fixed size whatever the corpus holds. Items go to the tasks in blocks of
bounded size; a benchmark of more than one block takes one pass for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.words import ALPHANUMERIC, hash_words, parts
from matchup.session import join_path, materialize

WINDOW_WORDS = 10
COUNTERS = 1 << 16
#: Words of benchmark text that tasks hold at once.
BLOCK_WORDS = 2_000_000

_RANGE = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in (part for whole in batches for part in parts(whole, "text")):
        counts += np.bincount(hash_words(batch.column("text"), ALPHANUMERIC).hashes % np.uint64(COUNTERS), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """Occurrences of words in all texts, summed by word hash into ``COUNTERS`` counters."""
    counted = (texts.select("text").mapInArrow(_count_words, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    frequencies = np.zeros(COUNTERS, np.int64)
    frequencies[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return frequencies


class WindowIndex(NamedTuple):
    """The windows of some items, in the order of their rarest words."""

    words: np.ndarray      # all words of the items, one item after the other
    item: np.ndarray       # per window: which item it is from
    at: np.ndarray         # per window: its first word in ``words``
    length: np.ndarray
    offset: np.ndarray     # per window: where in it the rarest word stands
    rare: np.ndarray       # the distinct rarest words, sorted
    first: np.ndarray      # per distinct rarest word: its first window; one more at the end
    seen: np.ndarray       # which counters hold a rarest word


def index_windows(texts: pa.Array | pa.ChunkedArray, frequencies: np.ndarray, size: int) -> WindowIndex:
    found = hash_words(texts, ALPHANUMERIC)
    n = np.diff(found.first)
    windows = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    item = np.repeat(np.arange(len(n)), windows)
    at = found.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(n, size)[item]
    rarity = frequencies[found.hashes % np.uint64(COUNTERS)]
    offset = np.zeros(len(item), np.int64)
    for k in range(1, size):
        inside = np.flatnonzero(k < length)
        a, b = at[inside] + offset[inside], at[inside] + k
        # Equal counters are told apart by the hash, so that equal windows agree on their word.
        rarer = (rarity[b] < rarity[a]) | (rarity[b] == rarity[a]) & (found.hashes[b] < found.hashes[a])
        offset[inside[rarer]] = k
    words = found.hashes[at + offset]
    order = np.argsort(words, kind="stable")
    rare, first = np.unique(words[order], return_index=True)
    seen = np.zeros(COUNTERS, bool)
    seen[rare % np.uint64(COUNTERS)] = True
    return WindowIndex(found.hashes, item[order], at[order], length[order], offset[order], rare,
                       np.append(first, len(order)), seen)


def find_windows(words: np.ndarray, first: np.ndarray, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``words``, window) of every occurrence that lies inside one text."""
    near = np.flatnonzero(index.seen[words % np.uint64(COUNTERS)])
    if not len(near) or not len(index.rare):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    which = np.minimum(np.searchsorted(index.rare, words[near]), len(index.rare) - 1)
    hit = index.rare[which] == words[near]
    near, which = near[hit], which[hit]
    text = np.searchsorted(first, near, side="right") - 1
    times = index.first[which + 1] - index.first[which]
    window = np.repeat(index.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
    start = np.repeat(near, times) - index.offset[window]
    fits = (start >= np.repeat(first[text], times)) & (start + index.length[window] <= np.repeat(first[text + 1], times))
    start, window = start[fits], window[fits]
    for k in range(int(index.length.max())):
        inside = k < index.length[window]
        last = np.where(inside, k, 0)
        same = words[start + last] == index.words[index.at[window] + last]
        start, window = start[same], window[same]
    return start, window


def _probe(shared, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = shared.value
        for batch in (part for whole in batches for part in parts(whole, "text")):
            words, first, _ = hash_words(batch.column("text"), ALPHANUMERIC)
            start, window = find_windows(words, first, index)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + index.length[window], -1)
            items = [set(x) for x in batch.column("items").to_pylist()]
            for i, earlier in enumerate(batch.column("hits").to_pylist()):
                for x in earlier:
                    edges[first[i] + x["start"]] += 1
                    edges[first[i] + x["end"]] -= 1
            for i, item in set(zip((np.searchsorted(first, start, side="right") - 1).tolist(),
                                   index.item[window].tolist(), strict=True)):
                items[i].add(item_ids[item])
            covered = np.cumsum(edges[:-1]) > 0
            before = np.concatenate([[False], covered[:-1]])
            before[first[:-1][first[:-1] < len(words)]] = False
            opens = np.flatnonzero(covered & ~before)
            after = np.concatenate([covered[1:], [False]])
            after[first[1:][first[1:] > 0] - 1] = False
            closes = np.flatnonzero(covered & ~after) + 1
            text = np.searchsorted(first, opens, side="right") - 1
            hits = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(opens, first).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(opens - first[text]), pa.array(closes - first[text])], ["start", "end"]))
            columns = {"id": batch.column("id"), "n_words": pa.array(np.diff(first)), "hits": hits,
                       "items": pa.array([sorted(x) for x in items], type=batch.schema.field("items").type)}
            if keep_text:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(columns)
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of ``docs``.

    ``hits`` are the ranges of words (from 0, end exclusive) that lie in an
    occurrence of a benchmark window, touching ranges joined; ``items`` are
    the ids whose windows occur, in order. An item with fewer words than a
    window is one window; null texts and items without an id or words match
    nothing, and neither does a text without words.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    frequencies = word_frequencies(found)
    # A word takes two characters with the space after it, so this overestimates.
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // block_words) + 1
    item_type, id_type = items.schema["item"].dataType, found.schema["id"].dataType
    found = found.select("*", F.array().cast(_RANGE).alias("hits"), F.array().cast(T.ArrayType(item_type)).alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast((index_windows(own["text"], frequencies, window), own["item"].to_pylist()))
        last = block == blocks - 1
        fields = [T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("hits", _RANGE),
                  T.StructField("items", T.ArrayType(item_type)), T.StructField("text", T.StringType())]
        found = found.select("id", "text", "hits", "items").mapInArrow(_probe(shared, not last), T.StructType(fields[:4 + (not last)]))
        found = found if last else materialize(found, "probed")
    return found.withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    found = find_contamination(spark.read.parquet(join_path(data_dir, "documents.parquet")),
                               spark.read.parquet(join_path(data_dir, "benchmark.parquet")))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return (found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
