"""Near-duplicate groups of documents, found by min-max hashing and confirmed on full shingle sets.

A document's set holds the hashes of its distinct runs of five words. Every
permutation of the hash space gives two signature values, the smallest and
the largest hash, so 64 permutations yield 128 values for the work of 64.
Bands of four values put documents into buckets; two documents whose sets
overlap by three quarters miss each other in all 32 bands about five times
in a million, and less often the more alike they are.

Buckets only propose. Members of a bucket gather under its smallest document
(its hub), and tasks compare the full sets of a hub's members in blocks of
bounded size, each with the hub in it. A task returns a spanning forest of the
links it found. In a large group of near copies that joins nearly all members,
so only the few still apart are then compared with members of other blocks.
Exact copies are folded into one representative beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.words import SPACED, hash_runs, hash_words, mix, parts
from matchup.operators.graph import connected_components
from matchup.session import join_path, materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: 4 MB.
FILTER_BITS = 1 << 25


def min_max_signature(shingles: np.ndarray, permutations: int) -> np.ndarray:
    """The smallest, then the largest shingle under each permutation."""
    factors = mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    signature = np.empty(2 * permutations, dtype=np.uint64)
    for k, factor in enumerate(factors):
        permuted = shingles * factor
        signature[k], signature[permutations + k] = permuted.min(), permuted.max()
    return signature


def _band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    bands = mix(signature).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys + bands[:, k])
    return keys


def _sketches(permutations: int, rows: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text")):
            found = hash_words(batch.column("text"), SPACED)
            n = np.zeros(batch.num_rows, np.int64)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            bands = []
            for i in range(batch.num_rows):
                shingles = np.unique(hash_runs(found.of(i), words))
                n[i] = len(shingles)
                if len(shingles):
                    sums[0, i] = shingles.sum(dtype=np.uint64)
                    sums[1, i] = mix(shingles).sum(dtype=np.uint64)
                    bands.append(_band_keys(min_max_signature(shingles, permutations), rows))
            ends = np.concatenate([[0], np.cumsum(n > 0)]) * (2 * permutations // rows)
            keys = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64)))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def spanning_links(sets: list[np.ndarray], first: int, percent: int) -> list[tuple[int, int]]:
    """Similar pairs (i, j) with j >= ``first`` and i < j that join what was apart so far.

    With ``first`` at 0 all pairs are compared; otherwise those between the
    sets before it and the rest. Two sets are similar when their shared
    elements are at least ``percent`` hundredths of their union.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(starts[-1], np.int8)
    parent = np.arange(len(sets))
    links = []
    for i in range(first or len(sets)):
        j = max(i + 1, first)
        if j >= len(sets):
            break
        marked[codes[starts[i]:starts[i + 1]]] = 1
        shared = np.add.reduceat(marked[codes[starts[j]:]], starts[j:-1] - starts[j], dtype=np.int64)
        marked[codes[starts[i]:starts[i + 1]]] = 0
        for k in j + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[j:] - shared)):
            if parent[i] != parent[k]:
                parent[parent == parent[k]] = parent[i]
                links.append((i, int(k)))
    return links


def _links(words: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in (part for whole in batches for part in parts(whole, "text")):
            found = hash_words(batch.column("text"), SPACED)
            keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "low", "high")), strict=True)
            for i, (key, second, doc) in enumerate(zip(keys, batch.column("second").to_pylist(),
                                                       batch.column("id"), strict=True)):
                if found.first[i] < found.first[i + 1]:
                    yield key, second, doc, np.unique(hash_runs(found.of(i), words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), members in groupby(rows(batches), key=itemgetter(0)):
            _, second, docs, sets = zip(*members, strict=True)
            first = 0 if low == high else len(second) - sum(second)
            if low != high and first in (0, len(second)):
                continue
            if links := spanning_links(list(sets), first, percent):
                yield pa.RecordBatch.from_arrays([pa.array([docs[p[k]].as_py() for p in links], type=docs[0].type)
                                                  for k in (0, 1)], names=["src", "dst"])
    return run


def probably_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows whose key is in ``wanted``, and few others, without moving any of them.

    A bitmap over hashes of the wanted keys goes to all tasks. Its size is
    fixed at ``FILTER_BITS``, so with very many keys it lets more others through.
    """
    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bitmaps = (wanted.select(place(wanted_key).alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits")))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(key)) == F.col("_bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def find_links(source: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(src, dst): links that join the similar documents of ``source`` (id, text) within each block.

    ``members`` (rep, hub, low, high, second) puts documents into blocks, each
    named by a hub and two numbers. If these differ, only documents with
    ``second`` are compared with those without.
    """
    id_type = source.schema["id"].dataType
    blocks = materialize(members.groupBy("rep").agg(F.collect_list(F.struct("hub", "low", "high", "second")).alias("blocks")), "blocks")
    return (probably_in(source, "id", blocks, "rep").join(blocks, F.col("id") == F.col("rep"))
            .select("id", "text", F.explode("blocks").alias("block")).select("id", "text", "block.*")
            .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high", "second")
            .mapInArrow(_links(words, percent), T.StructType([T.StructField("src", id_type), T.StructField("dst", id_type)])))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT, permutations: int = 64, band_rows: int = 4,
                    block: int = 256) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row for each row of ``docs``.

    ``component_id`` is the smallest id among the documents that a chain of
    similar documents reaches, and ``kept`` marks that document. A text of
    fewer than five words is one shingle; a null text or one without words
    has none and is similar to nothing, not even to another such text.

    Documents are known by their id: rows that repeat an id are one document
    with all their texts. A row without an id joins the component of its exact
    copies, if any, and is kept only if it has none with an id.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType
    sketches = materialize(source.mapInArrow(
        _sketches(permutations, band_rows, words),
        T.StructType([T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
                      T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
                      T.StructField("bands", T.ArrayType(T.LongType()))])), "sketches")

    same_set = ["n_shingles", "set_a", "set_b"]
    # Rows without an id count as copies, but can't stand for the others.
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*same_set)
                          .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                          .where("rep is not null"), "copies")
    banded = classes.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    members = materialize(banded.join(hubs, "band").select("hub", "rep").distinct(), "candidates")

    def blocks_of(rows: str) -> Column:
        return F.ceil(F.col(rows) / block).cast("int")

    sizes = members.groupBy("hub").agg(F.count("*").alias("n")).select("hub", blocks_of("n").alias("blocks"))
    own = F.pmod(F.hash("rep"), F.col("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    together = (members.join(sizes, "hub")
                .select("rep", "hub", F.explode(F.when(F.col("rep") == F.col("hub"), every).otherwise(F.array(own))).alias("low"))
                .select("*", F.col("low").alias("high"), F.lit(False).alias("second")))
    components = materialize(connected_components(None, find_links(source, together, words, percent)), "joined")

    # In groups of several blocks, what is outside the largest component so far meets all others.
    labelled = (members.join(sizes.where("blocks > 1"), "hub").join(components.withColumnRenamed("id", "rep"), "rep", "left")
                .select("hub", "rep", F.coalesce("component", "rep").alias("label")))
    apart = (labelled.groupBy("hub", "label").agg(F.count("*").alias("n"))
             .groupBy("hub").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all"))
             .select("hub", F.col("main.label").alias("main"), F.col("main.n").alias("inside"), (F.col("all") - F.col("main.n")).alias("outside"))
             .where("outside > 0").select("hub", "main", blocks_of("inside").alias("inside"), blocks_of("outside").alias("outside")))
    is_main = F.col("label") == F.col("main")
    own = F.when(is_main, F.col("outside") + F.pmod(F.hash("rep"), F.col("inside"))).otherwise(F.pmod(F.hash("rep"), F.col("outside")))
    partners = F.col("outside") + F.when(is_main, 0).otherwise(F.col("inside"))
    across = materialize(labelled.join(apart, "hub")
                         .select("rep", "hub", own.alias("own"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
                         .select("rep", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                                 (F.col("own") > F.col("other")).alias("second")), "apart")
    if not across.isEmpty():
        known = components.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        components = connected_components(None, known.unionByName(find_links(source, across, words, percent)))

    grouped = (classes.where("copies > 1").select(*same_set, "rep"))
    component = F.coalesce("component", "rep", "id")
    return (sketches.drop("bands").join(grouped, same_set, "left")
            .withColumn("at", F.coalesce("rep", "id"))
            .join(components.withColumnRenamed("id", "at"), "at", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component, set size and kept mark of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(join_path(data_dir, "documents.parquet")))
