"""Scores of texts under a hashed maximum-entropy language model with class-factored softmax.

The probability of a word is that of its class, given the words before it,
times that of the word in its class, given the same. A class holds the words
with the same last letters. Class probabilities are a softmax over hashed
features of the context: the last word, the last two together, the one before
the last alone (a skip), and the classes of both.

Within a class, words are the leaves of a binary tree that follows the bits of
their hashes. At every fork the features of the context shift the odds from
those that the words' counts give, so a context without weights leaves each word
its smoothed share of the class. The few words of one leaf share it by their
counts. This takes a few steps per word, however many words a class has.

Counts are a distributed aggregate. Frequent words, which by their share of
all tokens can't be many, go to the tasks with their counts; texts are joined
with the counts of all others. The softmax learns from all training texts, in
rounds: tasks take gradient steps on their own part of them, and their weights
are averaged in a tree, so that no task reads those of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.language import held_out
from matchup.llm.words import SPACED, Words, hash_words, mix, parts
from matchup.session import join_path, materialize

CLASSES = 32
FEATURES = 8192
#: Forks between a class and a leaf, leaves of a class, and bits of the number of weights for all forks.
DEPTH = 10
LEAVES = 1 << DEPTH
FORK_BITS = 18
#: How often the tasks go through their texts and average, and how many weight tables one task averages, about.
ROUNDS = 4
FAN_IN = 16
#: A frequent word has at least one in so many of all tokens; there are no more such words than this.
FREQUENT = 1 << 16
SLOTS = 1 << 20

_WEIGHTS = "name string, weights binary, uses binary"
END_WORD = np.uint64(0x0123456789ABCDEF)


class Tokens(NamedTuple):
    """All tokens of a batch, every text's words followed by an end token, with their classes."""

    words: np.ndarray
    kinds: np.ndarray
    first: np.ndarray


def tokenise(texts: pa.Array) -> Tokens:
    """Tokens of the texts; class 0 is the end's alone."""
    found: Words = hash_words(texts, SPACED)
    ends = found.first[1:] + np.arange(len(texts))
    words = np.full(len(found.hashes) + len(texts), END_WORD)
    kinds = np.zeros(len(words), np.int64)
    inner = np.ones(len(words), bool)
    inner[ends] = False
    words[inner] = found.hashes
    kinds[inner] = 1 + found.tails % np.uint64(CLASSES - 1)
    return Tokens(words, kinds, np.concatenate([[0], ends + 1]))


def context_features(tokens: Tokens) -> np.ndarray:
    """Rows of the weight table that apply at each token (features by tokens)."""
    one = np.concatenate([[END_WORD], tokens.words[:-1]])
    kind = np.concatenate([[0], tokens.kinds[:-1]])
    two, kind_two = np.concatenate([[END_WORD], one[:-1]]), np.concatenate([[0], kind[:-1]])
    starts = tokens.first[:-1]
    # An end token stands before each text; what is before that is not looked at.
    second = (starts + 1)[starts + 1 < len(one)]
    two[starts], kind_two[starts], two[second], kind_two[second] = END_WORD, 0, END_WORD, 0
    pairs = CLASSES * CLASSES
    hashed = [one, two + np.uint64(1), one * np.uint64(3) + two]
    return np.stack([kind * CLASSES + kind_two, *(pairs + (mix(x) % np.uint64(FEATURES)).astype(np.int64) for x in hashed)])


def class_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features[0]]
    for row in features[1:]:
        scores += weights[row]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class Forks(NamedTuple):
    """The forks on the way to each token (depth by tokens), which side it takes there, and the weights that apply."""

    nodes: np.ndarray
    sides: np.ndarray
    slots: np.ndarray


def word_leaves(words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return kinds * LEAVES + (words >> np.uint64(64 - DEPTH)).astype(np.int64)


def find_forks(leaves: np.ndarray, features: np.ndarray) -> Forks:
    depth = np.arange(DEPTH)[:, None]
    kind, leaf = leaves // LEAVES, leaves % LEAVES
    nodes = kind * LEAVES + (1 << depth) + (leaf >> (DEPTH - depth))
    keys = features.astype(np.uint32)[:, None] * np.uint32(CLASSES * LEAVES) + nodes.astype(np.uint32)
    return Forks(nodes, leaf >> (DEPTH - 1 - depth) & 1, (keys * np.uint32(2654435761)) >> np.uint32(32 - FORK_BITS))


def fork_odds(sizes: np.ndarray) -> np.ndarray:
    """Log odds of the second side at every fork, from the sizes of all leaves."""
    heap = np.concatenate([np.zeros((CLASSES, LEAVES)), sizes.reshape(CLASSES, LEAVES)], axis=1)
    for node in range(LEAVES - 1, 0, -1):
        heap[:, node] = heap[:, 2 * node] + heap[:, 2 * node + 1]
    sides = np.log(np.maximum(heap, 1e-12))
    return (sides[:, 1::2] - sides[:, ::2]).clip(-40, 40).astype(np.float32).ravel()


def second_side(weights: np.ndarray, odds: np.ndarray, forks: Forks) -> np.ndarray:
    """Probability of the second side at each fork."""
    return 1 / (1 + np.exp(-odds[forks.nodes] - weights[forks.slots].sum(axis=0)))


def _gradient_steps(shared, step: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, inner, odds = shared.value
        weights, inner = weights.copy(), inner.copy()
        # A row counts once without any use, so that one that nobody used keeps its weights.
        uses, inner_uses = np.ones(len(weights)), np.ones(len(inner))
        for batch in (part for whole in batches for part in parts(whole, "text", 1 << 18)):
            tokens = tokenise(batch.column("text"))
            features, leaves = context_features(tokens), word_leaves(tokens.words, tokens.kinds)
            for at in range(0, len(tokens.words), 4096):
                rows, kinds = features[:, at:at + 4096], tokens.kinds[at:at + 4096]
                slope = -np.exp(class_log_probabilities(weights, rows))
                slope[np.arange(len(kinds)), kinds] += 1
                # Numbers this short are sorted by their digits, which is several times faster.
                for row in rows.astype(np.uint16):
                    order = np.argsort(row, kind="stable")
                    ranked = row[order]
                    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
                    used, times = ranked[first], np.diff(np.append(first, len(row)))[:, None].astype(np.float32)
                    # A row that applies often moves by about its mean gradient, a rare one by less.
                    weights[used] += np.add.reduceat(slope[order], first, axis=0) * (np.float32(step) / (times + 10))
                    uses[used] += times[:, 0]
                forks = find_forks(leaves[at:at + 4096], rows)
                slope = np.broadcast_to(forks.sides - second_side(inner, odds, forks), forks.slots.shape).ravel()
                slots = forks.slots.ravel()
                times = np.bincount(slots, minlength=len(inner))
                inner += step * np.bincount(slots, slope, minlength=len(inner)) / (times + 10)
                inner_uses += times
        yield _packed("classes", weights, uses)
        yield _packed("forks", inner, inner_uses)
    return run


def _packed(name: str, weights: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([weights.astype(np.float32).tobytes()], pa.binary()), pa.array([uses.tobytes()], pa.binary())],
                                      names=["name", "weights", "uses"])


def _mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of weight tables of one name, row by row, each counting by how often it used the row."""
    found: dict[str, tuple] = {}
    for batch in batches:
        for name, weights, n in zip(batch.column("name").to_pylist(), batch.column("weights"), batch.column("uses"), strict=True):
            total, uses = found.get(name, (0.0, 0.0))
            n = np.frombuffer(n.as_buffer())
            found[name] = total + np.frombuffer(weights.as_buffer(), np.float32).reshape(len(n), -1) * n[:, None], uses + n
    for name, (total, uses) in found.items():
        yield _packed(name, total / uses[:, None], uses)


def train_weights(texts: DataFrame, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the classes (context features by classes) and of the forks, learnt from all of the texts."""
    spark = texts.sparkSession
    weights, inner = np.zeros((CLASSES * CLASSES + FEATURES, CLASSES), np.float32), np.zeros(1 << FORK_BITS, np.float32)
    tasks = texts.rdd.getNumPartitions()
    for turn in range(ROUNDS):
        steps = _gradient_steps(spark.sparkContext.broadcast((weights, inner, odds)), 1.0 / (1 + turn))
        found, tables = texts.select("text").mapInArrow(steps, _WEIGHTS), tasks
        while tables > 1:
            tables = -(-tables // FAN_IN)
            found = found.repartition(tables).mapInArrow(_mean_weights, _WEIGHTS)
        mean = {r["name"]: np.frombuffer(r["weights"], np.float32) for r in found.select("name", "weights").collect()}
        if not mean:
            break
        weights, inner = mean["classes"].reshape(weights.shape), mean["forks"]
    return weights, inner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(words: list[np.ndarray], kinds: list[np.ndarray], counts: list[np.ndarray]):
        found, first, where = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        return found, np.concatenate(kinds)[first], np.bincount(where, np.concatenate(counts), minlength=len(found)).astype(np.int64)

    held: list[tuple] = []
    for batch in (part for whole in batches for part in parts(whole, "text")):
        tokens = tokenise(batch.column("text"))
        held.append(summed([tokens.words], [tokens.kinds], [np.ones(len(tokens.words))]))
        if sum(len(x[0]) for x in held) > 4_000_000:
            yield _counted(summed(*map(list, zip(*held, strict=True))))
            held = []
    if held:
        yield _counted(summed(*map(list, zip(*held, strict=True))))


def _counted(found: tuple) -> pa.RecordBatch:
    words, kinds, n = found
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds.astype(np.int32)), pa.array(n)], names=["word", "kind", "n"])


class Frequent(NamedTuple):
    """Counts of frequent words in a table with one word per slot; words that lose their slot count as rare."""

    words: np.ndarray
    counts: np.ndarray


def _frequent(words: np.ndarray, counts: np.ndarray) -> Frequent:
    order = np.argsort(counts, kind="stable")
    table = Frequent(np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64))
    slots = (words[order] % np.uint64(SLOTS)).astype(np.int64)
    table.words[slots], table.counts[slots] = words[order], counts[order]
    return table


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, inner, odds, leaf_shares, class_sizes, frequent = shared.value
        for batch in (part for whole in batches for part in parts(whole, "text", 1 << 20)):
            tokens = tokenise(batch.column("text"))
            features, leaves = context_features(tokens), word_leaves(tokens.words, tokens.kinds)
            chosen = np.concatenate([class_log_probabilities(weights, features[:, at:at + 8192])[np.arange(len(kinds)), kinds]
                                     for at in range(0, len(tokens.words), 8192) for kinds in [tokens.kinds[at:at + 8192]]])
            context = chosen / np.log(10) - class_sizes[tokens.kinds]
            # What the context adds to a word's share of its class. It holds for known words; others have no leaf.
            within = -leaf_shares[leaves]
            for at in range(0, len(leaves), 8192):
                forks = find_forks(leaves[at:at + 8192], features[:, at:at + 8192])
                second = second_side(inner, odds, forks)
                within[at:at + 8192] += np.log10(np.maximum(np.where(forks.sides == 1, second, 1 - second), 1e-20)).sum(axis=0)
            slots = (tokens.words % np.uint64(SLOTS)).astype(np.int64)
            common = frequent.words[slots] == tokens.words
            counts = np.where(common, frequent.counts[slots], 0)
            first = tokens.first[:-1]
            rare = np.flatnonzero(~common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("held_out"), pa.array(np.diff(tokens.first)),
                 pa.array(np.add.reduceat(common, first, dtype=np.int64)),
                 pa.array(np.add.reduceat(np.where(common, np.log10(counts + 0.5), 0.0), first)), pa.array(np.add.reduceat(context + np.where(common, within, 0.0), first)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, tokens.first).astype(np.int32)), pa.StructArray.from_arrays(
                     [pa.array(tokens.words[rare].view(np.int64)), pa.array(within[rare].astype(np.float32))], ["word", "within"]))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_common", "common", "context", "rare"])
    return run


def score_texts(docs: DataFrame, held: str = "held_out", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row for each row of ``docs``.

    The model learns from the rows whose column ``held`` is false. Both scores
    are log10 probabilities of the text with its end: ``base_score`` takes
    each word by its own smoothed frequency, ``score`` is the model's. A null text
    counts as empty and has the end token alone.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(held), F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    training = source.where(~F.col("held_out")).select("text")
    counts = materialize(training.mapInArrow(_count, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "counts")
    leaves = (counts.groupBy("kind", F.shiftrightunsigned("word", 64 - DEPTH).cast("int").alias("leaf"))
              .agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas())
    leaf_sizes = np.zeros(CLASSES * LEAVES)
    leaf_sizes[leaves["kind"] * LEAVES + leaves["leaf"]] = leaves["tokens"] + 0.5 * leaves["words"]
    odds = fork_odds(leaf_sizes)
    of_class = np.repeat(leaf_sizes.reshape(CLASSES, LEAVES).sum(axis=1), LEAVES)
    leaf_shares = np.log10(np.where(leaf_sizes > 0, leaf_sizes / np.maximum(of_class, 1e-12), 1.0))
    sizes = leaves.groupby("kind", as_index=False)[["tokens", "words"]].sum()
    total, distinct = int(sizes["tokens"].sum()), int(sizes["words"].sum())
    # Each class has room for one unseen word.
    class_sizes = np.full(CLASSES, np.log10(0.5))
    class_sizes[sizes["kind"]] = np.log10(sizes["tokens"] + 0.5 * (sizes["words"] + 1))
    common = counts.where(F.col("n") * FREQUENT >= total).select("word", "n").toArrow()
    frequent = _frequent(common["word"].to_numpy().view(np.uint64), common["n"].to_numpy())
    shared = spark.sparkContext.broadcast((*train_weights(training, odds), odds, leaf_shares, class_sizes, frequent))

    # Stored, so that a row keeps its number however often it is read.
    scored = materialize(source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_score(shared), T.StructType([
        T.StructField("row", T.LongType()), T.StructField("doc_id", source.schema["id"].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_common", T.LongType()), T.StructField("common", T.DoubleType()),
        T.StructField("context", T.DoubleType()), T.StructField("rare", T.ArrayType(T.StructType([
            T.StructField("word", T.LongType()), T.StructField("within", T.FloatType())])))])), "scored")
    rare = (scored.select("row", F.inline("rare")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.when(F.col("n").isNotNull(), F.col("within"))).alias("within"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("uncommon")))
    own = F.col("common") + F.coalesce("uncommon", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (own - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
                    (own + F.col("context") + F.coalesce("within", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from four of five folds."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet"))
    return score_texts(docs.select("doc_id", "text", held_out("doc_id", 5, 1).alias("held_out")))
