"""Approximate nearest neighbours by learned partitions.

On a bounded sample of the vectors, the graph of nearest neighbours is cut into
parts of equal size with few edges between them. A small classifier learns from
this which part a vector belongs to, and every vector of the table goes into its
most probable part. A second one learns in which parts a query's neighbours lie.
It sends each query to its most probable parts, as many as it takes to expect the
asked share of neighbours there, and all vectors of those parts are compared
with the query exactly.

How many parts that takes depends on the data: a few where vectors form groups,
more than half of them where they spread evenly. Parts are stored and searched in
blocks of bounded size, however many vectors one part has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchup.session import join_path, materialize

#: Share of the true neighbours that the parts of a query are expected to hold.
RECALL = 0.95
MOST_PARTS = 256
#: The classifiers are fitted on so many vectors for each part, at most.
SAMPLE_PER_PART = 128
#: Edges from each vector in the graph of the sample.
EDGES = 10
#: Vectors of the sample that a classifier's error is computed for at once.
BLOCK_SAMPLE = 2048
#: Vectors, and queries, that are compared at once.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 65536


class Router(NamedTuple):
    """Weights of two softmax classifiers over the parts: where a vector belongs, and where its neighbours are."""

    belongs: np.ndarray
    neighbours: np.ndarray


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector), one row per id.

    Rows without an id are left out, and vectors that are null or zero or hold
    null or non-finite components. Of rows that repeat an id, the one with the
    smallest vector stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
            .groupBy(F.col(vec_id).alias("id")).agg(F.min(vector).alias("vector")))


def neighbour_graph(x: np.ndarray, edges: int) -> np.ndarray:
    """For each row of ``x``, the ``edges`` other rows with the largest inner products."""
    found, rows = [], (1 << 21) // len(x) + 1
    for i in range(0, len(x), rows):
        scores = x[i:i + rows] @ x.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        # A copy, as a slice would keep the whole block of scores' order in memory.
        found.append(np.argpartition(-scores, edges - 1, axis=1)[:, :edges].copy())
    return np.vstack(found)


def cut_graph(graph: np.ndarray, parts: int, passes: int = 10, slack: float = 1.05) -> np.ndarray:
    """The part of each vertex, all of about equal size, with few edges between parts.

    In every pass each vertex moves to where most of its neighbours are,
    weighed by the room left there.
    """
    ends = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    starts = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    linked = np.split(ends[np.argsort(starts, kind="stable")], np.cumsum(np.bincount(starts, minlength=len(graph)))[:-1])
    room = slack * len(graph) / parts
    part, size = np.full(len(graph), parts), np.zeros(parts + 1)
    order = np.random.default_rng(0).permutation(len(graph))
    for _ in range(passes):
        for v in order:
            size[part[v]] -= 1
            votes = np.bincount(part[linked[v]], minlength=parts + 1)[:parts]
            part[v] = ((votes + 1e-3) * (1 - size[:parts] / room)).argmax()
            size[part[v]] += 1
    return part


def _shares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The classifier's probability of every part, for vectors of length one."""
    odds = x @ weights[:-1] + weights[-1]
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _classifier(x: np.ndarray, shares: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of the softmax regression from ``x`` to ``shares``, by gradient descent with adapted steps."""
    weights = np.zeros((x.shape[1] + 1, shares.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = 1e-5 * weights
        for i in range(0, len(x), BLOCK_SAMPLE):
            block = x[i:i + BLOCK_SAMPLE]
            error = _shares(block, weights) - shares[i:i + BLOCK_SAMPLE]
            slope += np.vstack([block.T @ error, error.sum(axis=0)]) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, parts: int) -> Router:
    """Learn from the rows of ``sample`` how to deal vectors and queries to ``parts`` parts."""
    unit, edges = _unit(sample), min(EDGES, len(sample) - 1)
    if parts < 2 or edges < 1:
        return Router(*np.zeros((2, sample.shape[1] + 1, 1)))
    graph = neighbour_graph(sample, edges)

    def around(part: np.ndarray) -> np.ndarray:
        shares = np.zeros((len(sample), parts))
        np.add.at(shares, (np.arange(len(sample))[:, None], part[graph]), 1 / edges)
        return shares

    part = cut_graph(graph, parts)
    shares = around(part)
    shares[np.arange(len(sample)), part] += 1
    shares /= 2
    belongs = _classifier(unit, shares)
    del shares
    part = np.concatenate([_shares(unit[i:i + BLOCK_SAMPLE], belongs).argmax(axis=1) for i in range(0, len(unit), BLOCK_SAMPLE)])
    return Router(belongs, _classifier(unit, around(part)))


def _assign(router: Router):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = _shares(_unit(_matrix(batch.column("vector"))), router.belongs).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], names=["id", "vector", "part"])
    return run


def _route(router: Router, sizes: np.ndarray, recall: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shares = _shares(_unit(_matrix(batch.column("vector"))), router.neighbours)
                order = np.argsort(-shares, axis=1, kind="stable")
                # A part is asked while those before it hold too little. They must hold k vectors besides the query itself.
                before = np.cumsum(np.take_along_axis(shares, order, axis=1), axis=1) - np.take_along_axis(shares, order, axis=1)
                asked = (before < recall) | (np.cumsum(sizes[order], axis=1) - sizes[order] <= k)
                parts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(asked.sum(axis=1))).astype(np.int32)), pa.array(order[asked].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=["id", "vector", "parts"])
    return run


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if queries.num_rows and vectors.num_rows:
            ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            longest = np.linalg.norm(x, axis=1).max()
            for at in range(0, queries.num_rows, 256):
                part = queries.slice(at, 256)
                q = _matrix(part["vector"])
                for query, vector, rough in zip(part["id"].to_numpy(), q, q @ x.T, strict=True):
                    rough[ids == query] = -np.inf
                    # The last digits of a matrix product depend on a row's place. Equal vectors must tie, so the best are summed again one by one.
                    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                    best = np.flatnonzero((rough >= least - 1e-9 * longest * np.linalg.norm(vector)) & (rough > -np.inf))
                    score = (x[best] * vector).sum(axis=1)
                    first = np.lexsort((ids[best], -score))[:k]
                    for column, values in zip(out, (np.full(len(first), query), ids[best][first], score[first]), strict=True):
                        column.append(values)
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), out, strict=True)})
    return run


def routed_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = RECALL, parts: int | None = None,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` best inner products found among ``vectors``, ties to smaller ids.

    Both tables have columns (id long, vector array of float or double) and
    unique ids, as ``usable_vectors`` returns; a vector isn't matched with its
    own id. Shorter vectors count as followed by zeros. Scores are exact. A
    query has fewer rows only if there are fewer vectors, none if there are none.
    ``parts`` follows from the number of vectors unless given.
    """
    size, n = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    size = max(size or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    kind = vectors.schema["vector"].dataType.simpleString()
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(vectors.schema["vector"].dataType.elementType), F.lit(size) - F.size("vector"))).alias("vector")
    queries, vectors = queries.select("id", padded), vectors.select("id", padded)
    if not n:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)

    parts = parts or int(min(MOST_PARTS, 1 + n ** 0.5 / 4))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_PART * parts)
    router = fit_router(_matrix(sample.select("vector").toArrow()["vector"]), parts)
    held = materialize(vectors.mapInArrow(_assign(router), f"id long, vector {kind}, part int"), "parts")
    sizes = np.zeros(parts, np.int64)
    for row in held.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    asked = materialize(queries.mapInArrow(_route(router, sizes, recall, k), f"id long, vector {kind}, parts array<int>")
                        .withColumn("part", F.explode("parts")).drop("parts"), "asked")
    asking = {row["part"]: row["count"] for row in asked.groupBy("part").count().collect()}

    # Every block of a part's queries meets every block of its vectors; both counts come from the part's own sizes.
    def blocks(counts) -> F.Column:
        return F.array(*(F.lit(int(c)) for c in counts))[F.col("part")]

    row_blocks = blocks(sizes // block_rows + 1)
    query_blocks = blocks([-(-asking.get(part, 0) // BLOCK_QUERIES) for part in range(parts)])

    def own(count: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("id"), count).cast("int")

    def every(count: F.Column) -> F.Column:
        return F.explode(F.filter(F.sequence(F.lit(0), count), lambda i: i < count))

    key = ["part", "row_block", "query_block"]
    left = asked.withColumn("query_block", own(query_blocks)).withColumn("row_block", every(row_blocks))
    right = held.withColumn("row_block", own(row_blocks)).withColumn("query_block", every(query_blocks))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def routed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches found among all ``embeddings`` for those whose id is divisible by 20."""
    vectors = materialize(usable_vectors(spark.read.parquet(join_path(data_dir, "embeddings.parquet"))), "vectors")
    return routed_neighbours(vectors.where(F.col("id") % 20 == 0), vectors)
