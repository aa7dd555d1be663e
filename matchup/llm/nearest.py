"""Exact search for the vectors with the highest inner products, by a join over Voronoi cells.

Some of the vectors serve as pivots, and every vector belongs to the cell of
its nearest pivot. A cell is summed up by how many vectors lie how far from
its pivot. For a query q and a vector x at distance d from pivot p, the inner
product lies within |q| * d of q.p, so the summaries alone tell a score that
the k best surely reach, and which cells can hold a vector that reaches it.
Queries are sent to those cells only, and each cell is searched exactly.

Cells are split into blocks of bounded size, however many vectors a cell has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchup.session import join_path, materialize

#: Vectors, and queries, that one task searches at once, about.
BLOCK_ROWS = 8192
MOST_PIVOTS = 2048


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def whole_vectors(vectors: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector): each component x as floor(scale * x), one row per id.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, are left out. Of rows that repeat an id, the one with the
    smallest vector stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            squares = (pivots ** 2).sum(axis=1) - 2 * x @ pivots.T
            cell = squares.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(np.linalg.norm(x - pivots[cell], axis=1))],
                                             names=["id", "vector", "cell", "distance"])
    return run


def _needed_cells(pivots: np.ndarray, rings: np.ndarray, k: int):
    """``rings`` lists (cell, vectors, largest distance), several for each cell."""
    cell, count, reach = rings[:, 0].astype(int), rings[:, 1], rings[:, 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch.column("vector"))
            middle, spread = q @ pivots[cell].T, np.linalg.norm(q, axis=1)[:, None] * reach
            order = np.argsort(spread - middle, axis=1)
            # One more than k, for the query may find itself.
            enough = (np.cumsum(count[order], axis=1) > k).argmax(axis=1)
            rows = np.arange(len(q))
            surely = (middle - spread)[rows, order[rows, enough]]
            surely[count.sum() <= k] = -np.inf
            # The margin covers rounding of the distances.
            needed = middle + spread * (1 + 1e-9) + 1e-3 >= surely[:, None]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([np.unique(cell[n]).astype(np.int32) for n in needed], pa.list_(pa.int32()))],
                                             names=["id", "vector", "cells"])
    return run


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("id")
            ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            for at in range(0, queries.num_rows, 256):
                part = queries.slice(at, 256)
                for query, scores in zip(part["id"].to_numpy(), _matrix(part["vector"]) @ x.T, strict=True):
                    scores[ids == query] = -np.inf
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    best = np.flatnonzero((scores >= least) & (scores > -np.inf))
                    best = best[np.argsort(-scores[best], kind="stable")[:k]]
                    for column, values in zip(out, (np.full(len(best), query), ids[best], scores[best]), strict=True):
                        column.append(values.astype(np.int64))
        return pa.table({name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in zip(("query_id", "vec_id", "score"), out, strict=True)})
    return run


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of ``vectors`` for each of ``queries``, ties to smaller ids.

    Both have columns (id long, vector array<long>) and unique ids; a vector
    isn't matched with its own id. Shorter vectors count as followed by zeros.
    A query has fewer rows if there are fewer vectors. Scores are exact while
    they stay below 2**53.
    """
    size, n = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    size = max(size or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
    queries, vectors = queries.select("id", padded), vectors.select("id", padded)
    if not n:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)

    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(int(min(MOST_PIVOTS, 1 + n ** 0.5 / 4)))
    pivots = _matrix(chosen.select("vector").toArrow()["vector"])
    celled = materialize(vectors.mapInArrow(_nearest_pivot(pivots), "id long, vector array<long>, cell int, distance double"), "cells")
    rings = (celled.groupBy("cell", F.floor(4 * F.log2(F.col("distance") + 1)).alias("ring"))
             .agg(F.count("*").alias("n"), F.max("distance").alias("reach")).select("cell", "n", "reach").toPandas())
    blocks = rings.groupby("cell")["n"].sum() // block_rows + 1
    split = F.create_map(*(F.lit(int(x)) for pair in blocks.items() for x in pair))
    query_blocks = int(queries.count() // block_rows + 1)

    def every(count):
        return F.explode(F.sequence(F.lit(0), count - 1))

    asked = (queries.mapInArrow(_needed_cells(pivots, rings.to_numpy(float), k), "id long, vector array<long>, cells array<int>")
             .withColumn("cell", F.explode("cells")).withColumn("block", every(split[F.col("cell")]))
             .select("id", "vector", "cell", "block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part")))
    held = celled.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), split[F.col("cell")]).cast("int").alias("block"),
                         every(F.lit(query_blocks)).alias("part"))
    key = ["cell", "block", "part"]
    found = (asked.groupBy(*key).cogroup(held.groupBy(*key))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for those whose id is divisible by 100."""
    vectors = materialize(whole_vectors(spark.read.parquet(join_path(data_dir, "embeddings.parquet")), 1024), "vectors")
    return highest_products(vectors.where(F.col("id") % 100 == 0), vectors)
