"""Nearest neighbours of embeddings through a low-dimensional projection.

Vectors are projected on a few random normal directions. If two vectors lie
``d`` apart, the squared distance of their projections divided by ``d * d``
follows a chi-square law, whatever the vectors. Each block of vectors is put in
a kd-tree by its projections; a query takes the leaves in order of their
projected distance, measures all vectors in them exactly, and stops once the
chi-square law says that a vector nearer than the tenth found would have shown
up by now with probability ``CERTAINTY``.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
CERTAINTY = 0.99
LEAF = 64
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 5_000


def chi_square_limit(certainty: float, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees of
    freedom stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * x, high) if below < certainty else (low, 2 * x)
    return high


class ProjectedTree:
    """kd-tree over the projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        points = vectors @ self.directions
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = int(np.ptp(points[rows], axis=0).argmax())
            half = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], half)]
            todo += [rows[:half], rows[half:]]
        self.leaves = leaves
        self.low = np.stack([points[r].min(axis=0) for r in leaves])
        self.high = np.stack([points[r].max(axis=0) for r in leaves])
        self.limit = chi_square_limit(CERTAINTY)

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first."""
        point = query @ self.directions
        away = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        away = (away * away).sum(axis=1)
        order = np.argsort(away, kind="stable")
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            if len(ids) == k and away[order[at]] > self.limit * distances[-1] ** 2 + 1e-9:
                break
            rows = np.concatenate([self.leaves[i] for i in order[at:at + step]])
            rows = rows[self.ids[rows] != own_id]
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            ids, distances = np.append(ids, self.ids[rows]), np.append(distances, found)
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            at, step = at + step, step * 2
        return ids, distances


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query row: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance).

    Queries and vectors meet block by block, so neither side must fit into a
    task, and the best of all blocks are merged. Equal distances rank by id.
    Vectors that are null, zero, hold a null or non-finite component or are not
    of the commonest length take no part, nor do null ids. A repeated id is one
    candidate for each of its rows, but never its own neighbour; it asks once,
    with the smallest of its vectors.
    """
    sound = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound & F.exists("vector", lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    size, count, asking = (sizes["size"], sizes["n"], sizes["asking"]) if sizes else (1, 0, 0)
    rows = rows.where(F.size("vector") == size)
    blocks, parts = -(-count // BLOCK_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    queries = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))

    def search(data, queries):
        def matrix(table):
            values = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks])
            return table["vec_id"].to_numpy(), values.reshape(-1, size)

        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if data.num_rows and queries.num_rows:
            tree = ProjectedTree(*matrix(data))
            for query_id, query in zip(*matrix(queries)):
                ids, distances = tree.nearest(query_id, query, k)
                out.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = data.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(os.path.join(table_dir, "embeddings.parquet"))
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
