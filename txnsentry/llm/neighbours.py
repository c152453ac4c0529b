"""Nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

One more coordinate turns the largest inner product into the smallest distance, for which the
triangle inequality holds.  A search skips a branch when that inequality shows it to be too
far; a factor above one skips it sooner, and factor one keeps the search exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 512
# Pairs whose exact scores are taken together.
SCORED = 50_000
RESULT = "query_id long, vec_id long, score double"


def lift(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives all vectors the same length."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])


def distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    squares = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * queries @ points.T
    return np.sqrt(np.maximum(squares, 0))


def build_tree(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A leaf of row numbers, or (vantage point, radius, near half, far half)."""
    if len(rows) <= LEAF:
        return (rows,)
    away = distances(points[rows], points[rows[:1]])[0]
    vantage = points[rows[away.argmax()]]
    away = distances(points[rows], vantage[None])[0]
    order, half = away.argsort(kind="stable"), len(rows) // 2
    return vantage, away[order[half]], build_tree(points, rows[order[:half]]), build_tree(points, rows[order[half:]])


class Search:
    """Finds the k nearest rows of a block of queries in one tree."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.points, self.queries, self.k, self.factor = points, queries, k, factor
        self.best = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), len(points))
        # Distances from inner products carry a rounding error of about this size.
        self.slack = 1e-6 * (1 + math.sqrt((points**2).sum(axis=1).max(initial=0)))

    def visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            rows = np.broadcast_to(node[0], (len(who), len(node[0])))
            away = np.concatenate([self.best[who], distances(self.points[node[0]], self.queries[who])], axis=1)
            rows = np.concatenate([self.rows[who], rows], axis=1)
            order = np.lexsort((rows, away), axis=1)[:, :self.k]
            self.best[who], self.rows[who] = np.take_along_axis(away, order, 1), np.take_along_axis(rows, order, 1)
            return
        vantage, radius, near, far = node
        away = distances(vantage[None], self.queries[who])[:, 0]
        inside = away < radius
        for first, second, there in ((near, far, inside), (far, near, ~inside)):
            self.visit(first, who[there])
            gap = np.abs(away[there] - radius)
            self.visit(second, who[there][gap * self.factor <= self.best[who[there], -1] + self.slack])

    def within(self, node: tuple, who: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Collect (query, row) for all rows that may be as near as a query's last best one, rounding errors included."""
        bound = self.best[who, -1] + self.slack
        if len(node) == 1:
            query, row = np.nonzero(distances(self.points[node[0]], self.queries[who]) <= bound[:, None])
            found.append((who[query], node[0][row]))
            return
        vantage, radius, near, far = node
        away = distances(vantage[None], self.queries[who])[:, 0]
        for half, gap in ((near, away - radius), (far, radius - away)):
            if len(some := who[gap * self.factor <= bound]):
                self.within(half, some, found)


def nearest_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                     factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of each query's k best rows of a shard, other than itself.

    Equal vectors are one point of the tree, numbered by their smallest id, so that ties
    between ids are settled by the ids alone.
    """
    order = ids.argsort(kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, which = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    rank = first.argsort().argsort()
    points, which = vectors[np.sort(first)], rank[which.ravel()]
    members = which.argsort(kind="stable")
    bounds = np.searchsorted(which[members], np.arange(len(points) + 1))
    lifted = lift(points)
    search = Search(lifted, np.column_stack([queries, np.zeros(len(queries))]), min(k + 1, len(points)), factor)
    tree, every = build_tree(lifted, np.arange(len(points))), np.arange(len(queries))
    search.visit(tree, every)
    # Rows at nearly the same distance are told apart by their exact scores.
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    search.within(tree, every, pairs)
    query, row = (np.concatenate(x) for x in zip(*pairs, strict=True))
    scores = np.concatenate([(points[row[i:i + SCORED]] * queries[query[i:i + SCORED]]).sum(axis=1) for i in range(0, len(row), SCORED)])
    copies = np.minimum(bounds[row + 1] - bounds[row], k + 1)
    query, score = np.repeat(query, copies), np.repeat(scores, copies)
    found = ids[members[np.repeat(bounds[row], copies) + np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)]]
    other = found != query_ids[query]
    query, found, score = query[other], found[other], score[other]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], found[best], score[best]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Keys and vectors without null, non-finite or only zero components; one row for each key."""
    return (vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(~F.coalesce(F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)))
            .where(F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, *, key: str = "vec_id", vector: str = "embedding",
            factor: float = 1.0, shard_rows: int = 50_000, query_rows: int = 50_000) -> DataFrame:
    """Each query's ``k`` rows with the largest inner product: query_id, rank from 1, vec_id, score.

    Ties go to the smaller id, and a query never finds its own id; with fewer candidates all
    are returned.  Vectors that are null, zero or hold null or non-finite components take no
    part, and rows that repeat an id count once.  Only vectors of equal length meet.  Shards and
    blocks of queries have about the given numbers of rows, and every pair of them is one
    task's work, so memory stays bounded while any number of queries meets all vectors.
    """
    base, asked = usable(vectors, key, vector), usable(queries, key, vector)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        rows = rows.withColumn("length", F.size("vector"))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks()
        return table["vec_id"].to_numpy(), flat.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if shard.num_rows and block.num_rows:
            found = nearest_in_shard(*matrix(shard), *matrix(block), k, factor)
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    found = (dealt(base, "shard", shards, "block", blocks).groupBy("length", "shard", "block")
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("length", "shard", "block")).applyInArrow(search, RESULT))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
