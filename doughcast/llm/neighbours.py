"""Approximate nearest neighbours through a few stable projections.

Vectors are projected onto a handful of Gaussian directions. A squared projected
distance is then the true one times a chi-square variable, so nearness in the
projection bounds true nearness with known odds. Each block of vectors has a
kd-tree over its projections. A query takes projected neighbours from it, nearest
first, and verifies them on the original vectors, until the chi-square test says
that a closer one is unlikely to be left.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8  # even: the chi-square distribution then has a closed form
SEED = 7
# A neighbour as near as the worst one found is missed with at most this chance.
MISS_CHANCE = 0.02
LEAF_ROWS = 64
# Vectors and queries that one task compares; there is a task for each pair of blocks.
BLOCK_ROWS, QUERY_ROWS = 20_000, 5_000


def stopping_ratio(miss: float = MISS_CHANCE, directions: int = DIRECTIONS) -> float:
    """The squared projected distance, over the squared true one, that is exceeded with chance ``miss``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(directions // 2))
        low, high = (2 * half, high) if above > miss else (low, 2 * half)
    return high


class ProjectionTree:
    """A kd-tree over projected vectors that searches the original ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], DIRECTIONS))
        points = vectors @ self.directions
        order = np.arange(len(points))
        self.low, self.high, self.below, self.rows = [], [], [], []
        todo = [(0, len(order), -1)]
        while todo:
            start, end, parent = todo.pop()
            some, node = points[order[start:end]], len(self.low)
            self.low.append(some.min(axis=0))
            self.high.append(some.max(axis=0))
            self.below.append([])
            self.rows.append((start, end))
            if parent >= 0:
                self.below[parent].append(node)
            axis = int(np.argmax(self.high[node] - self.low[node]))
            if end - start > LEAF_ROWS:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(some[:, axis], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def nearest(self, own: int, vector: np.ndarray, k: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of up to ``k`` neighbours other than ``own``."""
        point = vector @ self.directions
        gaps = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        queue, ids, squares = [(gaps[0], 0)], np.empty(0, dtype=np.int64), np.empty(0)
        while queue:
            gap, node = heapq.heappop(queue)
            if len(ids) == k and gap > ratio * squares[-1]:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(queue, (gaps[child], child))
                continue
            start, end = self.rows[node]
            other = self.ids[start:end] != own
            ids = np.concatenate([ids, self.ids[start:end][other]])
            squares = np.concatenate([squares, ((self.vectors[start:end][other] - vector) ** 2).sum(axis=1)])
            best = np.lexsort((ids, squares))[:k]
            ids, squares = ids[best], squares[best]
        return ids, np.sqrt(squares)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): each query's ``k`` nearest vectors by Euclidean distance.

    Ties go to the smaller vec_id. A query is never its own neighbour. Rows whose
    vector is null, all zero, or has null or non-finite components take no part, nor do rows
    without an id. Vectors of another length than the query's are no candidates.
    """
    inner = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
        odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        rows = rows.where("vec_id is not null and vector is not null")
        return rows.where(~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    blocks, sets = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))
    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(sets))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    keys = ["length", "block", "part"]
    left = vectors.withColumn("block", block).withColumn("part", every(sets)).groupBy(*keys)
    right = queries.withColumn("part", part).withColumn("block", every(blocks)).groupBy(*keys)
    ratio = stopping_ratio()

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(asked):
            tree = ProjectionTree(some["vec_id"].to_numpy(), np.stack(some["vector"].to_list()))
            for own, vector in zip(asked["vec_id"], asked["vector"]):
                ids, scores = tree.nearest(own, np.asarray(vector), k, ratio)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = near.withColumn("rank", F.row_number().over(inner)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
