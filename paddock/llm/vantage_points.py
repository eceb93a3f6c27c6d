"""Nearest neighbours by Euclidean distance with a vantage-point tree for each shard.

Vectors are spread over shards of a bounded size; each shard is split again and
again by distance from a vantage point. A search skips a half when the triangle
inequality shows that it can't hold a nearer vector; ``factor`` below one shrinks
the distance that has to be beaten and skips more, and one gives exact results.
Each shard answers for each block of queries, and the nearest of all shards remain.

Defined cases: vectors that are NULL, all zero, or hold a NULL or non-finite number
take no part; a repeated id counts once; vectors are only compared with others of
their length. Other columns are never read.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.components import stored

SHARD_VECTORS, QUERY_BLOCK, LEAF = 20_000, 1_000, 128


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(0))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator):
        """A leaf is an array of rows; a node has the vantage point, the radius and both halves."""
        if len(rows) <= LEAF:
            return rows
        point = self.vectors[rng.choice(rows)]
        distance = np.sqrt(((self.vectors[rows] - point) ** 2).sum(axis=1))
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():
            near = distance < radius
        if not near.any():
            return rows  # all at one distance, as copies are
        return point, radius, self._grow(rows[near], rng), self._grow(rows[~near], rng)

    def search(self, query: np.ndarray, own: int, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest, ties to the smaller id."""
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        waiting = [(0.0, self.root)]
        while waiting:
            least, node = waiting.pop()
            if len(ids) == k and least > factor * distances[-1] * (1 + 1e-12):
                continue
            if isinstance(node, np.ndarray):
                ids = np.concatenate([ids, self.ids[node]])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[node] - query) ** 2).sum(axis=1))])
                ids, distances = ids[ids != own], distances[ids != own]
                best = np.lexsort((ids, distances))[:k]
                ids, distances = ids[best], distances[best]
            else:
                point, radius, near, far = node
                away = float(np.sqrt(((query - point) ** 2).sum()))
                halves = [(max(least, away - radius), near), (max(least, radius - away), far)]
                waiting += halves if away > radius else halves[::-1]  # the likelier half is searched first
        return ids, distances


def nearest(vectors: DataFrame, queries: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The k nearest other vectors of each row where ``queries`` holds; ``vectors`` has vec_id and embedding."""
    usable = F.expr("vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) AND exists(embedding, x -> x <> 0)")
    usable = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable).dropDuplicates(["vec_id"]).withColumn("length", F.size("embedding")), "vectors")
    asked = usable.where(queries)
    shards, blocks = max(1, ceil(usable.count() / SHARD_VECTORS)), max(1, ceil(asked.count() / QUERY_BLOCK))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = usable.withColumn("shard", part(shards).cast("int")).withColumn("block", every(blocks))
    right = asked.withColumn("block", part(blocks).cast("int")).withColumn("shard", every(shards))

    def search(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(some) and len(asking):
            tree = VantageTree(some["vec_id"].to_numpy(), np.stack(some["embedding"]))
            for own, query in zip(asking["vec_id"], asking["embedding"]):
                rows += [(own, i, d) for i, d in zip(*tree.search(np.asarray(query), own, k, factor))]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ("length", "shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
