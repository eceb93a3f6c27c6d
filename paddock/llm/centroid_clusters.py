"""Vectors in clusters around centroids, in whole numbers, so that every run gives the same result.

The nearest centroid is found by equal-average equal-variance search. Two vectors are at
least as far apart as their means and their deviations from these: centroids are sorted by
mean and scanned outward from a vector's own, until the means alone rule out all that
remain; those whose deviations differ too much are passed over, and only for the others
is the distance worked out, exactly.

Defined cases: vectors that are NULL, of another length, or hold a NULL or non-finite
number take no part; of equally near centroids the one with the smaller number counts;
fewer vectors than centroids make fewer centroids; an empty table gives no rows; rows that
repeat an id are separate vectors. Scaled components beyond 2**26 raise an error, as their distances
may not fit a long. Only ``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import stored

LARGEST = 1 << 26


class Centroids:
    """Centroids in the order of their means, with what the inequalities need."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.vectors = centroids[self.number]
        self.sums, self.squares, self.deviations = _moments(self.vectors)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance to it."""
        count, length = self.vectors.shape
        sums, squares, deviations = _moments(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        number = np.full(len(vectors), count)
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        # Room for rounding in what is ruled out by floating-point bounds.
        slack = 1 + 1e-9 * (squares + self.squares.max())
        going = np.arange(len(vectors))
        while len(going):
            up, down = above[going], below[going]
            far_up = np.where(up < count, np.abs(self.sums[np.minimum(up, count - 1)] - sums[going]), np.inf)
            far_down = np.where(down >= 0, np.abs(self.sums[np.maximum(down, 0)] - sums[going]), np.inf)
            means = np.minimum(far_up, far_down) ** 2 / length
            open_ = means - slack[going] <= least[going]  # false too where no centroid is left
            going, up, down, means = going[open_], up[open_], down[open_], means[open_]
            upward = (far_up <= far_down)[open_]
            at = np.where(upward, up, down)
            above[going] += upward
            below[going] -= ~upward
            near = means + (self.deviations[at] - deviations[going]) ** 2 - slack[going] <= least[going]
            tried, at = going[near], at[near]
            distance = ((vectors[tried] - self.vectors[at]) ** 2).sum(axis=1)
            better = (distance < least[tried]) | ((distance == least[tried]) & (self.number[at] < number[tried]))
            least[tried[better]], number[tried[better]] = distance[better], self.number[at[better]]
        return number, least


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, sum of squares, and the length of what is left when the mean is taken off each component."""
    sums, squares = vectors.sum(axis=1), (vectors.astype(np.float64) ** 2).sum(axis=1)
    return sums, squares, np.sqrt(np.maximum(0, squares - sums.astype(np.float64) ** 2 / vectors.shape[1]))


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Vectors of the given length, each component x as the integer floor(scale * x)."""
    usable = (F.size("embedding") == length) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("whole"))


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    found = batch["whole"].flatten().to_numpy().reshape(-1, length)
    if len(found) and max(found.max(), -found.min()) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} after scaling are too large for exact distances")
    return found


def cluster(whole: DataFrame, length: int, centroids: int, rounds: int, seed: int) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's cluster and squared distance after some rounds, and the final centroids.

    The first centroids are the vectors whose ids, with the seed before them, have the smallest digests.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    now = [r.whole for r in whole.orderBy(digest, "whole").select("whole").limit(centroids).collect()]
    if not now:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        search = Centroids(np.array(now, np.int64))

        def sums(batches: Iterable[pa.RecordBatch], search: Centroids = search) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((len(search.number), length), np.int64), np.zeros(len(search.number), np.int64)
            for batch in batches:
                vectors = _matrix(batch, length)
                number, _ = search.nearest(vectors)
                np.add.at(total, number, vectors)
                count += np.bincount(number, minlength=len(count))
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(count), dtype=np.int32), "vectors": count, "total": total.tolist()})

        parts = whole.select("whole").mapInArrow(sums, "cluster int, vectors long, total array<long>")
        one = parts.select("cluster", "vectors", F.posexplode("total").alias("component", "part"))
        for r in one.groupBy("cluster", "component").agg(F.sum("part").alias("total"), F.sum("vectors").alias("vectors")).collect():
            if r.vectors:
                now[r.cluster][r.component] = r.total // r.vectors
    search = Centroids(np.array(now, np.int64))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = search.nearest(_matrix(batch, length))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return whole.mapInArrow(assign, "vec_id long, cluster int, distance long"), now


def embedding_clusters(spark: SparkSession, root: str, length: int = 64, scale: int = 64, centroids: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Every embedding's cluster and distance, how spread out each cluster and all are, and a digest of its centroid."""
    whole = stored(whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), length, scale), "whole-vectors")
    assigned, final = cluster(whole, length, centroids, rounds, seed)
    assigned = stored(assigned, "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final]
    about = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row for each centroid
