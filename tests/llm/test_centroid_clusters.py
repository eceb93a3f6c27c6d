"""Clusters by search with inequalities, against comparing every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from paddock.llm.centroid_clusters import Centroids, cluster, embedding_clusters, whole_vectors


def test_nearest_equals_comparing_all():
    chance = np.random.default_rng(3)
    for spread in (1, 2, 30, 1 << 20):
        centroids, vectors = chance.integers(-spread, spread + 1, (16, 5)), chance.integers(-spread, spread + 1, (500, 5))
        number, distance = Centroids(centroids).nearest(vectors)
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows, length, scale, count, rounds, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:count]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (away(v, centroids[k]), k))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for k in range(len(centroids)):
            if members := [v for (_, v), o in zip(kept, own) if o == k]:
                centroids = [*centroids[:k], [sum(x) // len(members) for x in zip(*members)], *centroids[k + 1 :]]
    return sorted((i, nearest(v), away(v, centroids[nearest(v)])) for i, v in kept), centroids


def test_clusters_equal_plain_ones(spark):
    # Invented vectors: some repeated, some with values that rule them out.
    chance = random.Random(4)
    rows = [(i, [chance.choice([-0.5, 0.0, 0.25, chance.gauss(0, 1)]) for _ in range(4)]) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 0.0, 0.0]), (403, [math.nan] * 4), (404, [math.inf, 0.0, 0.0, 0.0]), (405, [0.0] * 4)]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), 4, 64)
    for count in (1, 7, 400):
        assigned, centroids = cluster(whole, 4, count, 3, 1)
        want, final = plain_clusters(rows, 4, 64, count, 3, 1)
        assert sorted(map(tuple, assigned.collect())) == want and centroids == final


def test_table_and_no_rows(spark, tmp_path):
    # Invented vectors with a further column.
    rows = [(i, [0.5 * (i % 3), 1.0], i) for i in range(9)]
    for name, some in (("all", rows), ("none", [])):
        spark.createDataFrame(some, "vec_id long, embedding array<float>, cluster long").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    found = embedding_clusters(spark, f"{tmp_path}/all", length=2, centroids=2).collect()
    want, final = plain_clusters([r[:2] for r in rows], 2, 64, 2, 3, 1)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) and r.inertia == sum(d for *_, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, final[r.cluster])).encode()).hexdigest()
    assert embedding_clusters(spark, f"{tmp_path}/none").collect() == []
