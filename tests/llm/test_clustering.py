"""Clusters of vectors against plain rounds over all rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tiffin.llm import clustering

SCHEMA = "vec_id long, values array<long>, cluster int"


def plain_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> dict[int, tuple]:
    """The same result by comparing every row with every centroid."""
    values = np.array([x for _, x in rows])
    centroids = np.array([x for _, x in sorted(rows, key=lambda r: (-r[0], r[1]))][:k])
    for turn in range(rounds + 1):
        apart = ((values[:, None] - centroids[None]) ** 2).sum(2)
        cluster = apart.argmin(1)
        if turn < rounds:
            for j in set(cluster.tolist()):
                own = values[cluster == j]
                centroids[j] = own.sum(0) // len(own)
    distance = apart.min(1)
    return sorted(
        (i, int(j), int(d), int(distance[cluster == j].sum()), int(distance.sum()), centroids[j].tolist())
        for (i, _), j, d in zip(rows, cluster, distance, strict=True)
    )


def test_transform_keeps_distances_up_to_the_width():
    signs = clustering.signs(64)
    assert (signs @ signs.T == 64 * np.eye(64)).all()
    assert (np.diff((np.diff(signs) != 0).sum(1)) == 1).all()


def test_nearest_is_exact_also_for_ties_and_large_components():
    rng = np.random.default_rng(2)
    for largest in (1, 3, 1000, clustering.LIMIT - 1):
        vectors, centroids = rng.integers(-largest, largest + 1, (500, 16)), rng.integers(-largest, largest + 1, (9, 16))
        centroids[5], vectors[7] = centroids[2], centroids[2]
        signs = clustering.signs(16)
        cluster, distance = clustering.nearest(vectors @ signs.T, centroids @ signs.T)
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        assert (cluster == apart.argmin(1)).all() and (distance == 16 * apart.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(4)
    centres = [[rng.randint(-900, 900) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.randint(-400, 400) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(3, rows[3][1]), (700, rows[5][1]), (701, [0] * 8)]  # repeated ids and vectors
    odd = [(800, None), (801, [1] * 7), (802, [1] * 7 + [None]), (803, [clustering.LIMIT] * 8), (804, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA).repartition(4)
    for k, rounds in ((5, 10), (8, 2), (1, 1), (3, 0)):
        found = clustering.clusters(table, F.desc("vec_id"), k, rounds, width=8).collect()
        assert sorted(map(tuple, found)) == plain_clusters(rows, k, rounds)
    few = clustering.clusters(table.where("vec_id IN (1, 2, 800)"), F.desc("vec_id"), k=8, width=8).collect()
    assert sorted((r.vec_id, r.cluster, r.inertia) for r in few) == [(1, 1, 0), (2, 0, 0)]
    assert clustering.clusters(table.limit(0), F.desc("vec_id"), width=8).count() == 0
