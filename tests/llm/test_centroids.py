"""Clusters against plain k-means over all distances."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import centroids


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    own = {i: [int(np.floor(float(x) * 1024)) for x in v] for i, v in vectors.items()}
    starts = sorted(own, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    means = [own[i] for i in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        members = [[v for v in own.values() if nearest(v)[1] == c] for c in range(len(means))]
        means = [[sum(x) // len(group) for x in zip(*group)] if group else m for group, m in zip(members, means)]
    return {i: nearest(v)[::-1] for i, v in own.items()}


def test_clusters_are_those_of_all_distances(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(0, 1, (6, 5))
    vectors = [[float(x) for x in np.float32(middles[i % 6] + rng.normal(0, 0.3, 5))] for i in range(300)]
    vectors[50:120] = [vectors[0]] * 70  # copies: ties between first centroids
    vectors[7] = [1e6, -1e6, 0.0, 3.0, 1.0]
    odd = [(400, None), (401, [1.0] * 4), (402, [1.0, None, 1.0, 1.0, 1.0]), (403, [float("nan")] * 5), (404, [float("inf")] * 5)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>").repartition(3)
    for k in (1, 8, 40):
        found = centroids.cluster_vectors(table, k=k, rounds=4, dimensions=5).collect()
        assert {r.vec_id: (r.cluster, r.distance) for r in found} == plain_clusters(dict(enumerate(vectors)), k, 4)


def test_few_or_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(table, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.centroid) for r in found) == [(0, 0, "0,0"), (1, 1, "512,512"), (1, 1, "512,512")]
    assert centroids.cluster_vectors(table.where("false"), dimensions=2).count() == 0
    assert centroids.cluster_vectors(table.withColumn("embedding", F.lit(None).cast("array<float>")), dimensions=2).count() == 0


def test_distances_beyond_64_bits_are_held(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.distance for r in centroids.cluster_vectors(table, k=1, rounds=0, dimensions=2).collect()}
    assert sorted(found.values())[1:] == [2**63 - 1] * 2 and 0 in found.values()
