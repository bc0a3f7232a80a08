"""Centroid clustering against distances to all centroids in Python integers."""

import hashlib
import math
import random

import numpy as np

from keelson.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int, whole string"


def brute_force(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), np.array(r[1], "<i4").tobytes()))
    centroids = [v for _, v in kept[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[assign(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted(((i, k, d) for i, v in kept for d, k in [assign(v)]), key=str), centroids


def test_clusters_equal_brute_force(spark):
    rng = random.Random(5)
    near = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.3) for x in rng.choice(near)] for _ in range(300)] + [[0.0] * 64] * 30 + [[k / 256.0] * 64 for k in (1, -1, 2, 2)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[5]), (900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [3000.0] * 64), (906, [])]
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    for clusters, rounds in ((12, 3), (400, 1)):
        assigned, centroids = clustering.cluster(docs, clusters=clusters, rounds=rounds)
        want, want_centroids = brute_force(rows, clusters, rounds)
        assert sorted(map(tuple, assigned.collect()), key=str) == want
        assert centroids.tolist() == want_centroids
    sums = clustering.with_inertia(assigned, centroids).collect()
    assert {r["inertia"] for r in sums} == {sum(d for _, _, d in want)}
    assert all(r["cluster_inertia"] == sum(d for _, k, d in want if k == r["cluster"]) and r["centroid"] == want_centroids[r["cluster"]] for r in sums)


def test_no_usable_vector(spark):
    for rows in ([], [(1, [1.0], 0, "")]):
        assigned, centroids = clustering.cluster(spark.createDataFrame(rows, SCHEMA))
        assert clustering.with_inertia(assigned, centroids).collect() == []
