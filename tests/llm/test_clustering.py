"""Clusters against plain Python with whole numbers, odd vectors included."""

import hashlib
import math
import random

from tallyscope.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, size, clusters, rounds):
    whole = [(k, [math.floor(64 * x) for x in v]) for k, v in rows
             if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in whole if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(c) // len(vs) for c in zip(*vs, strict=True)] if vs else old for vs, old in zip(own, centroids, strict=True)]
    placed = [(k, *nearest(v)) for k, v in whole]
    inertia = [sum(d for _, d, c in placed if c == i) for i in range(len(centroids))]
    named = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((k, c, d, inertia[c], sum(inertia), named[c]) for k, d, c in placed)


def test_equals_plain_python_on_odd_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-2, 0, 3]) / 4 + round(draw.gauss(0, 0.1) * 256) / 256 for _ in range(5)]) for i in range(400)]
    rows += rows[:50]  # repeated rows
    rows += [(900, [0.5] * 5), (901, [0.5] * 5), (902, [1e5, -1e5, 0.0, 0.0, 0.0])]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 4), (1003, [0.0, None, 0.0, 0.0, 0.0]), (1004, [math.nan] + [0.0] * 4), (1005, [0.0] * 4 + [-math.inf])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(7)
    found = sorted(tuple(r) for r in cluster_vectors(table, size=5, clusters=6).collect())
    assert found == plain_clusters(rows, 5, 6, 3)
    assert len({c for _, c, *_ in found}) > 3


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(4)] + [(None, [1.0, 2.0], "x")], SCHEMA)
    found = cluster_vectors(same, size=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * 5
    assert cluster_vectors(same.limit(0), size=2).count() == 0
