"""Clusters of vectors against brute force, and the curve that orders them."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs, vector_clusters


def slow_clusters(rows: list[tuple], clusters: int, rounds: int, scale: int = 256) -> tuple[dict, np.ndarray]:
    """Id to (cluster, squared distance), comparing all vectors with all centroids."""
    ids = [i for i, _ in rows]
    table = np.floor(np.array([v for _, v in rows], float) * scale).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = table[first]
    for turn in range(rounds + 1):
        distances = np.stack([((table - c) ** 2).sum(1) for c in centroids], 1)
        which = distances.argmin(1)
        if turn < rounds:
            centroids = np.array([table[which == k].sum(0) // (which == k).sum() if (which == k).any() else c for k, c in enumerate(centroids)])
    return {i: (int(k), int(d[k])) for i, k, d in zip(ids, which, distances)}, centroids


def test_neighbours_on_the_curve_touch():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        positions = vector_clusters.hilbert_positions(cells, bits)
        assert sorted(positions) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_no_nearest_centroid():
    draw = np.random.default_rng(1)
    left_out = 0
    for _ in range(200):
        centroids = draw.integers(-50, 50, (12, 3))
        block = draw.integers(-50, 50, 3) + draw.integers(-9, 9, (30, 3))
        kept = vector_clusters.possible_centroids(block.min(0), block.max(0), centroids)
        distances = ((block[:, None] - centroids) ** 2).sum(2)
        assert set(distances.argmin(1)) <= set(kept)
        which, distance = vector_clusters.nearest(block, block.min(0), block.max(0), centroids)
        assert (which == distances.argmin(1)).all() and (distance == distances.min(1)).all()
        left_out += 12 - len(kept)
    assert left_out > 1000


@pytest.mark.parametrize("scale", [256, 2 ** 24])
def test_clusters_by_brute_force(spark, scale):
    draw = np.random.default_rng(2)
    # Made-up vectors: a third are equal, the others lie around eight points.
    centres = draw.normal(size=(8, 4))
    rows = [(i, [0.5, 0.25, 0.0, -1.0] if i % 3 == 0 else (centres[i % 8] + draw.normal(size=4) / 9).tolist()) for i in range(3000)]
    odd = [(9001, None), (9002, [1.0]), (9003, [1.0, None, 0.0, 0.0]), (9004, [float("nan")] * 4), (9005, [float("inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found, centroids = vector_clusters.cluster_vectors(frame.repartition(6), dimensions=4, clusters=10, rounds=3, scale=scale)
    expected, expected_centroids = slow_clusters(rows, 10, 3, scale)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (centroids == expected_centroids).all()


def test_odd_vector_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.0] * 64), (1, [0.0] * 64), (None, [1e38] * 64)], schema)
    found, centroids = vector_clusters.cluster_vectors(few)
    assert found.count() == 3 and len(centroids) == 3 and found.where("distance <> 0").count() == 0
    assert vector_clusters.cluster_vectors(few.limit(0))[0].count() == 0


def test_embedding_report(spark, medium_tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium_tables}/embeddings.parquet").collect()]
    expected, centroids = slow_clusters(rows, 40, 5)
    report = jobs.clustered_vectors(spark, medium_tables).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in report} == expected
    for r in report:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for k, d in expected.values() if k == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
