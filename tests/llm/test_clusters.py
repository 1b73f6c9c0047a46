"""Clustering with bounds against measuring every distance."""

import hashlib

import numpy as np
import pytest

from aerowx.llm import clusters

import helpers


def plain(x, centroids, rounds):
    for turn in range(rounds + 1):
        squared = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        own = squared.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[own == i].sum(axis=0) // (own == i).sum() if (own == i).any() else c for i, c in enumerate(centroids)])
    return own, squared.min(axis=1), centroids


def test_no_point_of_a_sphere_comes_nearer_than_the_bound():
    draws = np.random.default_rng(3)
    less = 0
    for _ in range(300):
        centre, old, new = (draws.normal(size=5) * s for s in (4, 6, 6))
        new = old + (new - old) * draws.random()
        radius = draws.random() * 5
        bound = clusters.approach(centre, radius, old, new)
        points = draws.normal(size=(2000, 5))
        points = centre + points / np.linalg.norm(points, axis=1, keepdims=True) * radius
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert nearer.max() <= bound + 1e-9
        less += bound < 0.9 * np.linalg.norm(new - old)
    assert less > 100  # mostly tighter than the whole way


def test_bounds_spare_most_scans_and_change_nothing():
    draws = np.random.default_rng(4)
    middles = draws.integers(-300, 300, size=(12, 16))
    x = middles[draws.integers(12, size=4000)] + draws.integers(-30, 30, size=(4000, 16))
    centroids = x[:12].copy()
    cluster, upper, lower = clusters.nearest(x, centroids)
    for _ in range(6):
        after = np.array([x[cluster == i].sum(axis=0) // max(1, (cluster == i).sum()) for i in range(12)])
        radii = np.array([upper[cluster == i].max(initial=0) for i in range(12)])
        move = clusters.moved(centroids, after, radii)
        cluster, upper, lower = clusters.reassigned(x, cluster, upper, lower, move)
        centroids = after
        assert (cluster == clusters.nearest(x, centroids)[0]).all()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_embeddings(spark, scale):
    folder = helpers.scale_dir(scale)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    table.sort(key=lambda r: hashlib.sha256(f"1:{r.vec_id}".encode()).hexdigest())
    x = np.floor(np.array([r.embedding for r in table], np.float64) * 64).astype(np.int64)
    own, distance, centroids = plain(x, x[:16], 3)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    inertia = np.bincount(own, distance, 16).astype(int)
    want = {(r.vec_id, o, d, inertia[o], distance.sum(), names[o]) for r, o, d in zip(table, own, distance)}
    assert {tuple(r) for r in clusters.cluster_embeddings(spark, folder).collect()} == want


def test_odd_vectors_and_few_of_them(spark, scratch_dir):
    rows = [(1, [0.5, 1.0], "a"), (2, [0.5, float("nan")], "a"), (3, None, "a"), (4, [1.0, None], None), (5, [1.0], "b"),
            (None, [1e30, -1e30], "b"), (6, [0.5, 1.0], "b")]
    schema = "vec_id long, embedding array<double>, cluster string"
    whole = clusters.whole_numbers(spark.createDataFrame(rows, schema), 2)
    assert {r.vec_id: r.x for r in whole.collect()} == {1: [32, 64], 6: [32, 64], None: [clusters.LARGEST, -clusters.LARGEST]}
    for name, some in (("few", rows), ("none", [])):
        spark.createDataFrame(some, schema).write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
    few = clusters.cluster_embeddings(spark, f"{scratch_dir}/few", dimensions=2).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in few} == {(1, 0, 0), (6, 0, 0), (None, 2, 0)}
    assert clusters.cluster_embeddings(spark, f"{scratch_dir}/none", dimensions=2).count() == 0
