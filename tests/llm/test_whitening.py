"""Whitening against a full eigendecomposition of the exact covariance."""

import numpy as np
import pytest

from aerowx.llm import whitening

import helpers

SCHEMA = "vec_id long, x array<long>, deviation string"


def check(found, rows, components=16):
    x = np.array([r for _, r in rows], np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True).reshape(x.shape[1], -1))
    order = values.argsort()[::-1][:components]
    white = (x * n - sums) / n @ (vectors[:, order] / np.sqrt(values[order]))
    deviation = {i: int(((r * n - sums).astype(object) ** 2).sum()) for (i, _), r in zip(rows, x)}
    got = found.toPandas()
    assert len(got) == len(rows) * len(order)
    assert (got["identity_error"] < 1e-9).all() and (got["n"] == n).all()
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    wide = got.groupby(["vec_id", "component"])["whitened"].first().unstack().loc[[i for i, _ in rows]].to_numpy()
    assert np.allclose(np.abs(wide), np.abs(white), atol=1e-7)
    assert np.allclose((wide * white).sum(axis=0), np.abs((wide * white).sum(axis=0)) * np.sign((wide * white).sum(axis=0)))
    assert np.allclose(got.groupby("component")["explained"].first(), values[order] / values.sum(), rtol=1e-9)


def vectors(count, width, seed=1):
    draws = np.random.default_rng(seed)
    x = np.floor(draws.normal(size=(count, width)) * np.linspace(3, 9, width)).astype(np.int64) + 1_000_000
    return [(i, r.tolist()) for i, r in enumerate(x)]


def test_equals_a_full_decomposition(spark):
    rows = vectors(3000, 64)
    rows += [(5000 + i, rows[0][1]) for i in range(200)]  # copies don't weigh more
    found = whitening.whiten(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(5))
    check(found, rows)


def test_wide_vectors_need_the_filter():
    draws = np.random.default_rng(2)
    x = draws.normal(size=(2000, 150)) * np.linspace(1, 3, 150)
    x -= x.mean(axis=0)
    passes = []
    times = lambda q: (passes.append(q.shape[1]), x.T @ (x @ q) / len(x))[1]
    values, found = whitening.eigenpairs(times, 150, 10)
    want, axes = np.linalg.eigh(x.T @ x / len(x))
    assert np.allclose(values, want[::-1][:10], rtol=1e-12)
    assert np.allclose(np.abs((found * axes[:, ::-1][:, :10]).sum(axis=0)), 1, atol=1e-12)
    assert 10 < len(passes) < 120 and max(passes) < 150


def test_few_rows_have_as_many_components_as_directions(spark):
    rows = [(1, [0, 0, 0]), (2, [4, 0, 0]), (2, [4, 0, 0]), (3, [0, 3, 0]), (None, [0, 3, 0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    assert len(got) == 10 and {r.component for r in got} == {1, 2} and {r.n for r in got} == {3}


def test_lengths_apart_and_tables_without_spread(spark):
    rows = [(1, [1, 2]), (2, [3, 2]), (3, [7]), (4, [9]), (5, [])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    assert {r.vec_id for r in got} == {1, 2, 3, 4} and {r.n for r in got} == {2}
    assert whitening.whiten(spark.createDataFrame(rows[:1], "vec_id long, x array<long>")).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, x array<long>")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_all_embeddings(spark, scale):
    folder = helpers.scale_dir(scale)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    rows = [(r.vec_id, (np.floor(np.array(r.embedding) * 64).astype(np.int64) + 1_000_000).tolist()) for r in table]
    assert len({i for i, _ in rows}) == len(rows)
    check(whitening.whiten_embeddings(spark, folder), rows)
