"""Clusters and whitening of vectors against plain numpy."""

import hashlib
import math

import numpy as np
import pytest

from propwatch.llm import clustering, eigen, whitening

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, n int"


def made_up(spark, dims=6, n=400, seed=1):
    """Vectors around a few centres, with repeated and odd rows."""
    rng = np.random.default_rng(seed)
    values = (rng.integers(-3, 4, (n, dims)) + rng.normal(0, 0.2, (n, dims))).astype(np.float32)
    values[50:120] = values[50]
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(values)]
    odd = [None, [], [1.0], [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [1.0] * (dims + 1), [3e38] * dims]
    return values, spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)


def test_tree_finds_the_nearest_and_of_equals_the_first():
    rng = np.random.default_rng(2)
    for k, spread in ((1, 5), (4, 5), (40, 2), (200, 3), (60, 10**8)):
        centroids, vectors = rng.integers(-spread, spread + 1, (k, 5)), rng.integers(-spread, spread + 1, (500, 5))
        far = ((vectors[:, None] - centroids) ** 2).sum(-1)
        label, best = clustering.VantagePointTree(centroids).nearest(vectors)
        assert (label == far.argmin(1)).all() and (best == far.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    values, df = made_up(spark)
    x = np.floor(values.astype(float) * 256).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"s{i}".encode()).hexdigest())
    centroids = x[order[:30]].copy()
    for _ in range(3):
        label = ((x[:, None] - centroids) ** 2).sum(-1).argmin(1)
        centroids = np.array([x[label == c].sum(0) // (label == c).sum() if (label == c).any() else centroids[c] for c in range(30)])
    far = ((x[:, None] - centroids) ** 2).sum(-1)
    label, best = far.argmin(1), far.min(1)
    got = {r["vec_id"]: r for r in clustering.cluster(df, 30, 3, 6, 256, "s").collect()}
    assert sorted(got) == list(range(len(x)))
    for i, r in got.items():
        assert (r["cluster"], r["distance"], r["centroid"]) == (label[i], best[i], centroids[label[i]].tolist())
        assert (r["cluster_inertia"], r["inertia"]) == (best[label == label[i]].sum(), best.sum())


def test_few_and_no_vectors(spark):
    _, df = made_up(spark)
    assert {r["distance"] for r in clustering.cluster(df.where("vec_id < 3"), 5, 2, 6).collect()} == {0}
    assert clustering.cluster(df.where("vec_id >= 1000"), 5, 2, 6).collect() == []
    assert whitening.whiten(df.where("vec_id < 0")).collect() == []
    assert whitening.whiten(df.where("vec_id = 1")).collect() == []


def test_whitening_equals_plain_algebra(spark):
    values, df = made_up(spark)
    x = np.floor(values.astype(float) * 1024)
    n, near = len(x), x - x.mean(0)
    e, v = np.linalg.eigh(near.T @ near / n)
    e, v = e[::-1], v[:, ::-1]
    whole = x.astype(np.int64)
    deviation = ((n * whole - whole.sum(0)) ** 2).sum(1)
    rows = whitening.whiten(df, components=4).collect()
    assert len(rows) == 4 * n
    got = np.zeros((n, 4))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and int(r["deviation"]) == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], e[r["component"] - 1] / e.sum(), rel_tol=1e-9)
    want = near @ v[:, :4] / np.sqrt(e[:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(got.T @ want / n, np.diag(np.sign((got * want).sum(0))), atol=1e-9)


def test_no_more_components_than_directions(spark):
    rows = [(i, [float(i % 5), float(i % 5), 1.0, float(i % 3)]) for i in range(60)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert {r["component"] for r in got} == {1, 2} and abs(sum(r["explained"] for r in got) / 60 - 1) < 1e-9


@pytest.mark.parametrize("values", [
    np.linspace(0.1, 9, 40), np.full(30, 2.0), np.r_[np.ones(5), np.full(6, 0.5), np.zeros(20)], 10.0 ** -np.arange(30), np.r_[1e6, np.linspace(1, 1.01, 40)]])
def test_contour_integration_misses_no_eigenvalue(values):
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, axes = eigen.largest(matrix, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * values.max(), rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-12) and np.allclose(matrix @ axes, axes * found, atol=1e-12 * values.max())


def test_inertia_with_zeros_on_the_diagonal():
    matrix = np.array([[0.0, 2, 0, 1], [2, 0, 1, 0], [0, 1, 0, 3], [1, 0, 3, 0]])
    for shift in (-4.1, -2.0, 0.0, 0.5, 3.9):
        assert eigen.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
