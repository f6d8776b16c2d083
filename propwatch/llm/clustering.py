"""Clusters of vectors around centroids, found through a vantage-point tree.

Vectors become integers, so that distances and means are exact and every run gives the same clusters. In each
round the driver builds a tree over the centroids, a fixed small number, and broadcasts it. Every vector then
visits the tree's nodes by their least possible distance and stops when none can hold a centroid at least as
near as the best one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.vectors import finite_vectors, list_column
from propwatch.session import shared_dir

LEAF = 4               # centroids in a leaf
BATCH = 4096           # vectors searched together


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if 4 * int(largest) ** 2 * a.shape[1] < 2**53:      # doubles hold all sums exactly
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


@dataclass
class _Node:
    """Centroids to compare, the first of them being the vantage point, and for each child the node's number
    and the range of distances between the vantage point and the child's centroids."""

    members: np.ndarray
    children: list[tuple[int, float, float]]


class VantagePointTree:
    """A tree over the rows of an integer matrix. Below each vantage point one half of the others is nearer
    to it than the other half."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(_Node(members, []))
        if len(members) > LEAF:
            far = np.sqrt(squared_distances(self.centroids[members], self.centroids[members[:1]])[:, 0])
            order = np.argsort(far[1:], kind="stable") + 1
            self.nodes[number].members = members[:1]
            for half in np.array_split(order, 2):
                self.nodes[number].children.append((self._grow(members[half]), far[half].min(), far[half].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, squared distance) of the centroid nearest to each vector; of equally near ones the first.

        All vectors step together, each to the open node that is best for itself."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        label = np.zeros(len(vectors), np.int64)
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        own = np.arange(len(vectors))
        while len(own):
            node = least[own].argmin(axis=1)
            # A node at exactly the best distance may hold an equally near centroid with a smaller number.
            open_ = least[own, node] <= np.sqrt(best[own])
            own, node = own[open_], node[open_]
            for k in np.unique(node):
                self._visit(k, own[node == k], vectors, best, label, least)
        return label, best

    def _visit(self, k: int, own: np.ndarray, vectors: np.ndarray, best: np.ndarray, label: np.ndarray, least: np.ndarray) -> None:
        members, bound = self.nodes[k].members, least[own, k].copy()
        least[own, k] = np.inf
        far = squared_distances(vectors[own], self.centroids[members])
        for i, centroid in enumerate(members):
            nearer = (far[:, i] < best[own]) | ((far[:, i] == best[own]) & (centroid < label[own]))
            best[own[nearer]], label[own[nearer]] = far[nearer, i], centroid
        to_vantage = np.sqrt(far[:, 0])
        for child, low, high in self.nodes[k].children:
            # Rounded roots must not make the least distance larger than it is.
            gap = np.maximum(to_vantage - high, low - to_vantage) - 1e-12 * (to_vantage + high)
            least[own, child] = np.maximum(bound, gap)


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, values) of the vectors that count, their values multiplied by ``scale`` and rounded down."""
    rows, values = finite_vectors(column, dims)
    values = np.floor(values * scale)
    fits = np.abs(values).max(axis=1, initial=0) < isqrt(2**63 // dims) // 2
    return rows[fits], values[fits].astype(np.int64)


def _first_centroids(own: DataFrame, k: int, dims: int, scale: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose salted ids have the smallest hashes."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, values = whole_numbers(b.column(1), dims, scale)
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows)), list_column(values)], ["id", "x"])

    first = (own.mapInArrow(kept, f"id {own.schema['id'].dataType.simpleString()}, x array<bigint>")
             .orderBy(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256).asc_nulls_last(), "x").limit(k).collect())
    return np.array([r["x"] for r in first], np.int64).reshape(-1, dims)


def _next_centroids(own: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays.

    Every task adds up its own vectors, so that only sums are shuffled."""
    k, dims = centroids.shape
    tree = own.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for b in batches:
            values = whole_numbers(b.column(1), dims, scale)[1]
            for i in range(0, len(values), BATCH):
                label = tree.value.nearest(values[i:i + BATCH])[0]
                order = np.argsort(label, kind="stable")
                found, starts = np.unique(label[order], return_index=True)
                total[found] += np.add.reduceat(values[i:i + BATCH][order], starts)
                count += np.bincount(label, minlength=k)
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(count[found]), list_column(total[found])], ["cluster", "n", "x"])

    parts = own.mapInArrow(sums, "cluster bigint, n bigint, x array<bigint>").select("cluster", "n", F.posexplode("x"))
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).collect():
        moved[r["cluster"], r["pos"]] = r["sum"] // r["n"]
    return moved


def cluster(vectors: DataFrame, k: int, rounds: int = 5, dims: int = 64, scale: int = 256, salt: str = "", id_col: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every vector of ``dims`` finite numbers.

    ``distance`` is the squared one to the cluster's centroid, in units of 1 / ``scale``; the inertias add it up
    over the cluster and over all. Vectors that are null, hold nulls or non-finite numbers, have other lengths or are
    too large for 64-bit distances are left out. Repeated rows count and stay; with fewer than ``k`` vectors there
    are as many clusters; without any the result is empty. ``vectors`` are read once a round, so pass a stored table."""
    spark, own = vectors.sparkSession, vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
    shared_dir(spark)
    centroids = _first_centroids(own, k, dims, scale, salt)
    out = f"vec_id {own.schema['id'].dataType.simpleString()}, cluster int, distance bigint"
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(own, centroids, scale)
    tree = spark.sparkContext.broadcast(VantagePointTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, values = whole_numbers(b.column(1), dims, scale)
            for i in range(0, len(rows), BATCH):
                label, far = tree.value.nearest(values[i:i + BATCH])
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows[i:i + BATCH])), pa.array(label.astype(np.int32)), pa.array(far)],
                                                 ["vec_id", "cluster", "distance"])

    found = own.mapInArrow(assigned, out).checkpoint()
    inertia = {r["cluster"]: int(r["n"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    about = spark.createDataFrame([(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
