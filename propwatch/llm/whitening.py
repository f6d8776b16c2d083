"""Whitening of vectors: projection on the leading components of their covariance, each scaled to variance 1.

Vectors become integers, so that sums and the covariance are exact whatever the order of the additions. Spark adds
up the covariance, whose size depends on the length of the vectors alone; the driver finds its components by
contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm import eigen
from propwatch.llm.vectors import finite_vectors, list_column

LARGEST = 2**20        # vectors with larger entries, after scaling, are left out
BATCH = 2048           # so many products of such entries add up exactly in doubles
NEGLIGIBLE = 1e-12     # part of the total variance below which a component is rounding noise


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, values) of the vectors that count, their values multiplied by ``scale`` and rounded down."""
    rows, values = finite_vectors(column, dims)
    values = np.floor(values * scale)
    fits = np.abs(values).max(axis=1, initial=0) <= LARGEST
    return rows[fits], values[fits]


def added_up(own: DataFrame, dims: int, scale: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> np.ndarray:
    """The sum of the arrays that ``part`` makes of all vectors, a batch at a time. Each task sends its own sum."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            values = whole_numbers(b.column(1), dims, scale)[1]
            for i in range(0, len(values), BATCH):
                total = total + part(values[i:i + BATCH])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([list_column(total[None])], ["x"])

    rows = own.mapInArrow(sums, f"x array<{'bigint' if kind.startswith('decimal') else kind}>").select(F.posexplode("x"))
    found = {r["pos"]: r["x"] for r in rows.groupBy("pos").agg(F.sum(F.col("col").cast(kind)).alias("x")).collect()}
    return np.array([int(x) if kind.startswith("decimal") else x for _, x in sorted(found.items())], object if kind.startswith("decimal") else float)


@dataclass
class Whitening:
    """What whitens a vector of whole numbers: their count and sums, and the components as columns, each divided by
    the root of its eigenvalue; ``explained`` is each component's part of the total variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def __post_init__(self):
        # Whole numbers near the means keep all products small; ``offset`` is what they leave of count times mean.
        self.middle = np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)
        self.offset = np.array([self.count * int(m) - s for m, s in zip(self.middle, self.sums)], np.int64)

    def transform(self, values: np.ndarray) -> np.ndarray:
        return (values - self.middle + self.offset / self.count) @ self.components

    def deviations(self, values: np.ndarray) -> list[int]:
        """For each vector the sum of (count * value - sum) squared over its entries, exactly."""
        near = values.astype(np.int64) - self.middle
        squares, mixed, own = (near * near).sum(1), near @ self.offset, sum(int(o) ** 2 for o in self.offset)
        return [self.count**2 * a + 2 * self.count * b + own for a, b in zip(squares.tolist(), mixed.tolist())]


def fit(own: DataFrame, components: int, dims: int, scale: int) -> Whitening | None:
    """The whitening of (id, vector) rows; None without vectors."""
    first = added_up(own, dims, scale, lambda v: np.append(v.sum(0), len(v)).astype(np.int64))
    if not len(first):
        return None
    count, sums = first[-1], first[:-1]
    plain = Whitening(count, sums, np.empty((dims, 0)), np.empty(0))
    middle = plain.middle

    def products(values: np.ndarray) -> np.ndarray:
        near = values - middle
        return (near.T @ near).astype(np.int64).ravel()

    left = -plain.offset.astype(object)
    exact = count * added_up(own, dims, scale, products).reshape(dims, dims) - np.outer(left, left)
    covariance = np.array([[x / count**2 for x in row] for row in exact.tolist()])
    total = covariance.trace()
    k = min(components, eigen.count_above(covariance, NEGLIGIBLE * total)) if total > 0 else 0
    values, axes = eigen.largest(covariance, k)
    return Whitening(count, sums, axes / np.sqrt(values), values / total if k else values)


def identity_error(own: DataFrame, model: Whitening, dims: int, scale: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry, to nine decimals."""
    k = len(model.explained)
    moments = added_up(own, dims, scale, lambda v: (model.transform(v).T @ model.transform(v)).ravel(), "double")
    return round(float(np.abs(moments.reshape(k, k) / model.count - np.eye(k)).max()), 9)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, dims: int | None = None, id_col: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    Entries count in steps of 1 / ``scale``. ``n`` vectors were used; ``deviation`` is the squared distance to
    their mean times n squared; ``explained`` is the component's part of the variance; ``identity_error`` is measured on
    the whitened vectors. Vectors that are null, hold nulls, non-finite or huge numbers, or have another length than ``dims``
    (by default the most common one) are left out. Repeated rows count and stay. There are fewer components where
    the vectors vary in fewer directions, and no rows where they don't vary at all."""
    spark, own = vectors.sparkSession, vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
    schema = (f"vec_id {own.schema['id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if dims is None:
        lengths = own.where("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count()
        most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
        dims = most["dims"] if most else 0
    model = fit(own, components, dims, scale) if dims else None
    if model is None or not len(model.explained):
        return spark.createDataFrame([], schema)
    error, k = identity_error(own, model, dims, scale), len(model.explained)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, values = whole_numbers(b.column(1), dims, scale)
            deviation = pa.array(model.deviations(values), pa.decimal128(38, 0))
            again = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                b.column(0).take(pa.array(rows)).take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(again), model.count)), deviation.take(again), pa.array(model.transform(values).ravel()),
                pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(len(again), error))], schema_names)

    schema_names = [c.split()[0] for c in schema.split(", ")]
    return own.mapInArrow(whitened, schema)
