"""Clustering of vectors around centroids, in exact integers.

Vectors are turned along their principal axes once. Stored beside each are its
leading coordinates there and the length of what they leave out. From these
alone follows a lower bound of its distance to any centroid: the distance of
the leading coordinates, plus the squared difference of the two lengths. Only
centroids whose bound isn't above the distance to the likeliest one are then
compared in full, in integers. So rounding never decides a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.llm.store import stored

#: Coordinates kept along the principal axes.
LEADING = 8
#: Far above the rounding of a bound, relative to the squared lengths in it.
SLACK = 1e-9


@dataclass(frozen=True)
class Axes:
    """The middle of all vectors and their leading directions, as columns."""

    middle: np.ndarray
    directions: np.ndarray

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the length of the rest."""
        x = x - self.middle
        lead = x @ self.directions
        return lead, np.sqrt(np.maximum((x * x).sum(1) - (lead * lead).sum(1), 0))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and x: floor(scale * component) of the vectors that have exactly
    `size` components, all of them finite numbers."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size("embedding") == size) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("x")
    )


def principal_axes(vectors: DataFrame, size: int) -> Axes:
    """From the moments of all vectors. What reaches the driver is one number
    for each pair of components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.hstack([matrix(batch.column("x"), size).astype(float), np.ones((batch.num_rows, 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    rows = vectors.select("x").mapInArrow(add_up, "cell long, total double").groupBy("cell").sum("total").toPandas()
    total = np.zeros((size + 1) ** 2)
    total[rows["cell"]] = rows["sum(total)"]
    total = total.reshape(size + 1, size + 1) / max(total[-1], 1)
    middle = total[-1, :-1]
    _, directions = np.linalg.eigh(total[:-1, :-1] - np.outer(middle, middle))
    return Axes(middle, directions[:, ::-1][:, :LEADING])


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes):
    """Number of the nearest centroid of each row (the smaller one if equal)
    and its squared distance."""
    c_lead, c_rest = axes.project(centroids)
    low = ((lead[:, None] - c_lead) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    low -= SLACK * (1 + (lead**2).sum(1) + rest**2)[:, None] + SLACK * ((c_lead**2).sum(1) + c_rest**2)
    likely = ((x - centroids[low.argmin(1)]) ** 2).sum(1)
    row, c = np.nonzero(low <= likely[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, c] = ((x[row] - centroids[c]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(x)), best]


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: str = "1"
) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia (distances
    added up over the cluster and over all) and centroid_sha256 (of the
    centroid's components as text) for `vectors` (vec_id, embedding).

    Vectors with another number of components, or with one that is null or not
    finite, are left out. Components become integers by `scale`; a squared
    distance must fit 64 bits. The first centroids are the k vectors with the
    smallest hash of their id, or all if there are fewer. Each round assigns
    all vectors and moves each centroid to the floor of their mean; one without
    vectors stays. Equal vectors share a cluster. No vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, size, scale)
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn, "vec_id", "x").limit(k).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids, axes = np.array([r["x"] for r in first], np.int64), principal_axes(whole, size)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = axes.project(matrix(batch.column("x"), size))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), lead.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "x", "lead", "rest"])

    turned = stored(whole.mapInArrow(turn, "vec_id long, x array<long>, lead array<double>, rest double"), "turned-vectors")

    def assigned(batch: pa.RecordBatch, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, lead = matrix(batch.column("x"), size), matrix(batch.column("lead"), axes.directions.shape[1])
        return x, *nearest(x, lead, batch.column("rest").to_numpy(), at, axes)

    def moved(at: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(at), size + 1), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, at)
                for c in np.unique(cluster):
                    mine = x[cluster == c]
                    total[c] += np.append(mine.sum(0), len(mine))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

        rows = turned.mapInArrow(add_up, "cell long, total long").groupBy("cell").sum("total").toPandas()
        total = np.zeros((len(at), size + 1), np.int64)
        total.ravel()[rows["cell"]] = rows["sum(total)"]
        return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), at)

    for _ in range(rounds):
        centroids = moved(centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    found = stored(turned.mapInArrow(final, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), hashes[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
