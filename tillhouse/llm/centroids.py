"""Clusters of vectors around centroids, exact in integers, with a tournament between bisectors.

Between any two centroids lies a plane of points that are equally far from both. A vector's
side of it, the sign of one integer sum, says which centroid is nearer. Each vector starts with
centroid 0 and meets the others in turn; the loser of each test is out. So k - 1 signs find the
nearest of k centroids, and only the distance to the winner is computed.

Spark assigns vectors where they lie and adds up sums of components; only k centroids travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.rows import settled

#: Integer components stay within this bound, so that squared distances over 64 of them fit 64 bits.
LARGEST = 1 << 27
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass(frozen=True)
class Bisectors:
    """Centroids with the plane between every two of them: a normal and a threshold."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids * centroids).sum(axis=1)
        return cls(centroids, 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None])

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's nearest centroid; of equally near ones the smallest."""
        best = np.zeros(len(points), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, points: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Squared distance of each point to its own centroid."""
        gap = points - self.centroids[own]
        return np.einsum("ij,ij->i", gap, gap)


def integer_points(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``point``, the floor of ``scale`` times each component, of all complete vectors."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            batch = batch.filter(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(column), size), False))
            flat = batch.column("vector").flatten()
            values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            # A null component has become NaN.
            whole = np.isfinite(values).all(axis=1)
            points = np.floor(np.clip(values[whole], -LARGEST, LARGEST) * scale).clip(-LARGEST, LARGEST).astype(np.int32)
            offsets = pa.array(np.arange(len(points) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(whole)), pa.ListArray.from_arrays(offsets, pa.array(points.ravel()))], names=["vec_id", "point"])

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(convert, "vec_id long, point array<int>")


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the points nearest to it; one without points stays."""
    planes, (k, size) = Bisectors.between(centroids), centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            found = _matrix(batch.column("point"), size)
            own = planes.nearest(found)
            for cluster in np.unique(own):
                members = found[own == cluster]
                sums[cluster] += np.append(members.sum(axis=0), len(members))
        place = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], names=["place", "total"])

    sums = np.zeros(k * (size + 1), dtype=np.int64)
    for row in points.mapInArrow(total, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(k, size + 1)
    members = sums[:, -1:]
    return np.where(members > 0, sums[:, :-1] // np.maximum(members, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` of moving them to their members' mean.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``, a
    digest of the cluster's final centroid. All figures are exact integers for components
    times ``scale``, rounded down. Centroids start as the vectors whose ids have the smallest hashes.

    Vectors that are null, of another length than ``size``, or hold a null or non-finite
    component are left out. Fewer vectors than ``clusters`` give as many clusters, none give
    no rows. Repeated rows each count. A null id hashes like an empty one. Integers beyond
    2**27 count as that bound; a sum of distances that exceeds 64 bits is null. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    points = settled(integer_points(vectors, size, scale, id_col, vector_col))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(chance, "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([row["point"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = moved(points, centroids)
    planes = Bisectors.between(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("point"), size)
            own = planes.nearest(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(planes.distances(found, own))], names=["vec_id", "cluster", "distance"])

    assigned = settled(points.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(c, fits(total), fits(sum(sums.values())), digest(centroids[c])) for c, total in sums.items()]
    # One row for each cluster.
    labels = F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return assigned.join(labels, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
