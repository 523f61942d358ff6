"""Grouping vectors around centroids, exactly and with few comparisons.

A principal component analysis turns the vectors so that their leading coordinates
hold most of what tells them apart.  Only those are kept, with the length of the
rest.  The distance between the leading coordinates of a vector and a centroid, plus
the squared difference of the two lengths, is never more than their whole distance.
So most centroids are ruled out by a few coordinates, and those left are compared in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.vectors import matrix, spread, whole_numbers

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Leading coordinates kept of each vector.
LEADING = 24
_ROWS = 2048
# Rounding errors of the turned coordinates, as a share of the squared lengths, stay below this.
_ERROR = 1e-9


def axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The principal axes of ``whole``, as columns, those with most variance first."""
    if vectors.limit(2).count() < 2:
        return np.eye(dimensions)
    found = PCA(k=dimensions, inputCol="_vector", outputCol="_turned").fit(
        vectors.select(array_to_vector(F.col("whole").cast("array<double>")).alias("_vector")))
    return found.pc.toArray()


def turn(whole: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """The leading coordinates of vectors, and as a last one the length of the rest."""
    turned = whole @ axes
    return np.column_stack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)])


def nearest(whole: np.ndarray, turned: np.ndarray, centroids: np.ndarray, turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its
    squared distance."""
    def distance(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.square(whole[rows].astype(np.int64) - centroids[columns]).sum(axis=1)

    lengths = np.square(turned).sum(axis=1)[:, None] + np.square(turned_centroids).sum(axis=1)
    bound = lengths * (1 - _ERROR) - 2 * turned @ turned_centroids.T
    likely = distance(np.arange(len(whole)), bound.argmin(axis=1))
    row, column = np.nonzero(bound <= likely[:, None])
    exact = distance(row, column)
    heads = np.searchsorted(row, np.arange(len(whole)))
    least = np.minimum.reduceat(exact, heads) if len(heads) else exact
    hits = np.flatnonzero(exact == least[row])
    return column[hits[np.searchsorted(row[hits], np.arange(len(whole)))]], least


def assign(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray, leading: int, sums: bool = False) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of each vector or, with ``sums``, the
    number and sum of the vectors of each cluster, once for every batch."""
    turned_centroids = turn(centroids, axes, leading)

    def batch_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, turned = matrix(batch.column("whole"), centroids.shape[1]), matrix(batch.column("turned"), leading + 1)
            found = [nearest(whole[a : a + _ROWS], turned[a : a + _ROWS], centroids, turned_centroids) for a in range(0, len(whole), _ROWS)]
            cluster, distance = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
            if not sums:
                yield pa.record_batch([batch.column("vec_id"), pa.array(cluster, pa.int32()), distance], ["vec_id", "cluster", "distance"])
                continue
            order = np.argsort(cluster, kind="stable")
            present, heads = np.unique(cluster[order], return_index=True)
            totals = np.add.reduceat(whole[order], heads, axis=0, dtype=np.int64) if len(heads) else np.zeros((0, 1))
            yield pa.record_batch(
                [pa.array(present, pa.int32()), np.diff(np.append(heads, len(order))), pa.array(list(totals), pa.list_(pa.int64()))],
                ["cluster", "vectors", "total"])

    kind = "cluster int, vectors long, total array<long>" if sums else "vec_id long, cluster int, distance long"
    return vectors.mapInArrow(batch_clusters, kind)


def moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without any stay."""
    total = F.array(*(F.sum(F.col("total")[k]) for k in range(centroids.shape[1])))
    sums = assign(vectors, centroids, axes, leading, sums=True).groupBy("cluster").agg(F.sum("vectors").alias("vectors"), total.alias("total"))
    centroids = centroids.copy()
    for row in sums.collect():
        centroids[row.cluster] = np.array(row.total, np.int64) // row.vectors
    return centroids


def cluster(
    rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED, leading: int = LEADING,
) -> tuple[DataFrame, np.ndarray]:
    """Group the vectors of ``rows`` (``vec_id``, ``embedding``) around centroids.

    Components count as ``floor(scale * x)``.  Vectors that don't have exactly
    ``dimensions`` components, or have one that is null or not finite, are left out.
    The first centroids are the vectors with the smallest hash of seed and id; in each
    of the ``rounds`` they move to the mean of their vectors, rounded down.  Returns
    ``vec_id``, ``cluster`` and ``distance`` (squared; of equally near centroids the
    first counts), and the centroids.

    Repeated rows are vectors of their own; so are rows without an id, which are never
    first centroids while others are left.  With fewer vectors than ``clusters``, each
    is a first centroid.
    """
    whole = rows.where(F.size("embedding") == dimensions).select(F.col("vec_id").cast("long"), whole_numbers("embedding", scale).alias("whole"))
    whole = stored(spread(whole.where("whole is not null"), "vec_id", "whole"), "whole vectors")
    directions = axes(whole, dimensions)
    leading = min(leading, dimensions)

    def turned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = turn(matrix(batch.column("whole"), dimensions), directions, leading)
            yield batch.append_column("turned", pa.FixedSizeListArray.from_arrays(values.ravel(), leading + 1).cast(pa.list_(pa.float64())))

    vectors = stored(whole.mapInArrow(turned, "vec_id long, whole array<int>, turned array<double>"), "turned vectors")
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(named.asc_nulls_last(), "whole").limit(clusters).select("whole").collect()
    centroids = np.array([r.whole for r in first], np.int64).reshape(len(first), dimensions)
    if len(first):
        centroids = reduce(lambda found, _: moved(vectors, found, directions, leading), range(rounds), centroids)
    return assign(vectors, centroids, directions, leading), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings; with the squared distances summed over each cluster
    and over all, and a checksum of the cluster's centroid."""
    assigned, centroids = cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    assigned = stored(assigned, "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(k, total, sum(inertia.values()), checksums[k]) for k, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
