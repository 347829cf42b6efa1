"""Centroid clustering of vectors in exact integers, with dot products that are kept.

Components become whole numbers, so sums, means and distances are exact and do
not depend on how rows are spread over tasks.  Every vector carries its dot
product with each centroid.  When centroids move, a dot product changes only by
the vector's components times the centroid's changes, so components that did not
change are not touched.  The nearest centroid then follows from the dot products
and the centroids' lengths alone.

After each round the vectors are written with their dot products to the shared
folder; the driver sees nothing but the centroids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, stored

COMPONENTS = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
SEED = 2
# Whole components below this keep every distance within 64 bits.
MAX_COMPONENT = 1 << 27


def whole_vectors(embeddings: DataFrame, size: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``whole``, the integers floor(scale * component), of the usable vectors.

    Left out are vectors that are NULL, have another length or hold components
    that are NULL, not finite or too large for 64-bit distances.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") == size) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT / scale))
    return embeddings.where(usable).select("vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("whole"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash to the smallest values, in that order."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(rank, "whole").limit(count).select("whole").collect()
    return np.array([r.whole for r in rows], np.int64)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _pack(batches):
    """Vectors in binary, with dot products of no centroid yet."""
    for batch in batches:
        if batch.num_rows:
            whole = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), _rows(whole), pa.array([b""] * batch.num_rows, pa.binary())],
                ["vec_id", "vector", "dots"])


def _assign(before: np.ndarray, after: np.ndarray):
    """Bring the dot products from the centroids ``before`` to those ``after`` and choose the nearest."""
    change = after - before
    lengths = (after ** 2).sum(axis=1)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), np.int32).astype(np.int64)
            dots = _matrix(batch.column("dots"), np.int64).copy()
            if not dots.shape[1]:
                dots = np.zeros((len(vectors), len(after)), np.int64)
            for centroid in np.flatnonzero(change.any(axis=1)):
                moved = np.flatnonzero(change[centroid])
                dots[:, centroid] += vectors[:, moved] @ change[centroid, moved]
            distance = lengths - 2 * dots
            nearest = distance.argmin(axis=1)
            squared = distance[np.arange(len(vectors)), nearest] + (vectors ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), _rows(dots), pa.array(nearest.astype(np.int32)),
                 pa.array(squared)], ["vec_id", "vector", "dots", "cluster", "distance"])
    return run


def _add_up(clusters: int):
    """Per task: each cluster's sum of every component, and its size under component -1."""
    def run(batches):
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), np.int32).astype(np.int64)
            if total is None:
                total = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
            np.add.at(total, batch.column("cluster").to_numpy(), np.c_[vectors, np.ones(len(vectors), np.int64)])
        if total is not None:
            cluster, component = np.indices(total.shape)
            component[:, -1] = -1
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.ravel()) for a in (cluster, component, total)], ["cluster", "component", "total"])
    return run


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a centroid without vectors stays."""
    sums = assigned.select("vector", "cluster").mapInArrow(
        _add_up(len(centroids)), "cluster long, component long, total long") \
        .groupBy("cluster", "component").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    total[sums.column("cluster").to_numpy(), sums.column("component").to_numpy()] = sums.column("total").to_numpy()
    size = total[:, -1:]
    return np.where(size > 0, total[:, :-1] // np.maximum(size, 1), centroids)


def cluster_vectors(embeddings: DataFrame, clusters: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
                    size: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` and figures of the cluster for every usable vector.

    The first centroids are ``clusters`` vectors chosen by a hash of their ids.
    Each round assigns all vectors to the nearest centroid (of equally near ones
    the first) and moves every centroid to the mean of its vectors; then they are
    assigned once more.  ``distance`` is squared and in units of ``1 / scale``.
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all;
    ``centroid_sha256`` is a digest of the centroid's components.

    ``whole_vectors`` says which vectors are left out.  Repeated rows each count
    and get one result each.  With fewer vectors than ``clusters`` every vector
    is a centroid; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = whole_vectors(embeddings, size, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia",
                                  "'' centroid_sha256")
    before = np.zeros_like(centroids)
    state = vectors.mapInArrow(_pack, f"vec_id {id_type}, vector binary, dots binary")
    for number in range(rounds + 1):
        state = stored(state.select("vec_id", "vector", "dots").mapInArrow(
            _assign(before, centroids), f"vec_id {id_type}, vector binary, dots binary, cluster int, distance long"),
            "dot-products")
        if number == rounds:
            break
        before, centroids = centroids, _means(state, centroids)
        if (before == centroids).all():  # later rounds would change nothing
            break

    # One row per cluster.
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = spark.createDataFrame(
        [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(figures), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_clustering_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every vector of ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
