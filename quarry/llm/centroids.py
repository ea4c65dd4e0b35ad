"""K-means over integer vectors that looks again only at vectors whose cluster may have changed.

A vector's gap is how much farther its second-nearest centroid is than its nearest.  When
centroids move, gaps shrink by at most the distances moved, so a vector needs a new look
only once those add up to its gap.  Each cluster keeps its vectors in a heap by the total
movement at which their gaps expire.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir

# Vectors whose gap is this close to expiring are looked at too, whatever floats round away.
MARGIN = 1e-6

# Components below this size keep squared distances of up to 64 dimensions within 64 bits.
LARGEST = 1 << 27

HEAP = np.dtype([("expires", "<f8"), ("row", "<i4"), ("cluster", "<i4")])
BLOCK_SCHEMA = "ids array<long>, points binary, heaps binary, totals array<long>"


def whole_vectors(vectors: DataFrame, id_column: str, column: str, dims: int, scale: float) -> DataFrame:
    """``(id, point)``: the vectors with exactly ``dims`` components, none null or not finite, each
    component x as the integer floor(``scale`` * x).  A component too large for exact
    distances fails the job."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where((F.size(column) == dims) & finite)
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    checked = F.when(F.exists(column, lambda x: F.abs(x.cast("double") * scale) >= LARGEST),
                     F.raise_error(F.lit("a vector's component is too large")).cast("boolean")).otherwise(True)
    return kept.where(checked).select(F.col(id_column).cast("long").alias("id"), scaled.alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors of ``points (id, point)`` with the smallest SHA-256 of ``seed:id``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    return np.array([r.point for r in rows], np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of vectors: a block that keeps its own heaps.  At first all vectors
    are in the first cluster, with their gaps expired."""
    for batch in batches:
        heap = np.zeros(len(batch), HEAP)
        heap["expires"], heap["row"] = -np.inf, np.arange(len(batch))
        points = batch.column("point").flatten().to_numpy().astype("<i4")
        yield pa.record_batch({"ids": pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                               "points": pa.array([points.tobytes()]), "heaps": pa.array([heap.tobytes()]),
                               "totals": pa.array([[]], pa.list_(pa.int64()))})


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, a row for each centroid."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids])


def reassign(points: np.ndarray, heaps: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """The heaps after the centroids moved.  ``drift`` is how much each cluster's gaps may have
    shrunk since the start.

    Only vectors whose gap has expired leave their heap and are compared with all centroids;
    the nearest one takes them, ties going to the smaller number."""
    clusters = [[*zip(h["expires"].tolist(), h["row"].tolist())] for h in (heaps[heaps["cluster"] == c] for c in range(len(centroids)))]
    expired = []
    for heap, limit in zip(clusters, (drift + MARGIN * (1 + drift)).tolist()):
        heapify(heap)   # already in heap order but for the first time
        while heap and heap[0][0] <= limit:
            expired.append(heappop(heap)[1])
    if expired:
        distances = squared_distances(points[expired], centroids)
        nearest = distances.argmin(axis=0)
        second = np.partition(distances, 1, axis=0)[1] if len(centroids) > 1 else np.full(len(expired), np.inf)
        expires = np.sqrt(second) - np.sqrt(distances.min(axis=0)) + drift[nearest]
        for at, row, cluster in zip(expires.tolist(), expired, nearest.tolist()):
            heappush(clusters[cluster], (at, row))
    return np.array([(at, row, c) for c, heap in enumerate(clusters) for at, row in heap], HEAP)


def _round(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """Brings every block's heaps up to date and totals up its clusters: the number of vectors,
    then their summed components."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b.slice(i, 1) for b in batches for i in range(len(b))):
            points = np.frombuffer(block.column("points")[0].as_py(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            heaps = reassign(points, np.frombuffer(block.column("heaps")[0].as_py(), HEAP), centroids, drift)
            totals = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
            for c in range(len(centroids)):
                own = points[heaps["row"][heaps["cluster"] == c]]
                totals[c] = len(own), *own.sum(axis=0)
            yield pa.record_batch({"ids": block.column("ids"), "points": block.column("points"),
                                   "heaps": pa.array([heaps.tobytes()]), "totals": pa.array([totals.ravel()], pa.list_(pa.int64()))})

    return step


def _assigned(centroids: np.ndarray) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b.slice(i, 1) for b in batches for i in range(len(b))):
            points = np.frombuffer(block.column("points")[0].as_py(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            heaps = np.frombuffer(block.column("heaps")[0].as_py(), HEAP)
            cluster = np.zeros(len(points), np.int32)
            cluster[heaps["row"]] = heaps["cluster"]
            yield pa.record_batch({"id": block.column("ids").flatten(), "cluster": pa.array(cluster),
                                   "distance": pa.array(((points - centroids[cluster]) ** 2).sum(axis=1))})

    return rows


def cluster_vectors(points: DataFrame, k: int, rounds: int, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """K-means over ``points (id, point)`` of integers: ``(id, cluster, distance)`` for each vector,
    with its squared distance, and the final centroids.

    Each round assigns the vectors, then moves every centroid that has some to the rounded
    down mean of its own; at the end the vectors are assigned once more.  All figures are
    exact.  With fewer than ``k`` vectors each is a centroid; without vectors there are none.
    Repeated rows count each time.

    The vectors lie in blocks with their heaps, which a round reads and writes once in the
    shared folder.  Only the clusters' totals and centroids pass through the driver."""
    spark = points.sparkSession
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids
    blocks = points.mapInArrow(_pack, BLOCK_SCHEMA)
    drift = np.zeros(len(centroids))
    for left in range(rounds, -1, -1):
        blocks = _written(spark, blocks.mapInArrow(_round(centroids, drift), BLOCK_SCHEMA))
        if left:
            moved = _means(blocks, centroids)
            steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(float))
            others = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
            centroids, drift = moved, drift + steps + others
    return blocks.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), centroids


def _written(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    folder = new_output_dir(spark, "vector_blocks")
    blocks.write.parquet(folder)
    return spark.read.parquet(folder)


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded down mean of each cluster; an empty one keeps its centroid."""
    sums = blocks.select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = np.zeros(len(centroids) * (1 + centroids.shape[1]), object)
    for r in sums:
        totals[r["at"]] = int(r.total)
    return np.array([[s // n for s in own] if n else old for (n, *own), old in zip(totals.reshape(len(centroids), -1), centroids)], np.int64)


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """The SHA-256 of each centroid's components, written as decimals with commas."""
    return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
