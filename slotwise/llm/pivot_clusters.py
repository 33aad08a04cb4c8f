"""Exact k-means of integer vectors with a stored table of pivot distances.

Each vector's distances to a few fixed pivots are computed once and stored
beside it.  In every round the difference between a vector's and a centroid's
distance to the same pivot is a lower bound of the distance between the two,
so most centroids are ruled out without reading the vector's components.  The
others get exact integer distances.  Tasks send only sums for each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table
from slotwise.llm.top_k import integer_vectors
from slotwise.session import new_run_dir

CLUSTERS = 8
ROUNDS = 10
PIVOTS = 16
DIMENSIONS = 64
SCALE = 1024
_ROWS = 8192


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; ties go to the smaller number."""
    own = np.sqrt(np.stack([_squared(centroids, p) for p in pivots], axis=1).astype(float))
    lower = np.zeros((len(vectors), len(centroids)))
    for k in range(len(pivots)):
        np.maximum(lower, np.abs(to_pivots[:, k, None] - own[:, k]), out=lower)
    lower -= 1e-12 * (to_pivots.max(initial=0) + own.max(initial=0))  # more than rounding can add
    exact = np.full(lower.shape, np.iinfo(np.int64).max)

    def measure(wanted: np.ndarray) -> None:
        for c in range(len(centroids)):
            rows = np.flatnonzero(wanted[:, c])
            exact[rows, c] = _squared(vectors[rows], centroids[c])

    likely = lower.argmin(axis=1)[:, None] == np.arange(len(centroids))
    measure(likely)
    measure(~likely & (lower <= np.sqrt(exact.min(axis=1).astype(float))[:, None]))
    return exact.argmin(axis=1), exact.min(axis=1)


def _measure_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("v"))
            far = np.sqrt(np.stack([_squared(vectors, p) for p in pivots], axis=1).astype(float))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "v": batch.column("v"), "far": list(far)})

    return run


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            vectors = _matrix(part.column("v"))
            yield part.column("id"), vectors, *nearest(vectors, _matrix(part.column("far")), centroids, pivots)


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, pivots):
            for c in range(len(centroids)):
                total[c] += vectors[cluster == c].sum(axis=0)
            n += np.bincount(cluster, minlength=len(n))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(n), dtype=np.int32), "n": n, "total": list(total)})

    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_pydict({"id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    return run


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "3",
                    id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
                    scale: int = SCALE, pivots: int = PIVOTS) -> DataFrame:
    """id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    Components become floor(scale * x).  Vectors of another length, null ones
    and those with a null or non-finite component are left out.  The centroids
    start as the vectors with the smallest sha256 of ``seed:id``; fewer vectors
    than ``clusters`` make fewer clusters.  Repeated rows each count, and rows
    without an id are clustered but start no centroid while others can.
    ``distance`` is squared; the inertias sum it over the cluster and over all.
    Raises OverflowError if a squared distance could exceed 62 bits.
    """
    spark = table.sparkSession
    vectors = integer_vectors(table.where(F.size(vector_col) == dimensions), id_col, vector_col, scale)
    largest = vectors.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0
    if 4 * dimensions * largest * largest >= 1 << 62:
        raise OverflowError("squared distances exceed 62 bits")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = np.array([r["v"] for r in vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters + pivots).collect()],
                     np.int64)
    if not len(first):
        return spark.createDataFrame([], f"{id_col} long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids, fixed = first[:clusters], first[-pivots:]
    folder = new_run_dir(spark, "clusters")
    vectors.mapInArrow(_measure_pivots(fixed), "id long, v array<long>, far array<double>").write.parquet(f"{folder}/pivots")
    measured = spark.read.parquet(f"{folder}/pivots")
    for _ in range(rounds):
        sums = (measured.mapInArrow(_sums(centroids, fixed), "cluster int, n long, total array<long>").groupBy("cluster")
                .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)]).alias("total")))
        moved = centroids.copy()
        for row in sums.where("n > 0").collect():
            moved[row["cluster"]] = [x // row["n"] for x in row["total"]]
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    measured.mapInArrow(_assign(centroids, fixed), "id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame([(c, own, sum(inertia.values()), ",".join(map(str, centroids[c].tolist())))
                                     for c, own in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))


def cluster_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
