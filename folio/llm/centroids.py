"""Centroid clustering whose assignment step is a threshold search.

Each dimension keeps its centroid values in a sorted list. A vector enters every
list at its own value and walks outward, always to the nearer side, so that it
meets the centroids of each dimension by growing distance. A centroid met for the
first time gets its exact distance. The nearest unmet values form a frontier: no
centroid that is still unmet everywhere can be nearer than the sum of the
frontier's squared distances. The search ends when this sum strictly exceeds the
best exact distance, so ties are always seen.

Components are whole numbers, which makes distances and means exact and the
outcome independent of how the vectors are split over tasks. Tasks send one sum
per centroid and dimension; only centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import ensure_shared_dir

VECTORS_AT_ONCE = 2048


def greatest_component(dimensions: int) -> int:
    """Components beyond this size are held to it, so that a squared distance fits 64 bits."""
    return isqrt((1 << 62) // dimensions) // 2


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller number) and its squared distance."""
    count, dimensions = vectors.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Row 0 and the last row stand outside the lists.
    values = np.pad(np.take_along_axis(centroids, order, axis=0), ((1, 1), (0, 0)))
    columns = np.arange(dimensions)
    above = np.empty((count, dimensions), np.int64)
    for d in columns:
        above[:, d] = 1 + np.searchsorted(values[1:-1, d], vectors[:, d])
    below = above - 1
    best = np.full(count, np.iinfo(np.int64).max)
    chosen = np.zeros(count, np.int64)
    met = np.zeros((count, len(centroids)), bool)
    searching = np.arange(count)
    none_left = 2 * greatest_component(dimensions) + 1  # farther than any centroid

    def gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        down = np.where(low > 0, x - values[low, columns], none_left)
        up = np.where(high <= len(centroids), values[high, columns] - x, none_left)
        return down, up

    down, up = gaps(vectors, below, above)
    for _ in range(len(centroids)):
        downward = down <= up
        step = np.where(downward, below, above)
        found = order[step - 1, columns]
        below, above = below - downward, above + ~downward
        fresh = np.zeros((len(searching), len(centroids)), bool)
        np.put_along_axis(fresh, found, True, axis=1)
        fresh &= ~met[searching]
        met[searching] |= fresh
        for c in np.flatnonzero(fresh.any(axis=0)):
            rows = searching[fresh[:, c]]
            distance = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < chosen[rows]))
            best[rows[nearer]], chosen[rows[nearer]] = distance[nearer], c
        down, up = gaps(vectors[searching], below, above)
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        open_still = frontier <= best[searching]
        if not open_still.any():
            break
        searching, below, above = searching[open_still], below[open_still], above[open_still]
        down, up = down[open_still], up[open_still]
    return chosen, best


def whole_components(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """A list column as a matrix of whole numbers: each component times ``scale``, rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    greatest = greatest_component(dimensions)
    return np.clip(np.floor(flat * scale), -greatest, greatest).astype(np.int64).reshape(-1, dimensions)


def usable_vectors(vectors: DataFrame, dimensions: int, vector_col: str) -> DataFrame:
    """The rows whose vector has exactly ``dimensions`` components, none of them null or non-finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == dimensions) & F.coalesce(finite, F.lit(False)))


def first_centroids(
    usable: DataFrame, count: int, dimensions: int, scale: int, seed: int, id_col: str, vector_col: str
) -> np.ndarray:
    """The vectors whose SHA-256 of seed and id is smallest; equal ids follow by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = usable.select(key.alias("key"), F.col(vector_col).alias("vector")).orderBy("key", "vector").limit(count).collect()
    flat = pa.array([row["vector"] for row in rows], pa.list_(pa.float64()))
    return whole_components(flat, dimensions, scale)


def _assign(usable: DataFrame, centroids: np.ndarray, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Every usable vector's id, ``cluster`` and squared ``distance``."""
    shared = usable.sparkSession.sparkContext.broadcast(centroids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                found = nearest(whole_components(part.column(1), shared.value.shape[1], scale), shared.value)
                yield pa.record_batch([part.column(0), pa.array(found[0], pa.int32()), pa.array(found[1])], names)

    names = ["id", "cluster", "distance"]
    chosen = usable.select(F.col(id_col).alias("id"), vector_col)
    made = chosen.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).schema
    return chosen.mapInArrow(search, made)


def _means(usable: DataFrame, centroids: np.ndarray, scale: int, vector_col: str) -> np.ndarray:
    """The componentwise mean of each centroid's vectors, rounded down; a centroid without any stays."""
    shared = usable.sparkSession.sparkContext.broadcast(centroids)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dimensions = shared.value.shape
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = whole_components(batch.column(0).slice(start, VECTORS_AT_ONCE), dimensions, scale)
                clusters, _ = nearest(part, shared.value)
                order = np.argsort(clusters, kind="stable")
                present, starts = np.unique(clusters[order], return_index=True)
                sums[present] += np.add.reduceat(part[order], starts, axis=0)
                sizes += np.bincount(clusters, minlength=count)
        some = np.flatnonzero(sizes)
        columns = {
            "cluster": np.repeat(some, dimensions),
            "dimension": np.tile(np.arange(dimensions), len(some)),
            "total": sums[some].ravel(),
            "size": np.repeat(sizes[some], dimensions),
        }
        yield pa.RecordBatch.from_pydict(columns)

    parts = usable.select(vector_col).mapInArrow(total, "cluster bigint, dimension bigint, total bigint, size bigint")
    summed = parts.groupBy("cluster", "dimension").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size")
    )
    moved = centroids.copy()
    for row in summed.collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["size"]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors around ``count`` centroids that move ``rounds`` times to the mean of their vectors.

    Returns per usable vector its id, ``cluster``, squared ``distance`` to the
    cluster's centroid, ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all; null beyond 64 bits) and ``centroid`` (array of
    bigint). Distances are of components times ``scale``, rounded down.

    Vectors that are null, have another number of components, or hold a null or
    non-finite one give no row. With fewer usable vectors than ``count`` there are
    as many centroids as vectors, and an empty table gives an empty result. Equal
    vectors share a cluster, repeated rows are repeated, and a null id counts as an
    empty one. Other columns are not read.
    """
    usable = usable_vectors(vectors, dimensions, vector_col)
    centroids = first_centroids(usable, count, dimensions, scale, seed, id_col, vector_col)
    for _ in range(rounds if len(centroids) else 0):
        moved = _means(usable, centroids, scale, vector_col)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved
    if not len(centroids):
        usable = usable.limit(0)
    assigned = _assign(usable, centroids, scale, id_col, vector_col)
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in sums}
    whole = sum(inertia.values())
    rows = [
        (c, own if own < 1 << 63 else None, whole if whole < 1 << 63 else None, centroids[c].tolist())
        for c, own in inertia.items()
    ]
    table = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    )
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each vector's centroid."""
    ensure_shared_dir(spark)
    clustered = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
