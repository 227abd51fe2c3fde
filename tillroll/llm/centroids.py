"""Centroid clustering (k-means) whose assignment step is Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at some centroid and walks down its list. When it
meets a closer one, it goes on in that one's list. It may stop where the list's centroids are more than twice as far away
as the best one found: by the triangle inequality none of them can be closer. Centroids met before are skipped.

All numbers are whole, so the result doesn't depend on how the rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed

SCALE = 1024
# Squared distances of vectors with components below this fit in 64 bits, four times over.
_PLAIN = 1 << 26
_LARGEST = (1 << 63) - 1
_HALF = 32


def whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, vectors) of the usable rows of a list column, each component x as floor(1024 x).

    Usable are lists of that many components, none null, NaN or infinite. Whole numbers beyond 64 bits count as the
    largest one. Vectors with numbers that large are held as Python integers, all others in 64 bits.
    """
    fits = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
    values = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(fits), dimensions)
    usable = np.isfinite(values).all(1)
    scaled = np.floor(values[usable] * SCALE)
    if np.abs(scaled).max(initial=0) < _PLAIN:
        return fits[usable], scaled.astype(np.int64)
    exact = np.array([max(-_LARGEST, min(_LARGEST, int(x))) for x in scaled.flat], object)
    return fits[usable], exact.reshape(scaled.shape)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return (gap * gap).sum(-1)


class Orchard:
    """The centroids with their lists of neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.array([_squares(centroids, one) for one in centroids])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number.

        All vectors walk at once, each in the list of its own best centroid.
        """
        n, k = len(vectors), len(self.centroids)
        best = np.zeros(n, np.int64)
        distance = _squares(vectors, self.centroids[best])
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        walking = np.arange(n)
        while len(walking):
            # Distances are squared, so twice as far is four times as much.
            walking = walking[place[walking] < k]
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            met = self.lists[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = _squares(vectors[rows], self.centroids[met])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
        return best, distance


_SUMS = "cluster int, component int, high long, low long, n long"


def _sums(orchard: Orchard, dimensions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors nearest to each centroid, one row for each component, in two halves that can't overflow."""
    k = len(orchard.centroids)
    high, low, n = np.zeros((k, dimensions), np.int64), np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
    for batch in batches:
        _, vectors = whole_vectors(batch["vector"], dimensions)
        cluster, _ = orchard.nearest(vectors)
        n += np.bincount(cluster, minlength=k)
        for own in np.unique(cluster):
            members = vectors[cluster == own]
            high[own] += (members >> _HALF).sum(0).astype(np.int64)
            low[own] += (members & ((1 << _HALF) - 1)).sum(0).astype(np.int64)
    used = np.flatnonzero(n)
    columns = [np.repeat(used, dimensions).astype(np.int32), np.tile(np.arange(dimensions, dtype=np.int32), len(used))]
    columns += [high[used].ravel(), low[used].ravel(), np.repeat(n[used], dimensions)]
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["cluster", "component", "high", "low", "n"])


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""
    dimensions = centroids.shape[1]
    orchard = rows.sparkSession.sparkContext.broadcast(Orchard(centroids))
    sums = (
        rows.select("vector")
        .mapInArrow(lambda batches: _sums(orchard.value, dimensions, batches), _SUMS)
        .groupBy("cluster", "component")
        .agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "n")))
        .collect()  # a row for each component of each centroid
    )
    moved = centroids.astype(object)
    for row in sums:
        moved[row.cluster, row.component] = ((int(row.high) << _HALF) + int(row.low)) // int(row.n)
    return _smallest_type(moved)


def _smallest_type(centroids: np.ndarray) -> np.ndarray:
    return centroids.astype(np.int64) if all(abs(x) < _PLAIN for x in centroids.flat) else centroids


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
    dimensions: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of k centroids after some rounds of k-means.

    The first centroids are the vectors with the smallest SHA-256 of "seed:id". Vectors that are null, of another length,
    or hold null, NaN or infinite components are left out; so fewer than k usable ones make fewer centroids, and none an
    empty result. Rows that repeat an id count one by one. A row with a null id is assigned, but never a first centroid.

    Returns vec_id, cluster (from 0), distance (squared, of vectors scaled by 1024; held at the largest 64-bit number) and
    centroid (its final components as text, comma-joined). Each round reads the vectors once and shuffles only sums, a few
    rows for each task; so pass a stored table.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, _ = whole_vectors(batch["vector"], dimensions)
            yield batch.take(pa.array(places))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = rows.mapInArrow(usable, rows.schema).where(F.col("vec_id").isNotNull()).orderBy(order, "vector").limit(k).toArrow()
    result = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long, centroid string"
    if not starts.num_rows:
        return rows.sparkSession.createDataFrame([], result)
    centroids = _smallest_type(whole_vectors(starts["vector"].combine_chunks(), dimensions)[1])
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    orchard = rows.sparkSession.sparkContext.broadcast(Orchard(centroids))
    names = pa.array([",".join(map(str, c)) for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, own = whole_vectors(batch["vector"], dimensions)
            cluster, distance = orchard.value.nearest(own)
            columns = [batch["vec_id"].take(pa.array(places)), pa.array(cluster.astype(np.int32))]
            columns += [pa.array(np.minimum(distance, _LARGEST).astype(np.int64)), names.take(pa.array(cluster))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance", "centroid"])

    return rows.mapInArrow(assign, result)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings, with the summed distances of each cluster and of all (null beyond 64 bits)."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).transform(checkpointed)
    # One row for each cluster, so it may go to every task.
    clusters = found.groupBy("cluster", F.sha2("centroid", 256).alias("centroid_sha256")).agg(F.try_sum("distance").alias("cluster_inertia"))
    total = clusters.agg(F.try_sum("cluster_inertia").alias("inertia"))
    return (
        found.drop("centroid")
        .join(F.broadcast(clusters.crossJoin(F.broadcast(total))), "cluster")
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )
