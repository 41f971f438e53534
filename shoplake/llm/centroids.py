"""Clustering of vectors around centroids, mostly decided on a few bits per component.

Every component is rounded to one of 64 cells, so six bits.  A table that gives, for each
cell, how near and how far a centroid's component can be turns the cells of a
vector into a distance interval for every centroid.  Where one interval lies
below all others the nearest centroid is known; only for the rest are full
vectors compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import durable

SCALE = 64
#: Components are kept within this, so that distances and their sums fit 64 bits.
LARGEST = 1 << 22
BITS = 6
CELLS = 1 << BITS
SAMPLE = 4_000


def whole_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` rounded down, of all complete vectors.

    Left out are null vectors, other lengths, and vectors with a null or
    non-finite component.  A component beyond ``LARGEST`` counts as ``LARGEST``.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nearest = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(nearest(x)).cast("int")).alias("vector"))


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """A column of lists as rows of integers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


class Grid:
    """Cells per dimension, and distance tables of centroids over them."""

    def __init__(self, borders: np.ndarray):
        #: Per dimension the first value of each cell, and one past the last value.
        self.borders = borders

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int) -> Grid:
        """Equally wide cells over the range of ``SAMPLE`` vectors, those with the smallest hash of their id.

        The outermost cells hold what lies outside the sample, up to the
        extremes of all vectors, so far-off values don't widen the others.
        """
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").toArrow()
        sample = matrix(sample["vector"].combine_chunks(), dimensions)
        lowest, highest = [
            np.array(vectors.select(*[one(F.get("vector", F.lit(i))).alias(str(i)) for i in range(dimensions)]).first())
            for one in (F.min, F.max)]
        inner = np.floor(np.linspace(sample.min(axis=0), sample.max(axis=0) + 1, CELLS - 1))
        borders = np.vstack([np.minimum(lowest, inner[0]), inner, np.maximum(highest + 1, inner[-1])])
        return cls(borders.T.astype(np.int64))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, ``BITS`` bits each, as bytes."""
        cells = [np.searchsorted(borders[1:-1], column, "right") for borders, column in zip(self.borders, vectors.T)]
        bits = np.unpackbits(np.stack(cells, axis=1).astype(np.uint8)[..., None], axis=2)[..., 8 - BITS:]
        return np.packbits(bits.reshape(len(vectors), -1), axis=1)

    def nearest(self, centroids: np.ndarray, packed: np.ndarray) -> np.ndarray:
        """The nearest centroid by the cells of each vector, or -1 where distance intervals overlap."""
        bits = np.unpackbits(packed, axis=1, count=len(self.borders) * BITS).reshape(len(packed), -1, BITS)
        cells = np.packbits(bits, axis=2)[..., 0] >> (8 - BITS)
        first, last = self.borders[:, :-1, None], self.borders[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        near = np.maximum(np.maximum(first - at, at - last), 0) ** 2
        far = np.maximum(np.abs(at - first), np.abs(at - last)) ** 2
        least, most = [sum(table[i][column] for i, column in enumerate(cells.T)) for table in (near, far)]
        possible = least <= most.min(axis=1, keepdims=True)
        return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1).astype(np.int32)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids])


def nearest_cluster(grid: Grid, centroids: np.ndarray) -> Column:
    """The number of the nearest centroid, the smaller one of equally near ones, from ``cells`` and ``vector``."""

    @F.arrow_udf("int")
    def by_cells(cells: pa.Array) -> pa.Array:
        codes = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(len(cells), -(-len(grid.borders) * BITS // 8))
        return pa.array(grid.nearest(centroids, codes), pa.int32())

    @F.arrow_udf("int")
    def by_vector(vectors: pa.Array, known: pa.Array) -> pa.Array:
        found = known.to_numpy(zero_copy_only=False).copy()
        if vectors.null_count < len(vectors):
            found[found < 0] = squared_distances(matrix(vectors.drop_null(), centroids.shape[1]), centroids).argmin(axis=1)
        return pa.array(found, pa.int32())

    known = by_cells("cells")
    return by_vector(F.when(known < 0, F.col("vector")), known)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1,
                    dimensions: int = 64) -> DataFrame:
    """Per vector its ``cluster`` and squared ``distance``, with the sums of both its cluster and all, and the centroid.

    ``embeddings`` needs ``vec_id`` and ``embedding``; ``whole_vectors`` says
    which rows count and how they are rounded.  The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``.  Each round assigns
    every vector to its nearest centroid, then moves each centroid to the mean
    of its vectors, rounded down; one without vectors stays.  Rows with one id
    are vectors of their own.  With fewer vectors than ``clusters`` each starts
    one; without any the result is empty.

    All rounds read one stored table; what is added up per cluster is the only
    data that moves.
    """
    vectors = durable(whole_vectors(embeddings, dimensions), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(name, "vector").limit(clusters).select("vector").collect()
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in columns[2:5]],
                              F.col("vector").alias("centroid"))
    centroids = np.array([row.vector for row in first], np.int64)
    grid = Grid.of(vectors, dimensions)

    @F.arrow_udf("binary")
    def cells(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in grid.cells(matrix(column, dimensions))], pa.binary())

    vectors = durable(vectors.withColumn("cells", cells("vector")), "vector-cells")
    for _ in range(rounds):
        sums = vectors.select(nearest_cluster(grid, centroids).alias("cluster"), "vector").groupBy("cluster").agg(
            F.count(F.lit(1)), *[F.sum(F.get("vector", F.lit(i))) for i in range(dimensions)]).collect()
        for cluster, count, *total in sums:
            centroids[cluster] = [one // count for one in total]

    @F.arrow_udf("long")
    def distance(column: pa.Array, cluster: pa.Array) -> pa.Array:
        own = centroids[cluster.to_numpy(zero_copy_only=False)]
        return pa.array(((matrix(column, dimensions) - own) ** 2).sum(axis=1), pa.int64())

    found = vectors.select("vec_id", "vector", nearest_cluster(grid, centroids).alias("cluster"))
    found = durable(found.select("vec_id", "cluster", distance("vector", "cluster").alias("distance")), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    # One row per cluster.
    about = vectors.sparkSession.createDataFrame(
        [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return found.join(F.broadcast(about), "cluster").select(columns)


def centroid_sha256(centroid: str | Column) -> Column:
    """The SHA-256 of a centroid's components as decimal integers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ",").cast("binary"), 256)
