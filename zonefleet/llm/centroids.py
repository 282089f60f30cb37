"""Cluster integer vectors around centroids, leaving out most distance computations.

Some of the first centroids serve as pivots.  A vector's distances to them, computed
once, fix the apex of a simplex whose base is spanned by the pivots: coordinates in the
pivots' own flat space and one height above it.  For two vectors with such apexes the
Euclidean distance of the apexes is a lower bound of their distance, and the distance
with one height turned over an upper bound.  Each round bounds all centroids this way
and compares only those that can still be nearest, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.llm.common import stored

SLACK = 1e-9  # rounding allowed in bounds, as a share of the squared lengths involved


@dataclass(frozen=True)
class Simplex:
    """Pivots and the coordinates of all but the first in the flat space they span."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, least: float = 1e-3) -> Simplex:
        """The simplex of those vectors that lie clearly outside the span of those before them."""
        chosen, axes = [0], np.zeros((0, vectors.shape[1]))
        for i, side in enumerate(vectors[1:] - vectors[0], 1):
            rest = side - axes.T @ (axes @ side)
            rest -= axes.T @ (axes @ rest)
            if np.linalg.norm(rest) > least * max(1.0, np.linalg.norm(side)):
                axes = np.vstack([axes, rest / np.linalg.norm(rest)])
                chosen.append(i)
        pivots = vectors[chosen]
        return cls(pivots, np.tril((pivots[1:] - pivots[0]) @ axes.T))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its coordinates over the base and, last, its height above it."""
        to = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        known = (to[:, :1] + (self.base ** 2).sum(axis=1) - to[:, 1:]) / 2
        flat = np.linalg.solve(self.base, known.T).T if len(self.base) else known
        return np.column_stack([flat, np.sqrt(np.maximum(to[:, 0] - (flat ** 2).sum(axis=1), 0))])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest: lower bound not above the least upper bound."""
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * ((apexes ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1).max())
    return low <= high.min(axis=1, keepdims=True) + slack


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) per vector, exactly; ties to the smaller number."""
    best, least = np.zeros(len(vectors), "i4"), np.full(len(vectors), np.iinfo("i8").max)
    near = possible(apexes, centres)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(near[:, number])
        distance = ((vectors[at] - centroid) ** 2).sum(axis=1)
        closer = distance < least[at]
        best[at[closer]], least[at[closer]] = number, distance[closer]
    return best, least


def _rows(column: pa.Array, width: int, kind: str) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: float = 64.0, seed: int = 1,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving ``k`` centroids to their vectors' means.

    Components become floor(scale * x).  Vectors of another length than ``dim``, null ones
    and those with a null or non-finite component take no part.  The first centroids are the
    vectors whose id has the smallest SHA-256 after ``seed``; fewer vectors than ``k`` give
    fewer clusters.  A centroid moves to the floor of its vectors' mean; one without vectors
    stays.  Repeated rows count as vectors of their own, and one without an id comes last
    among the first centroids.  Scaled components are held to a range in which every squared
    distance fits a long: for 64 components 2**27 either way.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (sums of it)
    and centroid (array of long).
    """
    limit = float(2 ** int(math.log2((2**62 / dim) ** 0.5 / 2)))
    v = F.col(f"`{embedding}`").cast("array<double>")
    sound = v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(v, lambda x: F.greatest(F.least(F.floor(x * F.lit(scale)), F.lit(limit)), F.lit(-limit)).cast("long"))
    kept = vectors.where(sound).select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), whole.alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.select(order.alias("h"), "v").orderBy(F.asc_nulls_last("h"), "v").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([r.v for r in first], "i8")
    simplex = Simplex.of(centroids.astype("f8"))
    width = len(simplex.pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_rows(batch.column(1), dim, "f8")) if len(batch) else np.zeros((0, width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(apexes.ravel(), width).cast(pa.list_(pa.float64()))],
                                             names=["vec_id", "v", "apex"])

    table = stored(kept.mapInArrow(project, "vec_id long, v array<long>, apex array<double>"), "cluster-apexes")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _rows(batch.column("v"), dim, "i8")
        return rows, *nearest(rows, _rows(batch.column("apex"), width, "f8"), centroids, centres)

    for _ in range(rounds):
        centres = simplex.apexes(centroids.astype("f8"))

        def totals(batches: Iterator[pa.RecordBatch], centroids=centroids, centres=centres) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, best, _ = assigned(batch, centroids, centres)
                for number in np.unique(best):
                    mine = rows[best == number]
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([len(mine)], pa.int64()),
                                                      pa.array([mine.sum(axis=0)], pa.list_(pa.int64()))], names=["cluster", "n", "total"])

        sums = (table.mapInArrow(totals, "cluster int, n long, total array<long>")
                .select("cluster", "n", F.posexplode("total").alias("at", "total"))
                .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        centroids = centroids.copy()
        for r in sums.collect():  # k * dim numbers
            centroids[r.cluster, r["at"]] = int(r.total) // r.n

    centres = simplex.apexes(centroids.astype("f8"))

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch, centroids, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    result = stored(table.mapInArrow(final, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    ends = vectors.sparkSession.createDataFrame([(c, t, sum(inertia.values()), [int(x) for x in centroids[c]]) for c, t in inertia.items()],
                                                "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>")
    return result.join(F.broadcast(ends), "cluster").select(*[c.split()[0] for c in schema.split(", ")])

