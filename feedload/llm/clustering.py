"""Exact integer k-means whose comparisons are filtered by an n-simplex projection.

The first centroids also serve as pivots. Every vector's distances to them are
taken once and kept as apex coordinates: the place of the apex of a simplex
that stands on the pivots with edges of these lengths. The Euclidean distance
between two apexes is a lower bound of the distance between what they stand
for, and with one apex turned to the other side of the base an upper bound.
Centroids whose lower bound exceeds the least upper bound are out; the others
are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.session import stage

#: Components become integers in steps of 1 / SCALE.
SCALE = 1024
#: Integer components stay below this size, so that a sum of squared differences fits 64 bits.
MOST = 1 << 27
#: Bounds are doubles; they must differ by this share of the largest distance to decide.
SLACK = 1e-7


@dataclass
class Simplex:
    """Pivots (integer rows) and the lower triangular coordinates of all but the first, which is the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Simplex:
        """The simplex over ``vectors``, without those that nearly lie in the span of earlier ones."""
        chosen, axes, base = [0], [], []
        for i in range(1, len(vectors)):
            edge = (vectors[i] - vectors[0]).astype(float)
            along = [float(edge @ axis) for axis in axes]
            rest = edge - sum((a * axis for a, axis in zip(along, axes)), np.zeros(len(edge)))
            height = float(np.linalg.norm(rest))
            if height > 1e-3 * np.linalg.norm(edge):
                chosen.append(i)
                axes.append(rest / height)
                base.append([*along, height])
        square = np.zeros((len(base), len(base)))
        for i, row in enumerate(base):
            square[i, : len(row)] = row
        return cls(vectors[chosen], square)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of integer ``vectors``, from nothing but their distances to the pivots; the last one is the height."""
        far = np.stack([_squares(vectors, pivot) for pivot in self.pivots], 1).astype(float)
        at = np.zeros((len(vectors), len(self.base) + 1))
        for i, row in enumerate(self.base):
            at[:, i] = ((far[:, 0] - far[:, i + 1] + row @ row) / 2 - at[:, :i] @ row[:i]) / row[i]
        at[:, -1] = np.sqrt(np.maximum(far[:, 0] - (at[:, :-1] ** 2).sum(1), 0))
        return at


def _squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of every vector, exact; ties go to the smaller number."""
    base = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(2)
    lower = np.sqrt(base + (apexes[:, None, -1] - tops[None, :, -1]) ** 2)
    upper = np.sqrt(base + (apexes[:, None, -1] + tops[None, :, -1]) ** 2)
    slack = SLACK * (np.sqrt((apexes**2).sum(1)) + np.sqrt((tops**2).sum(1)).max(initial=0) + 1)
    open_ = lower <= upper.min(1, keepdims=True) + slack[:, None]
    best, least = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        far = _squares(vectors[rows], centroid)
        closer = far < least[rows]
        best[rows[closer]], least[rows[closer]] = number, far[closer]
    return best, least


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """(id, at): integer components floor(SCALE * x) of all vectors with ``size`` components.

    Vectors that are null, of another length, or that hold a null, a NaN, an
    infinity or a component of MOST / SCALE or more in size are left out.
    """
    large = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < MOST // SCALE, F.lit(False)))
    kept = rows.where((F.size(vector_col) == size) & fine)
    return kept.select(F.col(id_col).alias("id"), large.cast("array<int>").alias("at"))


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1), kind)


def _sums(centroids: np.ndarray, tops: np.ndarray):
    """A task's count and componentwise sum of the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("at"), np.int32)
            cluster, _ = nearest(vectors, _matrix(batch.column("apex"), float), centroids, tops)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(0, dtype=np.int64)
        numbers = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(numbers, pa.int32()), "n": pa.array(counts[numbers], pa.int64()),
            "sums": pa.array(sums[numbers].tolist(), pa.list_(pa.int64()))})

    return run


def _assigned(centroids: np.ndarray, tops: np.ndarray) -> Column:
    kind = pa.struct([("cluster", pa.int32()), ("distance", pa.int64())])

    def run(vectors: pa.Array, apexes: pa.Array) -> pa.Array:
        cluster, distance = nearest(_matrix(vectors, np.int32), _matrix(apexes, float), centroids, tops)
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], fields=list(kind))

    return F.arrow_udf(run, "cluster int, distance long")("at", "apex")


def _least_ranked(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors of least rank, in its order.

    So that tasks don't each send rows of no use, only ranks that some fifty
    times as many rows should reach are looked at first, and all ranks if
    these are too few.
    """
    ranked = vectors.where("id is not null").select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("rank"), "at")
    share = min(50 * count / max(vectors.count(), 1), 1)
    for most in (f"{int(share * (16**12 - 1)):012x}g", "g"):
        found = ranked.where(F.col("rank") < most).orderBy("rank", "at").limit(count).collect()
        if len(found) == count:
            break
    return [row["at"] for row in found]


def cluster(
    rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector that ``whole_vectors`` keeps, and the final integer centroids.

    Centroids start as the vectors whose ``<seed>:<id>`` has the least SHA-256.
    Each round replaces them by the componentwise floor of their vectors' mean;
    a centroid without vectors stays. ``distance`` is squared. Repeated rows
    each count, and of repeated ids the least vector comes first. With fewer
    vectors than clusters every vector starts one; an empty table gives an
    empty result. Rows without an id can join a cluster but not start one.
    Between rounds only sums leave the tasks: one row per cluster and task.
    """
    vectors = stage(whole_vectors(rows, id_col, vector_col, size))
    first = _least_ranked(vectors, clusters, seed)
    if not first:
        return vectors.where("false").select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, size), np.int64)
    centroids = np.array(first, np.int64)
    simplex = Simplex.of(centroids)

    def apexes(at: pa.Array) -> pa.Array:
        found = simplex.apexes(_matrix(at, np.int32))
        ends = np.arange(len(at) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    placed = stage(vectors.withColumn("apex", F.arrow_udf(apexes, "array<double>")("at")))
    for _ in range(rounds):
        parts = placed.select("at", "apex").mapInArrow(_sums(centroids, simplex.apexes(centroids)), "cluster int, n long, sums array<long>")
        each = parts.select("cluster", "n", F.posexplode("sums").alias("i", "x"))
        for row in each.groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect():
            centroids[row["cluster"], row["i"]] = int(row["x"]) // row["n"]
    found = _assigned(centroids, simplex.apexes(centroids))
    return placed.select("id", found.alias("found")).select("id", "found.*"), centroids
