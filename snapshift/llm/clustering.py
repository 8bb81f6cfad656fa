"""k-means over whole-number vectors, exact and with few distance computations.

Each vector remembers its nearest and second nearest centroid with bounds on both
distances.  While the bounds prove that the nearest one stays, nothing is
computed.  Otherwise the search starts from the closer of the two and goes
through that centroid's neighbours in order of distance.  A neighbour
farther than the sum of both known distances can't come second, and neither can those
behind it; every closer find shrinks that ball.  Survivors are compared by squared
distances in integers, so results don't depend on rounding or partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import read, stored

#: Vectors that are kept and searched together as one row.
BLOCK = 4096
#: Bounds are widened by this share, far more than square roots are off.
SLACK = 1e-9

_STATE = "ids binary, points binary, nearest binary, second binary, upper binary, lower binary, sums array<bigint>"


@dataclass
class Clusters:
    """``assigned`` has ``vec_id``, ``cluster`` and squared ``distance`` of each vector; ``inertia`` sums the distances of each cluster."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def search(points: np.ndarray, centroids: np.ndarray, nearest: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second nearest centroid of each point and their squared distances, starting from two known centroids.

    Of equally distant centroids the smaller number is nearer.
    """
    if len(centroids) == 1:
        return nearest, second, _squared(points, centroids[nearest]), np.full(len(points), np.iinfo(np.int64).max)
    between = np.sqrt([_squared(centroids, c).astype(float) for c in centroids])
    neighbours = np.argsort(between, axis=1, kind="stable")
    first, other = _squared(points, centroids[nearest]), _squared(points, centroids[second])

    def ordered(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, ...]:
        swap = (of_b < of_a) | ((of_b == of_a) & (b < a))
        return np.where(swap, b, a), np.where(swap, a, b), np.where(swap, of_b, of_a), np.where(swap, of_a, of_b)

    nearest, second, first, other = ordered(nearest, first, second, other)
    start, radius, open_ = nearest.copy(), np.sqrt(first), np.arange(len(points))
    for rank in range(len(centroids)):
        candidate = neighbours[start[open_], rank]
        ball = (radius[open_] + np.sqrt(other[open_])) * (1 + SLACK)
        inside = between[start[open_], candidate] <= ball
        open_, candidate = open_[inside], candidate[inside]
        new = (candidate != nearest[open_]) & (candidate != second[open_])
        at, candidate = open_[new], candidate[new]
        distance = _squared(points[at], centroids[candidate])
        # the second nearest gives way first, then the two change places if need be
        closer = (distance < other[at]) | ((distance == other[at]) & (candidate < second[at]))
        at, candidate, distance = at[closer], candidate[closer], distance[closer]
        nearest[at], second[at], first[at], other[at] = ordered(nearest[at], first[at], candidate, distance)
    return nearest, second, first, other


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(``scale`` * x) of all components."""
    largest = min(isqrt((1 << 62) // vectors.shape[1]) // 2, (1 << 31) - 1)  # squared distances then fit into 64 bits
    if np.abs(vectors).max() * scale >= largest:
        raise ValueError(f"a component is too large for exact distances: {largest // scale} or more")
    return np.floor(vectors * scale).astype(np.int32)


def _blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as whole numbers, packed into blocks."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for begin in range(0, rows.num_rows, BLOCK):
                part = rows.slice(begin, BLOCK)
                points = _whole(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale)
                ids = part.column("vec_id").cast(pa.int64()).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([points.tobytes()], pa.binary())], ["ids", "points"])

    return vectors.mapInArrow(packed, "ids binary, points binary")


def _moved(state: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``state`` after one assignment to ``centroids``, with the sizes, then the sums, of each block's clusters.

    ``before`` holds the centroids that the bounds in ``state`` refer to; None if there are no bounds yet.
    """
    k, dimensions = centroids.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if before is not None:
            moves = np.sqrt(_squared(centroids, before)) * (1 + SLACK)
            farthest = np.array([np.delete(moves, c).max(initial=0) for c in range(k)])
        for rows in batches:
            for block in rows.to_pylist():
                points = np.frombuffer(block["points"], np.int32).reshape(-1, dimensions).astype(np.int64)
                if before is None:
                    nearest, second = np.zeros(len(points), np.int32), np.full(len(points), min(1, k - 1), np.int32)
                    upper, lower = np.full(len(points), np.inf), np.zeros(len(points))
                else:
                    nearest, second = (np.frombuffer(block[name], np.int32).copy() for name in ("nearest", "second"))
                    upper = np.frombuffer(block["upper"]) + moves[nearest]
                    lower = np.frombuffer(block["lower"]) - farthest[nearest]
                unsure = np.flatnonzero(upper >= lower)
                found = search(points[unsure], centroids, nearest[unsure], second[unsure])
                nearest[unsure], second[unsure] = found[:2]
                upper[unsure], lower[unsure] = np.sqrt(found[2]) * (1 + SLACK), np.sqrt(found[3]) * (1 - SLACK)
                sums = np.zeros((k, dimensions), np.int64)
                np.add.at(sums, nearest, points)
                state_ = [nearest, second, upper, lower]
                sums = np.concatenate([np.bincount(nearest, minlength=k), sums.ravel()])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x], pa.binary()) for x in (block["ids"], block["points"], *(x.tobytes() for x in state_))), pa.array([sums.tolist()])],
                    ["ids", "points", "nearest", "second", "upper", "lower", "sums"],
                )

    return state.mapInArrow(assigned, _STATE)


def _totals(state: DataFrame) -> list[int]:
    """The sums of all blocks, place by place; as many numbers as one block has."""
    placed = state.select(F.posexplode("sums").alias("place", "value"))
    rows = placed.groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()
    return [int(r["total"]) for r in sorted(rows, key=lambda r: r["place"])]


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Clusters:
    """Clusters the vectors of ``dimensions`` finite components, each read as floor(``scale`` * x).

    The first centroids are the vectors whose ids have the smallest SHA-256 digests with ``seed``.
    Each round assigns every vector to the nearest centroid, then moves the centroids to
    the floor of their vectors' mean; one without vectors stays.  A last
    assignment follows.  Ties go to the smaller number.

    Other vectors (null, another length, a null or non-finite component) and those without an
    id are left out.  Repeated rows count each.  Fewer vectors than ``k`` give as many
    clusters as there are; an empty table gives none.  A component whose distances would not
    fit into 64 bits raises ValueError.

    The vectors and their bounds are cached, each round from the one before, so a lost
    executor costs the rounds of its own blocks again.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector) == dimensions) & finite)
    usable = usable.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector"))
    drawn = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    if not drawn:
        nothing = usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0)
        return Clusters(nothing, [], [])
    centroids = _whole(np.array([r["vector"] for r in drawn]), scale).astype(np.int64)
    state, before = _blocks(usable, dimensions, scale), None
    for _ in range(rounds):
        moved = _moved(state, centroids, before).persist(StorageLevel.MEMORY_AND_DISK)
        totals = _totals(moved)
        if before is not None:
            state.unpersist()
        state, before = moved, centroids
        sums = np.array(totals[len(centroids) :], dtype=object).reshape(-1, dimensions)
        means = [s // n if n else c for s, n, c in zip(sums, totals, centroids, strict=False)]
        centroids = np.array(means, dtype=np.int64)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in rows.to_pylist():
                points = np.frombuffer(block["points"], np.int32).reshape(-1, dimensions).astype(np.int64)
                nearest = np.frombuffer(block["nearest"], np.int32)
                distance = _squared(points, centroids[nearest])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(block["ids"], np.int64)), pa.array(nearest), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    final = _moved(state, centroids, before).select("ids", "points", "nearest")
    assigned = stored(final.mapInArrow(measured, "vec_id bigint, cluster int, distance bigint"), "clusters")
    state.unpersist()
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()
    inertia = {r["cluster"]: int(r["inertia"]) for r in sums}
    return Clusters(assigned, centroids.tolist(), [inertia.get(c, 0) for c in range(len(centroids))])


def cluster_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, the sums of distances, and a digest of the cluster's centroid."""
    found = cluster_vectors(read(spark, table_dir, "embeddings"))

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    return found.assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
