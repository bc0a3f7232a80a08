"""Clustering vectors around centroids in exact integers, after a few rotated coordinates have ruled out most centroids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
LEADING = 16
# Scaled components stay below this, so that every squared distance fits a signed 64-bit number.
LARGEST = 1 << 27
ROWS_AT_ONCE = 4_096


@dataclass(frozen=True)
class Centroids:
    """Integer centroids with their leading rotated coordinates and the length of what these leave over."""

    whole: np.ndarray
    lead: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, whole: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> Centroids:
        return cls(whole, *rotate(whole, mean, axes))


def rotate(whole: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of vectors along ``axes`` (columns), and the norm of their part across them."""
    centred = whole - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred**2).sum(axis=1) - (lead**2).sum(axis=1), 0.0))


def nearest(whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; the smaller number wins ties.

    The distance along the leading axes plus the squared difference of the residual
    norms is never above the true distance. Centroids for which it exceeds the
    distance to the most promising one are left out; the others are measured exactly.
    """
    sizes = (lead**2).sum(axis=1)[:, None] + (centroids.lead**2).sum(axis=1)
    low = sizes - 2.0 * lead @ centroids.lead.T + (rest[:, None] - centroids.rest) ** 2
    rounding = 1e-9 * (sizes + rest[:, None] ** 2 + centroids.rest**2) + 1e-6
    reach = ((whole - centroids.whole[low.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(low - rounding <= reach[:, None])
    distance = ((whole[row] - centroids.whole[number]) ** 2).sum(axis=1)
    starts = np.searchsorted(row, np.arange(len(whole)))
    shortest = np.minimum.reduceat(distance, starts)
    hits = np.flatnonzero(distance == shortest[row])
    _, first = np.unique(row[hits], return_index=True)
    return number[hits[first]], shortest


def cluster(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, cluster, distance) for every vector, and the final centroids, one row of integers each.

    Components are scaled by 256 and rounded down. The first centroids are the vectors
    with the smallest SHA-256 of the seed and their identifier. Every round takes each
    vector to the nearest centroid by squared distance, the smaller number winning ties,
    and moves centroids to the means of their vectors, rounded down; a centroid without
    vectors stays.

    Vectors of another length, with null or non-finite components or with components of
    524,288 or more are left out. Repeated rows count on their own, a null identifier
    is one like others, and fewer vectors than ``clusters`` give fewer centroids. An
    empty table gives an empty result.
    """
    fits = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)) & ~F.isnan(x))
    kept = vectors.where((F.size(embedding) == DIMENSIONS) & fits).select(vec_id, F.col(embedding).cast("array<double>").alias("v"))
    mean, axes = _main_axes(kept)
    points = stored(_points(kept, vec_id, mean, axes), "rotated-vectors")

    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    first = points.select(ticket.alias("ticket"), "whole").orderBy("ticket", "whole").limit(clusters).collect()
    whole = np.array([np.frombuffer(r["whole"], "<i4") for r in first], dtype=np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds):
        whole = _moved(points, Centroids.of(whole, mean, axes))
    return _assigned(points, vec_id, Centroids.of(whole, mean, axes)), whole


def _main_axes(kept: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all scaled vectors and the ``LEADING`` directions in which they vary most, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS + 1, DIMENSIONS + 1))
        for batch in batches:
            x = np.column_stack([_scaled(batch.column(0)), np.ones(batch.num_rows)])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "part": total.ravel()})

    sums = kept.select("v").mapInArrow(moments, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("part")).collect()
    total = np.zeros((DIMENSIONS + 1) ** 2)
    for r in sums:
        total[r["cell"]] = r["part"]
    total = total.reshape(DIMENSIONS + 1, DIMENSIONS + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1.0)
    _, axes = np.linalg.eigh(total[:-1, :-1] / max(total[-1, -1], 1.0) - np.outer(mean, mean))
    return mean, np.ascontiguousarray(axes[:, ::-1][:, :LEADING])


def _scaled(vectors: pa.Array) -> np.ndarray:
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS))


def _points(kept: DataFrame, vec_id: str, mean: np.ndarray, axes: np.ndarray) -> DataFrame:
    """The scaled vectors as integers, with their leading rotated coordinates and residual norm."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _scaled(batch.column(1))
            lead, rest = rotate(whole, mean, axes)
            packed = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (whole.astype("<i4"), lead)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed, pa.array(rest)], names=[vec_id, "whole", "lead", "rest"])

    kind = kept.schema[vec_id].dataType.simpleString()
    return kept.mapInArrow(convert, f"`{vec_id}` {kind}, whole binary, lead binary, rest double")


def _near(batch: pa.RecordBatch, centroids: Centroids) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a batch: its first row, its vectors, and their ``nearest`` centroids and distances."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        whole = np.frombuffer(b"".join(part.column("whole").to_pylist()), "<i4").reshape(-1, DIMENSIONS).astype(np.int64)
        lead = np.frombuffer(b"".join(part.column("lead").to_pylist())).reshape(len(whole), -1)
        yield at, whole, *nearest(whole, lead, part.column("rest").to_numpy(), centroids)


def _moved(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: exact sums of every task are added up by Spark, one number per centroid and dimension."""
    k = len(centroids.whole)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, DIMENSIONS + 1), dtype=np.int64)
        for batch in batches:
            for _, whole, number, _ in _near(batch, centroids):
                member = (number[:, None] == np.arange(k)).astype(float)
                # Sums of so few rows stay below 2 ** 53, where floating-point numbers are exact.
                total += (member.T @ np.column_stack([whole, np.ones(len(whole))])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "part": total.ravel()})

    cells = points.select("whole", "lead", "rest").mapInArrow(sums, "cell int, part bigint")
    total = np.zeros(k * (DIMENSIONS + 1), dtype=object)
    for r in cells.groupBy("cell").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect():
        total[r["cell"]] = int(r["part"])
    total = total.reshape(k, DIMENSIONS + 1)
    return np.array([[s // t[-1] for s in t[:-1]] if t[-1] else old for t, old in zip(total, centroids.whole.tolist(), strict=True)], dtype=np.int64).reshape(k, DIMENSIONS)


def _assigned(points: DataFrame, vec_id: str, centroids: Centroids) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, whole, number, distance in _near(batch, centroids):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(whole)), pa.array(number, pa.int32()), pa.array(distance)], names=[vec_id, "cluster", "distance"])

    kind = points.schema[vec_id].dataType.simpleString()
    return points.mapInArrow(assign, f"`{vec_id}` {kind}, cluster int, distance bigint")


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with cluster_inertia and inertia, the squared distances summed over a cluster and over all, and its ``centroid``."""
    spark, assigned = assigned.sparkSession, stored(assigned, "clusters")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), row) for i, row in enumerate(centroids.tolist())]
    # One row per centroid, however many vectors there are.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(facts), "cluster")
