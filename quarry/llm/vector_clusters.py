"""Exact k-means for embeddings that skips most distance computations.

Each vector keeps a lower bound on its distance to every centroid but its own.  When centroids
move, the bound must fall by no more than the largest approach of another centroid to any point
of the vector's cluster.  The cluster lies in a sphere around its centroid.  Seen from the middle
of another centroid's move, that sphere fills a cone, and in the plane through the move and the
sphere's centre a point under the angle t comes closer by at most ``length of the move * cos(t)``.
The smallest angle of the cone therefore gives the loss, which is less than the whole move unless
the centroid heads straight for the sphere.  Only vectors whose own centroid is not clearly
nearer than the bound are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import RunTables
from quarry.sources.tables import read_table

#: Components are held within this size, so that every squared distance is an exact double.
LARGEST = 1 << 21
_STATE = "id long, v binary, cluster int, distance long, lower double"


def drift_losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster: how much nearer any other centroid can have come to a point of its sphere."""
    move = new - old
    length = np.linalg.norm(move, axis=1)
    from_middle = old[:, None] - (old + new)[None] / 2
    away = np.linalg.norm(from_middle, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = np.arccos(np.clip((from_middle * move).sum(axis=2) / (away * length), -1, 1))
        width = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
    nearest = np.where(away > radius[:, None], np.maximum(centre - width, 0), 0)
    loss = np.where(length > 0, length * np.maximum(np.cos(nearest), 0), 0)
    np.fill_diagonal(loss, 0)
    return loss.max(axis=1)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """All squared distances; exact for whole numbers up to LARGEST."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)


@dataclass
class Bounds:
    """What changed since the last assignment: centroids, losses of the lower bounds, half gaps."""

    centroids: np.ndarray
    losses: np.ndarray | None = None

    def assign(self, v: np.ndarray, cluster: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """New clusters, squared distances and lower bounds; ``cluster`` is ignored in the first round."""
        distance = np.zeros(len(v))
        unsure = np.ones(len(v), bool)
        if self.losses is not None:
            gaps = squared_distances(self.centroids, self.centroids)
            np.fill_diagonal(gaps, np.inf)
            distance = ((v - self.centroids[cluster]) ** 2).sum(axis=1)
            lower = lower - self.losses[cluster]
            safe = np.maximum(lower, np.sqrt(gaps.min(axis=1))[cluster] / 2)
            unsure = np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= safe
        cluster = cluster.copy()
        rows = np.flatnonzero(unsure)
        if len(rows):
            found = squared_distances(v[rows], self.centroids)
            cluster[rows] = found.argmin(axis=1)  # the first of equals
            distance[rows] = found.min(axis=1)
            found[np.arange(len(rows)), cluster[rows]] = np.inf
            lower[rows] = np.sqrt(found.min(axis=1))
        return cluster, distance, lower


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column of equally long binary values."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width))
    start = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.int32, len(column) * width, start).reshape(-1, width).astype(np.float64)


def _state(ids: pa.Array, v: pa.Array, cluster, distance, lower) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, v, pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64)), pa.array(lower, pa.float64())],
        names=["id", "v", "cluster", "distance", "lower"])


def _totals(state: DataFrame, width: int) -> dict[int, tuple]:
    """Count, sums, largest and total squared distance of each cluster, added up on the executors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v, cluster = _numbers(batch["v"], width).astype(np.int64), batch["cluster"].to_numpy()
            order = np.argsort(cluster, kind="stable")
            names, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            distance = batch["distance"].to_numpy()[order]
            sums = np.add.reduceat(v[order], starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), pa.array(counts), pa.array(np.maximum.reduceat(distance, starts)),
                 pa.array(np.add.reduceat(distance, starts)), pa.array(list(sums), pa.list_(pa.int64()))],
                names=["cluster", "n", "furthest", "inertia", "sums"])

    parts = state.mapInArrow(partial, "cluster int, n long, furthest long, inertia long, sums array<long>")
    rows = parts.groupBy("cluster").agg(
        F.sum("n"), F.max("furthest"), F.sum(F.col("inertia").cast("decimal(38,0)")),
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])).collect()
    return {r[0]: (r[1], r[2], int(r[3]), r[4]) for r in rows}


def cluster_vectors(df: DataFrame, key: str, vector: str, width: int = 64, k: int = 40, rounds: int = 5,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """The nearest of ``k`` centroids for each vector, after ``rounds`` rounds of k-means.

    Vectors of another length than ``width``, or with a null or non-finite component, are left
    out.  Components become whole numbers, ``floor(scale * x)``, held within LARGEST.  The first
    centroids are the vectors whose key has the smallest hash with ``seed``; with fewer than
    ``k`` vectors there are fewer clusters.  Equal distances go to the smaller cluster number and a
    centroid without vectors stays.  Other columns are ignored.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` (null
    beyond the range of long) and ``centroid_sha256``, a digest of the final centroid.
    """
    spark = df.sparkSession
    key_type = df.schema[key].dataType.simpleString()
    usable = df.select(F.col(key).alias("id"), F.col(vector).alias("x")).where(
        (F.size("x") == width) & ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))

    def whole(x: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(x.astype(np.float64) * scale), -LARGEST, LARGEST)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(draw, "x").limit(k).collect()
    centroids = np.array([whole(np.array(r.x)) for r in first]).reshape(-1, width)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = whole(batch["x"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, width)
            data = pa.py_buffer(v.astype(np.int32).tobytes())
            limits = pa.py_buffer(np.arange(len(v) + 1, dtype=np.int32) * (4 * width))
            packed = pa.Array.from_buffers(pa.binary(), len(v), [None, limits, data])
            yield _state(batch["id"], packed, *bounds.assign(v, np.zeros(len(v), np.int32), np.zeros(len(v))))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _state(batch["id"], batch["v"], *bounds.assign(
                _numbers(batch["v"], width), batch["cluster"].to_numpy(), batch["lower"].to_numpy()))

    tables = RunTables(spark, "vector-clusters")
    schema = _STATE.replace("id long", f"id {key_type}")
    if not first:
        usable, centroids = usable.limit(0), np.zeros((1, width))
    bounds = Bounds(centroids)
    state = tables.store(usable.mapInArrow(start, schema), "round-0")
    for step in range(1, rounds + 1):
        totals = _totals(state, width)
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, (n, furthest, _, sums) in totals.items():
            moved[cluster] = [total // n for total in sums]
            radius[cluster] = np.sqrt(furthest)
        bounds, centroids = Bounds(moved, drift_losses(centroids, moved, radius) * (1 + 1e-9) + 1e-6), moved
        state = tables.store(state.mapInArrow(again, schema), f"round-{step}")
        tables.remove(f"round-{step - 1}")

    totals = _totals(state, width)
    inertia = sum(t[2] for t in totals.values())
    as_long = lambda x: x if x < 1 << 63 else None
    facts = [(c, as_long(t[2]), as_long(inertia),
              hashlib.sha256(",".join(str(int(x)) for x in centroids[c]).encode()).hexdigest()) for c, t in totals.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in 40 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
