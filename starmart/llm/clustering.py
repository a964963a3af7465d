"""Centroid clustering that measures only the vectors whose cluster could change.

Every vector keeps a lower bound on its distance to all centroids but its own.  When the
centroids move, the bound must be loosened.  The plain way takes off the longest move of
any centroid.  Here the move is judged from where the vectors are: a cluster lies in a
sphere around its centroid, and in the plane through the sphere's centre and the moving
centroid's path, the steepest angle at which any point of the sphere sees the path tells
how much nearer the centroid can have come.  Centroids that move away, or sideways, loosen
the bound little or not at all.  A vector nearer to its own centroid than its bound keeps
its cluster; all others are measured against every centroid.

Components are whole numbers, so distances, sums and centroids are exact and the result
does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vectors import vector_lists, whole_vectors

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
# Distances worked out at once inside a task.
BLOCK_CELLS = 2_000_000

STATE = "vec_id bigint, vector array<int>, cluster int, distance bigint, others double"


def approach(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """How much nearer centroid j can have come to any point of sphere i: entry (i, j).

    For a point x, let h be its place along the move, counted from the move's middle m.
    It is nearer to the new centroid by 2 |move| h / (sum of both distances), and that sum
    is at least 2 |x - m|.  So the gain is at most |move| times the cosine of the angle at
    which m sees x.  Over a sphere, that angle is at least the centre's angle less half the
    sphere's width as seen from m; if m lies inside the sphere, the gain is the whole move.
    """
    move, middles = moved - centres, (centres + moved) / 2
    length = np.linalg.norm(move, axis=1)
    gains = np.zeros((len(centres), len(centres)))
    for i, (centre, radius) in enumerate(zip(centres, radii, strict=True)):
        from_middle = centre - middles
        away = np.linalg.norm(from_middle, axis=1)
        outside = (away > radius) & (length > 0)
        cosine = (from_middle * move).sum(axis=1)[outside] / (away * length)[outside]
        angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(radius / away[outside])
        gains[i] = length
        gains[i, outside] *= np.clip(np.cos(np.maximum(angle, 0)), 0, 1)
    return gains


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the nearest centroid, the squared distance to it, and the next best distance."""
    cluster = np.zeros(len(rows), np.int32)
    distance, others = np.zeros(len(rows)), np.full(len(rows), np.inf)
    lengths = (centroids ** 2).sum(axis=1)
    step = max(1, BLOCK_CELLS // len(centroids))
    for first in range(0, len(rows), step):
        part = slice(first, first + step)
        block = rows[part]
        squared = (block ** 2).sum(axis=1)[:, None] - 2 * (block @ centroids.T) + lengths
        cluster[part] = squared.argmin(axis=1)
        at = np.arange(len(block))
        distance[part] = squared[at, cluster[part]]
        squared[at, cluster[part]] = np.inf
        others[part] = np.sqrt(squared.min(axis=1))
    return cluster, distance, others


def _first_state(batches: Iterator[pa.RecordBatch], dims: int, scale: int,
                 centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Usable vectors of ``dims`` components with their nearest centroids."""
    for batch in batches:
        usable, rows = whole_vectors(batch.column("embedding"), scale, dims)
        yield _state(batch.column("vec_id").filter(pa.array(usable)), rows, *_nearest(rows, centroids))


def _state(ids: pa.Array, rows: np.ndarray, cluster: np.ndarray, distance: np.ndarray,
           others: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vec_id": ids, "vector": vector_lists(rows), "cluster": cluster,
                            "distance": distance.astype(np.int64), "others": others})


def _next_state(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
                loosened: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The vectors after the centroids moved; only those near a boundary are measured anew."""
    for batch in batches:
        rows = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1).astype(float)
        cluster = batch.column("cluster").to_numpy().copy()
        distance = ((rows - centroids[cluster]) ** 2).sum(axis=1)
        others = batch.column("others").to_numpy() - loosened[cluster]
        # The bounds are rounded, so a vector counts as ambiguous a little earlier.
        unsure = np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= others
        if unsure.any():
            cluster[unsure], distance[unsure], others[unsure] = _nearest(rows[unsure], centroids)
        yield _state(batch.column("vec_id"), rows, cluster, distance, others)


def _totals(batches: Iterator[pa.RecordBatch], clusters: int) -> Iterator[pa.RecordBatch]:
    """This task's number of vectors, distances and component sums per cluster."""
    sums = count = inertia = reach = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
        cluster, distance = batch.column("cluster").to_numpy(), batch.column("distance").to_numpy()
        if sums is None:
            sums = np.zeros((clusters, rows.shape[1]), np.int64)
            count, inertia, reach = (np.zeros(clusters, np.int64) for _ in range(3))
        order = np.argsort(cluster, kind="stable")
        present, first = np.unique(cluster[order], return_index=True)
        sums[present] += np.add.reduceat(rows[order], first, axis=0, dtype=np.int64)
        count += np.bincount(cluster, minlength=clusters)
        inertia[present] += np.add.reduceat(distance[order], first)
        reach[present] = np.maximum(reach[present], np.maximum.reduceat(distance[order], first))
    if sums is not None:
        held = np.nonzero(count)[0]
        yield pa.record_batch({"cluster": held.astype(np.int32), "count": count[held],
                               "inertia": inertia[held], "reach": reach[held],
                               "sums": pa.array(list(sums[held]), pa.list_(pa.int64()))})


def _cluster_totals(state: DataFrame, clusters: int) -> list:
    """One row per non-empty cluster: its size, inertia, largest distance and component sums."""
    parts = state.mapInArrow(lambda batches: _totals(batches, clusters),
                             "cluster int, count bigint, inertia bigint, reach bigint, sums array<bigint>")
    return (parts.select("cluster", "count", "inertia", "reach", F.posexplode("sums").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("count").alias("count"),
                                          F.sum("inertia").alias("inertia"), F.max("reach").alias("reach"))
            .groupBy("cluster").agg(F.first("count").alias("count"), F.first("inertia").alias("inertia"),
                                    F.first("reach").alias("reach"),
                                    F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums"))
            .collect())


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dims: int = 64, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around at most ``clusters`` centroids.

    Components are taken in whole ``scale``-ths.  The first centroids are the vectors whose
    ids have the smallest hashes with ``seed``.  In each of ``rounds`` rounds every vector
    goes to the nearest centroid (squared distance, then smaller number) and every centroid
    to the mean of its vectors, rounded down; one without vectors stays.  At the end the
    vectors are assigned once more.

    Vectors with another number of components than ``dims``, and those with a null or
    non-finite one, are left out, as are rows without an id.  Repeated rows each count; with
    fewer vectors than ``clusters`` each starts one.  Other columns are ignored.

    Returns vec_id, cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (summed over its cluster and over all) and centroid, the components of its centroid.
    """
    spark = vectors.sparkSession
    rows = vectors.where((F.size("embedding") == dims) & F.col("vec_id").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        ).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    first = (rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256),
                          "embedding").limit(clusters).toArrow())
    centroids = whole_vectors(first.column("embedding").combine_chunks(), scale, dims)[1]
    found = len(centroids)
    columns = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint,"
               " centroid array<int>")
    if not found:
        return spark.createDataFrame([], columns)
    state = stored(rows.mapInArrow(
        lambda batches, c=centroids: _first_state(batches, dims, scale, c), STATE), "clusters")
    for _ in range(rounds):
        moved, radii = centroids.copy(), np.zeros(found)
        for total in _cluster_totals(state, found):
            moved[total["cluster"]] = [s["total"] // total["count"] for s in total["sums"]]
            radii[total["cluster"]] = np.sqrt(total["reach"]) * (1 + 1e-9)
        nearer = approach(centroids, radii, moved)
        np.fill_diagonal(nearer, 0)
        state = stored(state.mapInArrow(
            lambda batches, c=moved, most=nearer.max(axis=1): _next_state(batches, c, most), STATE),
            "clusters")
        centroids = moved
    totals = _cluster_totals(state, found)
    whole = sum(t["inertia"] for t in totals)
    centres = spark.createDataFrame(
        [(t["cluster"], t["inertia"], whole, [int(x) for x in centroids[t["cluster"]]]) for t in totals],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
