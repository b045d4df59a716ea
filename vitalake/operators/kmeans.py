"""K-means clustering that is deterministic for a given seed, regardless of partitioning.

MLlib's ``KMeans`` samples its initial centroids per partition, and every restart needs its own scans of the data.
Here all restarts share each scan. Each is initialized by k-means++, using a hash of the point's key as the source of
randomness, and runs until convergence. The restart with the lowest cost is selected.

Functions that run on executors are nested so that they are pickled by value and need only NumPy and Arrow there.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_RESTARTS = 24

_Centroids = dict[int, np.ndarray]
"""Centroids keyed by restart index."""


def nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to the array column ``vector_col``. Ties go to the lowest index."""
    distances = F.array(
        *(_squared_distance(vector_col, centroid) for centroid in centroids)
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def distance_to_centroid(
    vector_col: str, centroids: np.ndarray, cluster_col: str
) -> Column:
    """Return the Euclidean distance from ``vector_col`` to the centroid indexed by ``cluster_col``."""
    return F.sqrt(
        F.get(
            F.array(
                *(_squared_distance(vector_col, centroid) for centroid in centroids)
            ),
            F.col(cluster_col),
        )
    )


def kmeans(
    points: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    seed: int,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids used to assign points to clusters, and the means of those clusters.

    Iteration stops once every mean is within ``tolerance`` of its centroid. No cluster is empty, and there are
    fewer than ``k`` clusters only if there are fewer distinct points. ``points`` must not be empty.
    """
    active = _init_centroids(points, key, vector_col, k, seed)
    results = {}
    while active:
        for restart, (means, cost) in _run_lloyd_iteration(
            points, vector_col, active
        ).items():
            centroids = active.pop(restart)
            # A restart that produces an empty cluster stops and keeps its previous result.
            if len(means) == len(centroids):
                results[restart] = (cost, centroids, means)
                if np.linalg.norm(means - centroids, axis=1).max() > tolerance:
                    active[restart] = means
    # Round the cost so that floating-point summation order cannot break ties between equal results.
    best_restart = min(
        results, key=lambda restart: (float(f"{results[restart][0]:.8g}"), restart)
    )
    return results[best_restart][1:]


def _squared_distance(vector_col: str, centroid: np.ndarray) -> Column:
    squares = [
        f"power({vector_col}[{axis}] - ({value!r}D), 2)"
        for axis, value in enumerate(centroid.tolist())
    ]
    return F.expr(" + ".join(squares))


def _init_centroids(
    points: DataFrame, key: str, vector_col: str, k: int, seed: int
) -> _Centroids:
    """Initialize centroids with k-means++, adding one centroid to every restart per pass.

    Points are weighted by their squared distance to the nearest existing centroid. For weighted sampling, each point
    gets an exponential variate divided by its weight, and the point with the smallest value is selected.
    """
    chosen: dict[int, list] = {restart: [] for restart in range(NUM_RESTARTS)}
    sq_dist = f"aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, square) -> total + square)"
    weight = F.expr(f"coalesce(array_min(transform(centres, centre -> {sq_dist})), 1)")
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(step), "restart", key), 11
            )
            + 1
        ) / 2.0**53
        current_centroids = F.from_json(
            F.lit(json.dumps(list(chosen.values()))), "array<array<array<double>>>"
        )
        candidates = points.select(
            key, vector_col, F.posexplode(current_centroids).alias("restart", "centres")
        )
        sampled = candidates.groupBy("restart").agg(
            F.min_by(vector_col, F.try_divide(-F.log(uniform), weight))
        )
        for restart, centroid in sampled.collect():
            if centroid is not None:
                chosen[restart].append(centroid)
    return {restart: np.array(centroids) for restart, centroids in chosen.items()}


def _run_lloyd_iteration(
    points: DataFrame, vector_col: str, active: _Centroids
) -> dict[int, tuple[np.ndarray, float]]:
    """Return the updated cluster means and the within-cluster sum of squares for each active restart."""
    axis_cols = [f"axis_{axis}" for axis in range(next(iter(active.values())).shape[1])]
    columns = ["restart", "number", "size", "squares", *axis_cols]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch[0].flatten().to_numpy().reshape(-1, len(axis_cols))
            totals = []
            terms = np.column_stack(
                [np.ones(len(vectors)), (vectors**2).sum(axis=1), vectors]
            )
            for restart, centroids in active.items():
                labels = (
                    (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
                ).argmin(axis=1)
                totals += [
                    [restart, label, *terms[labels == label].sum(axis=0)]
                    for label in np.unique(labels)
                ]
            yield pa.record_batch(list(np.array(totals).T), columns)

    partial_sums = points.select(vector_col).mapInArrow(
        compute_partial_sums, ", ".join(f"{name} double" for name in columns)
    )
    cluster_stats = np.array(
        sorted(partial_sums.groupBy("restart", "number").sum(*columns[2:]).collect())
    )
    results = {}
    for restart in active:
        sizes, squares, sums = np.split(
            cluster_stats[cluster_stats[:, 0] == restart, 2:], [1, 2], axis=1
        )
        results[restart] = (sums / sizes, squares.sum() - (sums**2 / sizes).sum())
    return results
