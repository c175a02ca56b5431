"""Lloyd's k-means algorithm as one Spark aggregation per iteration.

Spark ML's KMeans cannot start from given clusters, and its result depends on partitioning.
This implementation collects only per-cluster aggregates to the driver and is deterministic.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from viewledger.functions.aggregates import repeatable_mean

Centroids = dict[int, tuple[float, ...]]


class Clustering(NamedTuple):
    """An expression for each point's cluster id, with the resulting cluster means and sizes."""

    assignment: Column
    means: Centroids
    sizes: dict[int, int]


def _squared_distance_sql(features: Sequence[str], centroid: Sequence[float]) -> str:
    diffs = [
        f"({name} - {float(value)!r}D)"
        for name, value in zip(features, centroid, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _nearest_centroid_sql(features: Sequence[str], centroids: Centroids) -> str:
    candidates = [
        f"struct({_squared_distance_sql(features, centroid)} AS distance, {cluster_id} AS number)"
        for cluster_id, centroid in sorted(centroids.items())
    ]
    return f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the id of the nearest centroid, breaking ties by lowest id."""
    return expr(f"{_nearest_centroid_sql(features, centroids)}.number")


def find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> tuple[float, ...]:
    """Return the point farthest from its nearest centroid."""
    distance = expr(f"{_nearest_centroid_sql(features, centroids)}.distance")
    return tuple(points.orderBy(distance.desc(), *features).select(*features).first())


def _evaluate_assignment(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Clustering, int]:
    """Compute an assignment's cluster means and sizes, and count the reassigned points."""
    rows = (
        points.select(
            *features, assignment.alias("number"), previous_assignment.alias("previous")
        )
        .groupBy("number")
        .agg(
            count("*"),
            expr("count_if(number != previous)"),
            *map(repeatable_mean, features),
        )
        .collect()
    )
    means = {cluster_id: tuple(mean) for cluster_id, _, _, *mean in rows}
    sizes = {cluster_id: size for cluster_id, size, *_ in rows}
    return Clustering(assignment, means, sizes), sum(row[2] for row in rows)


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    max_iterations: int,
    tolerance: float = 0.0,
) -> Clustering:
    """Reassign points to the nearest centroid until convergence. Empty clusters are dropped.

    A clustering has converged when the fraction of points to reassign is at most ``tolerance``.
    """
    current, _ = _evaluate_assignment(
        points, features, initial_assignment, initial_assignment
    )
    for _ in range(max_iterations if current.sizes else 0):
        assignment = nearest_centroid(features, current.means)
        updated, n_reassigned = _evaluate_assignment(
            points, features, assignment, current.assignment
        )
        if n_reassigned <= tolerance * sum(current.sizes.values()):
            break
        current = updated
    return current


def choose_initial_centroids(
    cells: np.ndarray,
    weights: np.ndarray,
    n_clusters: int,
    trials: int = 24,
    seed: int = 0,
) -> Centroids:
    """Choose initial centroids from the best of several k-means++ runs on a weighted summary.

    A single run often ends in a poor local optimum. The summary is small, so the cost of
    restarts is negligible compared with a pass over the data.
    """
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, axis] - centroids[:, [axis]]) ** 2
            for axis in range(cells.shape[1])
        )

    def run_trial() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(100):
            membership = (
                np.eye(len(centroids))[:, squared_distances(centroids).argmin(axis=0)]
                * weights
            )
            membership = membership[membership.any(axis=1)]
            previous = centroids
            centroids = membership @ cells / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    best = min(
        (run_trial() for _ in range(trials)),
        key=lambda c: weights @ squared_distances(c).min(axis=0),
    )
    return dict(enumerate(map(tuple, best)))
