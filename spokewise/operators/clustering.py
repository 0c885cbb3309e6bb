"""K-means clustering of large, low-dimensional datasets in a few passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    lit,
    max_by,
    stddev_pop,
    struct,
)

from spokewise.functions.measures import clamp, row_count

# The grid has 4 cells per standard deviation, clamped at +/-4 deviations: 33 cells per dimension.
_GRID_STEPS, _GRID_EDGE = 4, 16

_RESTARTS = 10
_MAX_GRID_ITERATIONS = 50

# K-means has converged when at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def standardize(points: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale the columns to mean 0 and standard deviation 1. Constant columns become 0."""
    stats = [
        struct(avg(name), stddev_pop(name), F.max(name) > F.min(name))
        for name in columns
    ]
    return [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            columns, points.agg(*stats).first()
        )
    ]


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, max_passes: int = 500
) -> Column:
    """Return each point's cluster label, using up to three standardized `feature_cols`.

    Standard k-means scans the data dozens of times per initialization, and a single run may reach a
    poor local optimum. Instead, one pass aggregates the points into a bounded grid on which
    restarts are cheap. The best fit is then refined on the full data, usually within two more
    passes. Raises `RuntimeError` if it does not converge within `max_passes`.
    """
    cells = [
        clamp(floor(col(name) * _GRID_STEPS), -_GRID_EDGE, _GRID_EDGE)
        for name in feature_cols
    ]
    means = array(*map(avg, feature_cols)).alias("mean")
    grid = sorted(
        points.groupBy(*cells).agg(means, row_count().alias("size")).collect()
    )
    if not grid:
        return lit(0)
    positions = np.array([c.mean for c in grid])
    weights = np.array([c.size for c in grid])
    rng = np.random.default_rng(0)
    fits = (_fit_grid(positions, weights, k, rng) for _ in range(_RESTARTS))
    centroids = min(fits, key=lambda fit: fit[0])[1].tolist()

    previous_label = unassigned = lit(-1)
    for _ in range(max_passes):
        nearest = _nearest_centroid(feature_cols, centroids)
        cluster_stats = sorted(
            points.select(
                *feature_cols,
                nearest.alias("nearest"),
                previous_label.alias("previous"),
            )
            .groupBy("nearest.cluster")
            .agg(
                means,
                count_if(col("nearest.cluster") != col("previous")).alias("moved"),
                F.max("nearest.distance").alias("radius"),
                array(
                    *(max_by(name, "nearest.distance") for name in feature_cols)
                ).alias("outlier"),
            )
            .collect()
        )
        centroids = [cluster.mean for cluster in cluster_stats]
        max_distance, outlier = max(
            (cluster.radius, cluster.outlier) for cluster in cluster_stats
        )
        if len(centroids) < k and max_distance > np.finfo(float).eps:
            # Reseed an empty cluster at the point farthest from its centroid and reset the labels.
            centroids = [*centroids, outlier]
            previous_label = unassigned
        elif (
            sum(cluster.moved for cluster in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * weights.sum()
        ):
            return previous_label
        else:
            previous_label = nearest["cluster"]
    raise RuntimeError(f"The clusters have not settled in {max_passes} passes")


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return reduce(
            add,
            ((col(name) - coord) ** 2 for name, coord in zip(feature_cols, centroid)),
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(label).alias("cluster")
        )
        for label, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _fit_grid(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((positions[:, None] - centroids) ** 2).sum(axis=2)

    centroids, seed_weights = positions[:0], weights
    while len(centroids) < k and seed_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(positions, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * squared_distances(centroids).min(axis=1)

    labels = None
    for _ in range(_MAX_GRID_ITERATIONS):
        labels, previous_labels = squared_distances(centroids).argmin(axis=1), labels
        if np.array_equal(labels, previous_labels):
            break
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids = (
            member_weights @ positions / member_weights.sum(axis=1, keepdims=True)
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids
