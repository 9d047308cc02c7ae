"""Deterministic 2D k-means whose result does not depend on how the input is partitioned.

MLlib initializes from per-partition samples and may leave a cluster empty. This implementation initializes from a
histogram of all points, then runs Lloyd's iterations as plain aggregations.
"""

from math import dist

import numpy as np
from pyspark.sql import DataFrame, Row

from quotemill.functions.text import comma_separated, aliased_columns

# Grid cells per unit of asinh(coordinate). Standardised data occupies a few thousand cells regardless of row count.
GRID_DENSITY = 16
NUM_INIT_RUNS = 12
INIT_STEPS = 40
# Converged once at most this fraction of points is closer to another cluster's mean than to their own.
CONVERGENCE_THRESHOLD = 0.005
MAX_STEPS = 300

Point = tuple[float, float]


def nearest_centroid(centroids: list[Point]) -> str:
    """Return SQL for the index of the centroid nearest to a row's ``x`` and ``y``. Ties go to the lowest index."""
    distances = comma_separated(
        f"hypot(x - ({x!r}D), y - ({y!r}D))" for x, y in centroids
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"


def fit_centroids(points_df: DataFrame, k: int) -> list[Point]:
    """Fit centroids that yield converged, non-empty clusters under :func:`nearest_centroid`, by ascending mean ``x``.

    ``points_df`` must be non-empty, with standardised ``x`` and ``y``. Fewer than ``k`` centroids are returned only
    if there are fewer than ``k`` distinct points.
    """
    centroids = _init_centroids(points_df, k)
    prev_centroids = None
    for _ in range(MAX_STEPS):
        clusters = _summarize_clusters(points_df, centroids, prev_centroids)
        if sum(cluster.moved for cluster in clusters) <= CONVERGENCE_THRESHOLD * sum(
            cluster.size for cluster in clusters
        ):
            # Few points were reassigned, so return the previous centroids sorted by their cluster means (``centroids``).
            return [centroid for _, centroid in sorted(zip(centroids, prev_centroids))]
        if len(clusters) < k and any(
            cluster.low != cluster.high for cluster in clusters
        ):
            prev_centroids = None
            centroids = _split_widest_cluster(clusters)
        else:
            prev_centroids = [centroids[cluster.number] for cluster in clusters]
            centroids = [_mean(cluster) for cluster in clusters]
    raise ArithmeticError(f"The clusters did not settle in {MAX_STEPS} steps.")


def _summarize_clusters(
    points_df: DataFrame, centroids: list[Point], prev_centroids: list[Point] | None
) -> list[Row]:
    """Return statistics for each non-empty cluster, including how many points were reassigned since ``prev_centroids``."""
    aggregations = aliased_columns(
        size="count(*)",
        moved=(
            f"count_if(number <> {nearest_centroid(prev_centroids)})"
            if prev_centroids
            else "count(*)"
        ),
        mean="struct(avg(x), avg(y))",
        low="min(struct(x, y))",
        high="max(struct(x, y))",
    )
    return sorted(
        points_df.selectExpr("*", f"{nearest_centroid(centroids)} AS number")
        .groupBy("number")
        .agg(*aggregations)
        .collect()
    )


def _mean(cluster: Row) -> Point:
    """Return the cluster mean. If all points are identical, return that point to avoid floating-point error."""
    return tuple(cluster.low if cluster.low == cluster.high else cluster.mean)


def _split_widest_cluster(clusters: list[Row]) -> list[Point]:
    widest = max(clusters, key=lambda cluster: dist(cluster.low, cluster.high))
    return [
        *(_mean(cluster) for cluster in clusters if cluster is not widest),
        tuple(widest.low),
        tuple(widest.high),
    ]


def _init_centroids(points_df: DataFrame, k: int) -> list[Point]:
    """Return the lowest-inertia centroids from several weighted k-means++ runs over the non-empty grid cells."""
    grid_keys = aliased_columns(
        column=f"floor(asinh(x) * {GRID_DENSITY})",
        line=f"floor(asinh(y) * {GRID_DENSITY})",
    )
    cells = sorted(
        points_df.groupBy(*grid_keys)
        .agg(*aliased_columns(x="avg(x)", y="avg(y)", size="count(*)"))
        .collect()
    )
    coords = np.array([(cell.x, cell.y) for cell in cells])
    weights = np.array([cell.size for cell in cells])
    rng = np.random.default_rng(0)
    runs = (_cluster_cells(coords, weights, k, rng) for _ in range(NUM_INIT_RUNS))
    best_centroids = min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(coords, centroids).min(axis=1),
    )
    return [(x, y) for x, y in best_centroids.tolist()]


def _cluster_cells(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = np.empty((0, 2))
    sampling_weights = weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(coords, centroids).min(axis=1)
    for _ in range(INIT_STEPS):
        labels = _squared_distances(coords, centroids).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(coords[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
    return centroids


def _squared_distances(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((coords[:, None] - centroids) ** 2).sum(axis=2)
