"""Weighted k-means initialized from an existing cluster assignment.

MLlib does not support this initialization, which makes the result reproducible and never worse than the initial
assignment. Each iteration is one aggregation that collects at most k * k rows of sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Stop iterating once at most this fraction of the total weight would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005

# Squared distances below this are treated as floating-point error in a cluster mean.
_DISTANCE_EPSILON = 1e-20

Centers = dict[int, np.ndarray]


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    weight_column: str,
    initial_assignment: Column,
    k: int,
) -> Column:
    """Run k-means on materialized points from `initial_assignment`, and return an expression for the cluster ID.

    IDs range from 0 to k - 1, and all are used if there are at least k distinct points.
    """
    assignment = initial_assignment
    centers, _ = _update_centers(
        points_df, features, weight_column, assignment, assignment
    )
    while centers:
        non_empty_count = len(centers)
        centers = _fill_empty_clusters(points_df, features, centers, k)
        was_reseeded = len(centers) > non_empty_count
        nearest_cluster = expr(f"{_nearest_center_sql(features, centers)}.cluster")
        centers, reassigned_fraction = _update_centers(
            points_df, features, weight_column, assignment, nearest_cluster
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and not was_reseeded:
            break
        assignment = nearest_cluster
    return assignment


def _update_centers(
    points_df: DataFrame,
    features: Sequence[str],
    weight_column: str,
    old_assignment: Column,
    new_assignment: Column,
) -> tuple[Centers, float]:
    """Return the weighted cluster means under `new_assignment` and the fraction of total weight reassigned."""
    weighted_sums_sql = ", ".join(
        f"sum({weight_column} * {feature})" for feature in features
    )
    aggregates = (
        points_df.groupBy(old_assignment.alias("old"), new_assignment.alias("new"))
        .agg(
            expr(f"sum({weight_column}) AS weight"),
            expr(f"array({weighted_sums_sql}) AS sums"),
        )
        .collect()
    )
    centers = {}
    for cluster in sorted({row.new for row in aggregates}):
        cluster_rows = sorted(row for row in aggregates if row.new == cluster)
        centers[cluster] = np.sum([row.sums for row in cluster_rows], axis=0) / sum(
            row.weight for row in cluster_rows
        )
    reassigned_weight = sum(row.weight for row in aggregates if row.old != row.new)
    return centers, reassigned_weight / (sum(row.weight for row in aggregates) or 1)


def _fill_empty_clusters(
    points_df: DataFrame, features: Sequence[str], centers: Centers, k: int
) -> Centers:
    """Reseed each empty cluster with the point farthest from its nearest existing center."""
    for cluster in sorted(set(range(k)) - centers.keys()):
        candidate_sql = f"struct({_nearest_center_sql(features, centers)}.distance, array({', '.join(features)}) AS point)"
        distance, point = points_df.selectExpr(f"max({candidate_sql})").first()[0]
        if distance <= _DISTANCE_EPSILON:
            break
        centers = centers | {cluster: np.array(point)}
    return centers


def _nearest_center_sql(features: Sequence[str], centers: Centers) -> str:
    """Return SQL for a struct of the squared `distance` to the nearest center and that center's `cluster`."""
    candidates = []
    for cluster, center in centers.items():
        distance_sql = " + ".join(
            f"pow({feature} - ({float(x)!r}D), 2)"
            for feature, x in zip(features, center)
        )
        candidates.append(
            f"named_struct('distance', {distance_sql}, 'cluster', {cluster})"
        )
    return f"array_min(array({', '.join(candidates)}))"
