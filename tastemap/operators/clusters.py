"""User segmentation with k-means over user feature vectors.

A single k-means run often converges to a poor local optimum, and Spark's estimator cannot restart cheaply. Several
k-means++ runs therefore share the same passes over the distinct vectors, each vector weighted by its user count.

Centers are stored in an array of shape (runs, clusters, rank). Uninitialized centers are NaN.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    expr,
    lit,
    max_by,
    xxhash64,
)

from tastemap.functions.arrays import GOLDEN_RATIO_64, mix64, to_list_array, to_matrix
from tastemap.operators.blocks import Batches, Blocks
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import materialize

_NUM_RUNS = 16
_MAX_ITERATIONS = 500

# The runs have converged when an iteration reduces the lowest cost by less than this fraction.
_MIN_GAIN = 2e-3


class Clusters(NamedTuple):
    """Cluster assignments and centroids.

    ``users`` has ``user_id``, ``cluster_id`` (the cluster's minimum user ID) and the ``distance`` to the centroid.
    ``means`` has ``cluster_id``, ``n_users`` and ``mean``.
    """

    users: DataFrame
    means: DataFrame


def cluster_users(
    users: DataFrame, rank: int, k: int = 8, tolerance: float = 0.01, seed: int = 0
) -> Clusters:
    """Group users into ``k`` clusters, or one per distinct vector if there are fewer than ``k``.

    ``tolerance`` is the maximum fraction of users that may end up closer to another cluster's centroid.
    """
    unique_vectors = materialize(
        users.groupBy("features").agg(count("*").cast("double").alias("weight"))
    )
    centers = np.zeros((1, rank))
    if unique_vectors.rows:
        hashed_df = unique_vectors.frame.withColumn(
            "lot", xxhash64("features", lit(seed))
        )
        points = Blocks(
            hashed_df,
            ["lot"],
            task_count(unique_vectors.spark, unique_vectors.rows * _NUM_RUNS),
        )
        centers = _fit_best_centers(
            points, (_NUM_RUNS, min(k, unique_vectors.rows), rank), tolerance
        )

    @arrow_udf("bigint")
    def assign_cluster(features: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(to_matrix(features, rank), centers).argmin(axis=0)
        )

    assignments = materialize(
        users.withColumn("cluster", assign_cluster("features"))
    ).frame
    means = assignments.groupBy("cluster").agg(
        expr("min(user_id) AS cluster_id"),
        expr("count(*) AS n_users"),
        expr(
            f"array({', '.join(f'avg(features[{index}])' for index in range(rank))}) AS mean"
        ),
    )
    means = materialize(means).frame
    sq_dist = " + ".join(
        f"pow(features[{index}] - mean[{index}], 2)" for index in range(rank)
    )
    joined = assignments.join(broadcast(means), "cluster")
    return Clusters(
        joined.selectExpr("user_id", "cluster_id", f"sqrt({sq_dist}) AS distance"),
        means.drop("cluster"),
    )


def _fit_best_centers(
    points: Blocks, shape: tuple[int, int, int], tolerance: float
) -> np.ndarray:
    """Return the centers of the lowest-cost run once its assignments and cost have converged."""
    centers = np.full(shape, np.nan)
    prev_centers = None
    prev_cost = np.inf
    for iteration in range(_MAX_ITERATIONS):
        if np.isnan(centers).any():
            centers = _sample_centers(points, centers, iteration)
            prev_centers = None
            continue
        stats = _compute_cluster_stats(
            points, centers, centers if prev_centers is None else prev_centers
        )
        sums, weights, (costs, reassigned) = (
            stats[..., :-3],
            stats[..., -3:-2],
            stats[..., -2:].sum(axis=1).T,
        )
        best = np.where(weights.all(axis=(1, 2)), costs, np.inf).argmin()
        converged = reassigned[best] <= tolerance * weights[best].sum() and costs[
            best
        ] >= prev_cost * (1 - _MIN_GAIN)
        if prev_centers is not None and converged:
            return prev_centers[best]
        # Empty clusters get a NaN center so that they are reinitialized.
        means = np.divide(sums, weights, out=np.full(shape, np.nan), where=weights > 0)
        centers, prev_centers, prev_cost = means, centers, costs[best]
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per center and one column per point."""
    return sum(
        np.square(column - center[:, None])
        for column, center in zip(points.T.copy(), centers.T)
    )


def _sample_centers(points: Blocks, centers: np.ndarray, iteration: int) -> np.ndarray:
    """Sample one k-means++ center for each run that has an uninitialized center.

    A vector's sampling weight is its user count times its squared distance to the nearest existing center. Dividing
    by an exponential variate and taking the maximum selects each vector in proportion to that weight.
    """
    missing = np.isnan(centers[..., 0])
    rank = centers.shape[2]
    runs = np.flatnonzero(missing.any(axis=1))
    seeds = GOLDEN_RATIO_64 * (iteration * len(centers) + runs).astype(np.uint64)

    def sample_candidates(blocks: Batches) -> Batches:
        for block in blocks:
            vectors = to_matrix(block["features"], rank)
            hashes = block["lot"].to_numpy().view(np.uint64)
            scores = block["weight"].to_numpy() / -np.log(
                ((mix64(hashes + seeds[:, None]) >> 12) + 0.5) / 2**52
            )
            for run_scores, run in zip(scores, runs):
                if not missing[run].all():
                    run_scores *= _squared_distances(
                        vectors, centers[run, ~missing[run]]
                    ).min(axis=0)
            yield pa.record_batch(
                {
                    "run": runs,
                    "bid": scores.max(axis=1),
                    "point": to_list_array(vectors[scores.argmax(1)]),
                }
            )

    candidates = points.map(
        sample_candidates, "run bigint, bid double, point array<double>"
    )
    samples = (
        candidates.groupBy("run")
        .agg(max_by("point", "bid").alias("point"))
        .toArrow()
        .sort_by("run")
    )
    new_centers = centers.copy()
    new_centers[runs, missing[runs].argmax(axis=1)] = to_matrix(samples["point"], rank)
    return new_centers


def _compute_cluster_stats(
    points: Blocks, centers: np.ndarray, prev_centers: np.ndarray
) -> np.ndarray:
    """Compute the weighted vector sum, total weight, cost and reassigned weight for each run and cluster."""
    n_runs, k, rank = centers.shape

    def aggregate_partition(blocks: Batches) -> np.ndarray:
        stats = np.zeros((n_runs, k, rank + 3))
        for block in blocks:
            vectors, weights = (
                to_matrix(block["features"], rank),
                block["weight"].to_numpy(),
            )
            for run in range(n_runs):
                distances = _squared_distances(vectors, centers[run])
                labels = distances.argmin(axis=0)
                reassigned = labels != _squared_distances(
                    vectors, prev_centers[run]
                ).argmin(axis=0)
                terms = [*vectors.T, 1, distances.min(axis=0), reassigned]
                stats[run] += np.transpose(
                    [np.bincount(labels, weights * term, k) for term in terms]
                )
        return stats

    return points.sum(aggregate_partition, (n_runs, k, rank + 3))
