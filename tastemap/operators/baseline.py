"""Baseline predictor that models a rating as the global mean plus a user bias and an item bias."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastemap.functions.arrays import find_key_runs
from tastemap.operators.blocks import Batches, Blocks
from tastemap.operators.joins import ROW_BYTES, broadcast_if_small, lookup_join
from tastemap.runtime.limits import fits_broadcast, task_count
from tastemap.runtime.scratch import Counted, materialize, materialize_table

_MAX_ITERATIONS = 500


def fit_biases(
    rating_totals: Counted, regularization: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Fit the user and item biases that minimise squared error plus ``regularization * bias^2``.

    User biases have a closed form given the item biases, which reduces the problem to a linear system over items.
    It is solved by matrix-free conjugate gradient, stopping once every bias is provably within ``tolerance`` of
    the optimum. Returns ``kind``, ``id``, ``n_ratings`` and ``bias``.
    """
    mean = rating_totals.frame.selectExpr(
        "coalesce(sum(rating_sum) / sum(n_ratings), 0)"
    ).first()[0]
    centered = rating_totals.frame.withColumn(
        "excess", col("rating_sum") - mean * col("n_ratings")
    )
    user_totals = materialize(
        centered.groupBy("user_id").agg(
            F.sum("n_ratings").alias("user_n"), F.sum("excess").alias("user_excess")
        )
    )
    share = col("n_ratings") / (col("user_n") + regularization)
    links = materialize_table(
        lookup_join(centered, user_totals, ["user_id"]).withColumn("share", share)
    )

    equations = links.frame.groupBy("item_id").agg(
        expr("sum(n_ratings) AS n_ratings"),
        expr("sum(excess - share * user_excess) AS residual"),
        (regularization + expr("sum(n_ratings * (1 - share))")).alias("diagonal"),
        (regularization * (1 + F.sum("share"))).alias("row_sum"),
    )
    system = materialize(equations)
    if fits_broadcast(system.spark, system.rows, ROW_BYTES):
        weights = links.frame.select("user_id", "item_id", "n_ratings", "share")
        matvec = partial(
            _matvec_by_broadcast,
            Blocks(weights, ["user_id"], task_count(links.spark, links.rows)),
        )
    else:
        matvec = partial(_matvec_by_joins, links.frame)
    item_biases = _solve_conjugate_gradient(system, matvec, regularization, tolerance)

    with_item_bias = lookup_join(
        links.frame, item_biases.select("item_id", "bias"), ["item_id"]
    )
    user_biases = with_item_bias.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        (
            expr("sum(excess - n_ratings * bias)")
            / (F.sum("n_ratings") + regularization)
        ).alias("bias"),
    )
    return user_biases.selectExpr(
        "'user' AS kind", "user_id AS id", "n_ratings", "bias"
    ).unionByName(
        item_biases.frame.selectExpr(
            "'item' AS kind", "item_id AS id", "n_ratings", "bias"
        )
    )


def _solve_conjugate_gradient(
    equations: Counted,
    matvec: Callable[[Counted], DataFrame],
    regularization: float,
    tolerance: float,
) -> Counted:
    """Run Jacobi-preconditioned conjugate gradient, computing each iteration's aggregates in a single job.

    ``matvec`` multiplies the search ``direction`` by the item-user-item coupling matrix and returns the product in
    the ``back`` column. The inverse of the system matrix has no negative entries, so the error of each bias is
    bounded by the largest ratio of an equation's residual to its row sum.
    """
    system_product = (col("n_ratings") + regularization) * col("direction") - col(
        "back"
    )
    state = equations.select(
        "*", expr("0D AS bias"), expr("residual / diagonal AS direction")
    )
    for _ in range(_MAX_ITERATIONS):
        joined = matvec(state.select("item_id", "direction")).join(
            broadcast_if_small(state), "item_id"
        )
        state = materialize_table(
            joined.withColumn("image", system_product).drop("back"),
            error=expr("coalesce(max(abs(residual) / row_sum), 0)"),
            norm=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(direction * image)"),
            mixed=expr("sum(residual * image / diagonal)"),
            image_norm=expr("sum(image * image / diagonal)"),
        )
        metrics = state.totals
        if metrics["error"] <= tolerance:
            return state
        alpha = metrics["norm"] / metrics["curvature"]
        beta = (
            1
            + (alpha * alpha * metrics["image_norm"] - 2 * alpha * metrics["mixed"])
            / metrics["norm"]
        )
        residual = col("residual") - alpha * col("image")
        updates = {
            "bias": col("bias") + alpha * col("direction"),
            "residual": residual,
            "direction": residual / col("diagonal") + beta * col("direction"),
        }
        state = Counted(state.frame.withColumns(updates).drop("image"), state.rows)
    raise ArithmeticError(
        f"The biases did not settle within {tolerance}; check the ratings for extreme values."
    )


def _matvec_by_joins(links: DataFrame, directions: Counted) -> DataFrame:
    joined = lookup_join(links, directions, ["item_id"])
    user_sums = materialize(
        joined.groupBy("user_id").agg(expr("sum(share * direction) AS pull"))
    )
    return (
        lookup_join(links, user_sums, ["user_id"])
        .groupBy("item_id")
        .agg(expr("sum(n_ratings * pull) AS back"))
    )


def _matvec_by_broadcast(by_user: Blocks, directions: Counted) -> DataFrame:
    """Multiply by broadcasting a small ``directions`` vector. Ratings are partitioned by user, so need no shuffle."""
    table = directions.frame.toArrow().sort_by("item_id")
    broadcast_directions = directions.spark.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def multiply_blocks(blocks: Batches) -> Batches:
        item_ids, direction = broadcast_directions.value
        for block in blocks:
            users, items, n_ratings, share = (
                column.to_numpy() for column in block.columns
            )
            _, user_idx = find_key_runs(users)
            unique_items, inverse_idx = np.unique(items, return_inverse=True)
            user_sums = np.bincount(
                user_idx,
                share * direction[np.searchsorted(item_ids, unique_items)][inverse_idx],
            )
            yield pa.record_batch(
                {
                    "item_id": unique_items,
                    "back": np.bincount(inverse_idx, n_ratings * user_sums[user_idx]),
                }
            )

    partial_sums = by_user.map(multiply_blocks, "item_id bigint, back double")
    return partial_sums.groupBy("item_id").agg(F.sum("back").alias("back"))
