"""Community detection on the co-occurrence graph by modularity maximization.

Implements the Louvain method (Blondel et al., 2008) with parallel moves. All nodes evaluate their neighboring
communities at once, but only a pseudo-random majority moves, which prevents neighbors from swapping indefinitely.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.joins import lookup_join
from tastemap.operators.ratings import binarize_totals
from tastemap.runtime.scratch import Counted, materialize, materialize_table

_MOVE_FRACTION = 0.7

# Modularity changes below this threshold are treated as rounding error.
_GAIN_EPSILON = 1e-12


class Communities(NamedTuple):
    """Community assignments and their modularity.

    ``items`` has ``item_id``, ``community_id`` (the community's minimum item ID) and ``community_size``.
    """

    items: DataFrame
    modularity: float


def find_communities(rating_totals: Counted, tolerance: float = 0.04) -> Communities:
    """Group rated items into communities, weighting each edge by the number of users the two items share.

    The search stops when the estimated gain of all remaining moves is below ``tolerance`` times the current
    modularity. Nodes only join neighboring communities, so no community spans two connected components.
    """
    # Zero-weight self-loops keep isolated items in the graph and make each node's current community a candidate.
    edges = materialize_table(
        build_matrix(binarize_totals(rating_totals)).selectExpr(
            "item_a AS node",
            "item_b AS target",
            "if(item_a = item_b, 0D, double(n)) AS weight",
        ),
        weight=F.sum("weight"),
    )
    total_weight = edges.totals["weight"]
    items = materialize(
        edges.frame.where("node = target").selectExpr("node AS item_id", "node")
    )
    modularity = 0.0
    while total_weight:
        assignments, modularity, moved = _move_nodes(edges, total_weight, tolerance)
        if not moved:
            break
        items = materialize(_relabel(items.frame, "node", assignments))
        relabeled_edges = _relabel(
            _relabel(edges.frame, "node", assignments), "target", assignments
        )
        edges = materialize_table(
            relabeled_edges.groupBy("node", "target").agg(
                F.sum("weight").alias("weight")
            )
        )

    communities = items.frame.groupBy("node").agg(
        F.min("item_id").alias("community_id"), count("*").alias("community_size")
    )
    return Communities(
        lookup_join(items.frame, Counted(communities, items.rows), ["node"]).drop(
            "node"
        ),
        modularity,
    )


def _relabel(df: DataFrame, column: str, assignments: Counted) -> DataFrame:
    labeled_df = lookup_join(
        df, assignments.select(col("node").alias(column), "community"), [column]
    )
    return labeled_df.drop(column).withColumnRenamed("community", column)


def _move_nodes(
    edges: Counted, total_weight: float, tolerance: float
) -> tuple[Counted, float, bool]:
    """Run the Louvain local moving phase from singleton communities until convergence.

    Return the community assignments, their modularity and whether any node moved.

    Simultaneous moves can cancel out. Such an iteration is discarded and retried with half as many moves, down to
    the single best move, which always improves modularity. Every accepted iteration is therefore an improvement,
    and termination depends only on the gain.
    """

    def evaluate(assignments: Counted) -> Counted:
        moves_df = _evaluate_moves(edges, assignments, total_weight)
        return materialize_table(
            moves_df, modularity=F.sum("modularity"), promised=F.sum("gain")
        )

    degrees = materialize(
        edges.frame.groupBy("node").agg(F.sum("weight").alias("degree"))
    )
    initial = current = evaluate(
        degrees.select("node", "degree", col("node").alias("community"))
    )
    fraction = _MOVE_FRACTION
    for iteration in itertools.count():
        modularity = current.totals["modularity"]
        if current.totals["promised"] <= max(tolerance * modularity, _GAIN_EPSILON):
            break
        is_sampled = (
            pmod(xxhash64("node", lit(iteration), lit(edges.rows)), lit(2**30))
            < fraction * 2**30
        )
        should_move = (col("gain") > 0) & (
            is_sampled if fraction else _is_best_move(current)
        )
        community = (
            when(should_move, col("favorite"))
            .otherwise(col("community"))
            .alias("community")
        )
        candidate = evaluate(current.select("node", "degree", community))
        if candidate.totals["modularity"] > modularity + _GAIN_EPSILON:
            current, fraction = candidate, min(
                _MOVE_FRACTION, max(2 * fraction, 1 / current.rows)
            )
        elif fraction:
            fraction = fraction / 2 if fraction * current.rows > 2 else 0
        else:
            break
    return current.select("node", "community"), modularity, current is not initial


def _is_best_move(moves: Counted) -> Column:
    return (
        col("node") == moves.frame.agg(max_by("node", struct("gain", "node"))).scalar()
    )


def _evaluate_moves(
    edges: Counted, assignments: Counted, total_weight: float
) -> DataFrame:
    """Compute each node's ``modularity`` contribution, best community (``favorite``) and ``gain`` from moving there."""
    volumes = assignments.frame.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    target_communities = assignments.select(
        col("node").alias("target"), col("community").alias("option")
    )
    weights = (
        lookup_join(edges.frame, target_communities, ["target"])
        .groupBy("node", "option")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(node = target, 0, weight)) AS to_others"),
        )
    )
    moves = lookup_join(
        lookup_join(weights, Counted(volumes, assignments.rows), ["option"]),
        assignments,
        ["node"],
    )
    total_sql = f"{total_weight!r}D"
    scored_moves = moves.selectExpr(
        "*",
        "option = community AS own",
        f"to_others - degree * (volume - if(option = community, degree, 0)) / {total_sql} AS value",
    )
    return scored_moves.groupBy("node", "degree", "community").agg(
        expr(
            f"sum(if(own, weight - degree * volume / {total_sql}, 0)) / {total_sql} AS modularity"
        ),
        expr("max_by(option, struct(value, option)) AS favorite"),
        expr(f"2 * (max(value) - max(if(own, value, NULL))) / {total_sql} AS gain"),
    )
