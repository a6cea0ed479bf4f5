"""PageRank on the weighted co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tastemap.operators.joins import ROW_BYTES, lookup_join
from tastemap.runtime.limits import fits_broadcast
from tastemap.runtime.scratch import Counted, materialize, materialize_table

_ITERATIONS_PER_PLAN = 5


def pagerank(matrix: Counted, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``item_id`` and ``centrality`` after a fixed number of iterations from a uniform distribution.

    Edge weights are the off-diagonal entries of the symmetric ``matrix``. Dangling nodes distribute their rank
    evenly over all items. By symmetry they also have no incoming edges, so they all share one rank that can be
    computed from its previous value, and no iteration needs a global aggregation.
    """
    weighted_degree = expr("sum(if(item_a != item_b, double(n), NULL)) AS strength")
    items = materialize(
        matrix.frame.groupBy("item_a").agg(weighted_degree),
        alone=expr("count_if(strength IS NULL)"),
    )
    weighted = lookup_join(matrix.frame.where("item_a != item_b"), items, ["item_a"])
    edges = materialize_table(
        weighted.selectExpr(
            "item_a AS item_id", "item_b AS target", "n / strength AS share"
        )
    )

    def assign_rank(condition: str, value: float) -> DataFrame:
        return items.frame.where(condition).select(
            col("item_a").alias("item_id"), lit(value).alias("centrality")
        )

    # A salted join reads its input more than once, so checkpoint every iteration unless the ranks can be broadcast.
    checkpoint_interval = (
        _ITERATIONS_PER_PLAN
        if fits_broadcast(items.spark, items.rows, ROW_BYTES)
        else 1
    )
    n_items = max(items.rows, 1)
    base_rank = 1 / n_items
    ranks = assign_rank("strength IS NOT NULL", base_rank)
    for iteration in range(1, iterations + 1):
        base_rank = (
            1 - damping + damping * items.totals["alone"] * base_rank
        ) / n_items
        contributions = lookup_join(
            edges.frame, Counted(ranks, items.rows), ["item_id"]
        )
        new_rank = lit(base_rank) + damping * expr("sum(share * centrality)")
        ranks = (
            contributions.groupBy("target").agg(new_rank).toDF("item_id", "centrality")
        )
        if iteration % checkpoint_interval == 0:
            ranks = materialize(ranks).frame
    return ranks.unionByName(assign_rank("strength IS NULL", base_rank))
