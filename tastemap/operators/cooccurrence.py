"""The item co-occurrence matrix, stored as rows of ``item_a``, ``item_b`` and ``n``.

If ``m[u, a]`` is the number of times user ``u`` rated item ``a``, the entry for ``a`` and ``b`` is the sum of
``m[u, a] * m[u, b]`` over all users. The matrix is symmetric, includes the diagonal and ignores rating values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tastemap.operators.joins import lookup_join
from tastemap.operators.ranking import DEFAULT_TOP_K, top_per_group
from tastemap.operators.ratings import binarize_totals
from tastemap.operators.tiles import tiled_product
from tastemap.runtime.scratch import Counted, materialize

MATRIX_SCHEMA = "item_a bigint, item_b bigint, n bigint"


def _weighted_item_struct(weight_col: str, *extra_cols: str) -> Column:
    return struct("item_id", col(weight_col).alias("weight"), *extra_cols)


def _sum_pair_products(pairs: DataFrame) -> DataFrame:
    """Sum pairwise weight products into the upper triangle (``item_a <= item_b``) of a symmetric matrix."""
    id_cols = "left.item_id", "right.item_id"
    grouped_pairs = pairs.groupBy(
        least(*id_cols).alias("item_a"), greatest(*id_cols).alias("item_b")
    )
    return grouped_pairs.agg(expr("sum(left.weight * right.weight) AS n"))


def _symmetrize(triangle: DataFrame) -> DataFrame:
    mirrored = triangle.selectExpr(
        "stack(2, item_a, item_b, false, item_b, item_a, true) AS (a, b, flipped)", "n"
    )
    return mirrored.where("a != b OR NOT flipped").selectExpr(
        "a AS item_a", "b AS item_b", "n"
    )


def build_upper_triangle(rating_totals: Counted) -> DataFrame:
    """Compute the matrix entries with ``item_a <= item_b``."""
    pairs = tiled_product(
        rating_totals, "user_id", "item_id", _weighted_item_struct("n_ratings")
    )
    return _sum_pair_products(pairs.where("left.item_id <= right.item_id"))


def build_matrix(rating_totals: Counted) -> DataFrame:
    """Build the full matrix. Only the upper triangle is aggregated and shuffled."""
    return _symmetrize(build_upper_triangle(rating_totals))


def build_matrix_for_items(rating_totals: Counted, items: Counted) -> DataFrame:
    """Compute only the matrix rows and columns for ``items``, which must be distinct."""
    requested_items = items.select("item_id", lit(True).alias("wanted"))
    flagged_totals = Counted(
        lookup_join(rating_totals.frame, requested_items, ["item_id"], "left"),
        rating_totals.rows,
    )
    left = when(col("wanted"), _weighted_item_struct("n_ratings"))
    right = _weighted_item_struct("n_ratings", "wanted")
    pairs = tiled_product(flagged_totals, "user_id", "item_id", left, right)
    return _symmetrize(
        _sum_pair_products(
            pairs.where("left.item_id <= right.item_id OR right.wanted IS NULL")
        )
    )


def matrix_increments(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Compute the matrix delta from merging ``added`` rating totals into the same users' ``existing`` totals.

    The delta is the symmetric part of ``added.T @ (2 * existing + added)``, so the cost scales with the number of
    new ratings times the history length, not with the history length squared. Negative counts remove ratings.
    """
    combined = existing.selectExpr(
        "user_id", "item_id", "0L AS new", "2 * n_ratings AS partner"
    ).unionByName(
        added.selectExpr(
            "user_id", "item_id", "n_ratings AS new", "n_ratings AS partner"
        )
    )
    weights = materialize(
        combined.groupBy("user_id", "item_id").agg(
            F.sum("new").alias("new"), F.sum("partner").alias("partner")
        )
    )
    left = when(col("new") != 0, _weighted_item_struct("new"))
    pair_sums = _sum_pair_products(
        tiled_product(
            weights, "user_id", "item_id", left, _weighted_item_struct("partner")
        )
    )
    return _symmetrize(
        pair_sums.withColumn("n", expr("if(item_a = item_b, n, n DIV 2)"))
    )


def compute_matrix_stats(rating_totals: Counted) -> DataFrame:
    """Return a single-row summary of the matrix.

    It holds the row count, entry count, sum of entries and number of multiplications needed to score every rating.
    """
    rows = build_matrix(rating_totals).groupBy(col("item_a").alias("item_id"))
    row_sizes = rows.agg(count("*").alias("entries"), F.sum("n").alias("pairs"))
    popularity = rating_totals.frame.groupBy("item_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
    return row_sizes.join(popularity, "item_id").selectExpr(
        "count(*) AS n_items",
        "coalesce(sum(entries), 0) AS n_entries",
        "coalesce(sum(pairs), 0) AS n_pairs",
        "coalesce(sum(entries * n_ratings), 0) AS n_products",
    )


def top_neighbors(matrix: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` other items that co-occur most often with each item, breaking ties by lowest ID."""
    neighbors = matrix.where("item_a != item_b").selectExpr(
        "item_a AS item_id", "item_b AS neighbor_id", "n"
    )
    ranked = top_per_group(neighbors, "item_id", [desc("n"), "neighbor_id"], k)
    return ranked.select("item_id", "rank", "neighbor_id", "n")


def compute_similarities(rating_totals: Counted) -> DataFrame:
    """Compute Jaccard, cosine and lift for each item pair with a user in common, counting each user once."""
    rater_counts = materialize(
        rating_totals.frame.groupBy("item_id").agg(
            count("*").cast("double").alias("raters")
        )
    )
    pairs = build_upper_triangle(binarize_totals(rating_totals)).where(
        "item_a < item_b"
    )
    for side in "ab":
        side_counts = rater_counts.select(
            col("item_id").alias(f"item_{side}"), col("raters").alias(side)
        )
        pairs = lookup_join(pairs, side_counts, [f"item_{side}"])
    return pairs.withColumn(
        "n_users", rating_totals.frame.agg(count_distinct("user_id")).scalar()
    ).selectExpr(
        "item_a",
        "item_b",
        "n AS n_shared",
        "n / (a + b - n) AS jaccard",
        "n / sqrt(a * b) AS cosine",
        "double(n) * n_users / (a * b) AS lift",
    )
