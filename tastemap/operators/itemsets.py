"""Frequent itemset mining over users' rated items. Each user counts once per item."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr

from tastemap.operators.cooccurrence import build_upper_triangle
from tastemap.operators.joins import lookup_join
from tastemap.operators.ratings import binarize_totals
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import Counted, materialize

_TYPICAL_EXTENSIONS = 16


def _compute_min_support(
    rating_totals: Counted, min_fraction: Fraction, min_users: int
) -> int:
    return max(
        min_users,
        math.ceil(
            rating_totals.frame.select("user_id").distinct().count() * min_fraction
        ),
    )


def _filter_frequent_items(
    rating_totals: Counted, min_support: int
) -> tuple[Counted, Counted]:
    """Return the items that meet ``min_support`` and their user-item pairs.

    No other item can appear in a frequent itemset.
    """
    support = rating_totals.frame.groupBy("item_id").agg(count("*").alias("support"))
    items = materialize(support.where(col("support") >= min_support))
    user_items = lookup_join(
        binarize_totals(rating_totals).frame, items, ["item_id"], "semi"
    )
    return items, Counted(user_items, rating_totals.rows)


def _find_pairs_with_support(user_items: Counted, min_support: int) -> DataFrame:
    return (
        build_upper_triangle(user_items)
        .where(f"item_a < item_b AND n >= {min_support}")
        .withColumnRenamed("n", "n_users")
    )


def find_frequent_pairs(
    rating_totals: Counted, min_fraction: Fraction, min_users: int = 1
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` rated by at least ``min_fraction`` of all users, with exact ``n_users``.

    The number of frequent items is bounded by the mean history length divided by ``min_fraction``, so the
    aggregation stays small regardless of the catalog size or the longest history.
    """
    min_support = _compute_min_support(rating_totals, min_fraction, min_users)
    return _find_pairs_with_support(
        _filter_frequent_items(rating_totals, min_support)[1], min_support
    )


def find_frequent_triples(
    rating_totals: Counted, min_fraction: Fraction, min_users: int = 1
) -> DataFrame:
    """Return the frequent triples ``item_a < item_b < item_c`` with ``n_users``.

    An item's confidence is the fraction of users who rated it among those who rated both other items. Candidates
    are the triangles in the graph of frequent pairs. Baskets are matched starting from the least frequent item, so
    the most popular item needs only a membership check and no basket is expanded into all of its triples.
    """
    min_support = _compute_min_support(rating_totals, min_fraction, min_users)
    items, user_items = _filter_frequent_items(rating_totals, min_support)
    triangles = materialize(
        _find_triangles(
            _orient_edges_by_support(
                materialize(_find_pairs_with_support(user_items, min_support)), items
            )
        )
    )
    prefixes = Counted(triangles.frame.select("x", "y").distinct(), triangles.rows)

    # Baskets contain only frequent items, so their size is bounded as described in find_frequent_pairs.
    partitioned = user_items.frame.repartition(
        task_count(user_items.spark, user_items.rows * _TYPICAL_EXTENSIONS), "user_id"
    )
    baskets = (
        partitioned.groupBy("user_id")
        .agg(collect_list("item_id").alias("basket"))
        .where("size(basket) > 2")
    )
    basket_items = baskets.withColumn("x", explode("basket"))
    matched_pairs = lookup_join(basket_items, prefixes, ["x"]).where(
        "array_contains(basket, y)"
    )
    matched_triples = lookup_join(matched_pairs, triangles, ["x", "y"]).where(
        "array_contains(basket, z)"
    )

    counts = matched_triples.groupBy(*triangles.frame.columns).agg(
        count("*").alias("n_users")
    )
    structs = ", ".join(
        f"named_struct('item', {item}, 'others', without_{item})" for item in "xyz"
    )
    frequent = counts.where(col("n_users") >= min_support).withColumn(
        "m", expr(f"sort_array(array({structs}))")
    )
    return frequent.selectExpr(
        *(f"m[{index}].item AS item_{suffix}" for index, suffix in enumerate("abc")),
        "n_users",
        *(
            f"n_users / m[{index}].others AS confidence_{suffix}"
            for index, suffix in enumerate("abc")
        ),
    )


def _orient_edges_by_support(pairs: Counted, items: Counted) -> Counted:
    edges = pairs.frame
    for side in "ab":
        side_support = items.select(
            col("item_id").alias(f"item_{side}"), col("support").alias(side)
        )
        edges = lookup_join(edges, side_support, [f"item_{side}"])
    return materialize(
        edges.selectExpr(
            "if(a <= b, item_a, item_b) AS rarer",
            "if(a <= b, item_b, item_a) AS other",
            "n_users",
        )
    )


def _find_triangles(edges: Counted) -> DataFrame:
    """Find triangles of items ``x``, ``y`` and ``z``, ordered within each triangle by ascending support.

    Each ``without_*`` column holds the support of the pair formed by the other two items.
    """

    def alias_edges(*columns: str) -> Counted:
        return Counted(edges.frame.toDF(*columns), edges.rows)

    paths = lookup_join(
        alias_edges("x", "y", "without_z").frame,
        alias_edges("y", "z", "without_x"),
        ["y"],
    )
    return lookup_join(paths, alias_edges("x", "z", "without_y"), ["x", "z"])
