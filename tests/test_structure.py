"""Tests for graph algorithms, user similarity, clustering and approximate aggregations."""

import math

import numpy as np
import pytest

from tastemap.operators.centrality import pagerank
from tastemap.operators.clusters import cluster_users
from tastemap.operators.communities import find_communities
from tastemap.operators.components import find_item_components
from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.profiles import (
    estimate_count_quantiles,
    estimate_monthly_counts,
)
from tastemap.operators.twins import find_similar_users
from tastemap.plans.factors import segment_users
from tastemap.plans.studies import group_items
from tastemap.queries import structure
from tastemap.runtime.scratch import materialize
from tastemap.sources.models import save_model
from tastemap.sources.tables import table_path
from tests import brute_force
from tests.support import (
    make_model,
    random_ratings,
    collect_sorted_rows,
    aggregate_ratings,
)
from tests.test_training import load_ratings


def test_connected_components_handle_long_chains_and_stars(spark, either_plan):
    chain = [(edge, item, 1.0) for edge in range(150) for item in (edge, edge + 1)]
    star = [
        (-leaf, item, 1.0) for leaf in range(1, 60) for item in (-(2**63), 1000 + leaf)
    ]
    ratings = [*chain, *star, (2**62, 5000, 1.0), (2**62, 5000, 2.0)]
    expected = sorted(
        (item, min(component), len(component))
        for item, component in brute_force.components(ratings).items()
    )
    assert (
        collect_sorted_rows(find_item_components(aggregate_ratings(spark, ratings)))
        == expected
    )


def test_pagerank_matches_dense_iteration(spark, odd_dir):
    ranks = dict(structure.item_pagerank(spark, odd_dir).collect())
    assert ranks == pytest.approx(
        brute_force.pagerank(load_ratings(odd_dir), 20), rel=1e-10
    )


def test_pagerank_without_broadcasts(spark, tight_limits):
    ratings = random_ratings(11) + [(999, 999, 1.0)]
    ranks = dict(
        pagerank(
            materialize(build_matrix(aggregate_ratings(spark, ratings))), iterations=2
        ).collect()
    )
    assert ranks == pytest.approx(brute_force.pagerank(ratings, 2), rel=1e-10)


def test_community_modularity_is_close_to_sequential_louvain(spark, sample_dir):
    pairs = brute_force.binarize_ratings(load_ratings(sample_dir))
    items, weights = brute_force.adjacency_matrix(pairs)
    result = group_items(spark, table_path(sample_dir, "ratings"))
    actual_items, labels, sizes = zip(*collect_sorted_rows(result.rows))

    assert list(actual_items) == items
    assert result.report["modularity"] == pytest.approx(
        brute_force.modularity(weights, labels)
    )
    assert result.report["modularity"] > 0.9 * brute_force.modularity(
        weights, brute_force.louvain(weights)
    )
    components = brute_force.components(pairs)
    for item, label, size in zip(items, labels, sizes):
        assert (label, size) == (
            items[labels.index(label)],
            labels.count(label),
        ) and label in components[item]


def test_communities_separate_cliques_and_keep_isolated_items_as_singletons(
    spark, tight_limits
):
    baskets = [(1, 2, 3), (1, 2, 3), (4, 5, 6), (4, 5, 6), (3, 4), (9,)]
    communities = find_communities(
        aggregate_ratings(
            spark,
            [
                (user, item, 1.0)
                for user, basket in enumerate(baskets)
                for item in basket
            ],
        )
    )
    assert collect_sorted_rows(communities.items) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (5, 4, 3),
        (6, 4, 3),
        (9, 9, 1),
    ]


def test_find_similar_users_is_exact_for_duplicates_and_near_duplicates(
    spark, either_plan
):
    items_by_user = {user: range(9) for user in (-4, 1, 2, 3, 2**62)}
    items_by_user |= {
        5: range(1, 10),
        6: range(1, 10),
        7: range(2, 11),
        8: range(10),
        9: range(4),
        10: range(4),
    }
    ratings = [
        (user, item, 1.0) for user, items in items_by_user.items() for item in items
    ] + [(1, 0, 5.0)]
    similar_df = find_similar_users(
        aggregate_ratings(spark, ratings), min_jaccard=0.8, min_items=5
    )
    assert collect_sorted_rows(similar_df) == brute_force.similar_users(ratings, 0.8, 5)


def test_find_similar_users_has_high_recall_at_jaccard_threshold(spark):
    rng = np.random.default_rng(12)
    item_pools = [rng.choice(500, 25, replace=False).tolist() for _ in range(150)]
    histories = [pool[n_dropped:] for pool in item_pools for n_dropped in (0, 5)]
    ratings = [
        (user, item, 1.0) for user, items in enumerate(histories) for item in items
    ]
    actual = collect_sorted_rows(find_similar_users(aggregate_ratings(spark, ratings)))
    expected = brute_force.similar_users(ratings, 0.8, 20)
    assert len(expected) == 150 and set(actual) <= set(expected) and len(actual) >= 147


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, tmp_path):
    rng = np.random.default_rng(13)
    centers = 3 * rng.normal(size=(7, 5))
    points = centers[rng.integers(7, size=7500)] + rng.normal(size=(7500, 5))
    points[:2500], points[-1] = points[0], 400
    save_model(
        make_model(spark, dict(enumerate(points)), {0: points[0]}),
        str(tmp_path / "model"),
    )

    assignments_df = segment_users(
        spark, str(tmp_path / "model"), str(tmp_path / "out")
    ).rows
    _, labels, distances = map(np.array, zip(*collect_sorted_rows(assignments_df)))
    cluster_ids, first_indices = np.unique(labels, return_index=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert (
        len(cluster_ids) == 8
        and cluster_ids.tolist() == first_indices.tolist()
        and set(labels[:2500]) == {0}
    )
    np.testing.assert_allclose(
        distances, centroid_distances[labels[:, None] == cluster_ids], atol=1e-9
    )
    assert np.mean(cluster_ids[centroid_distances.argmin(axis=1)] == labels) >= 0.98
    assert np.square(distances).sum() <= 1.05 * min(
        brute_force.kmeans_cost(points, 8, seed) for seed in range(10)
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "means"))
    )
    np.testing.assert_allclose(
        [row[-1] for row in saved_centroids], centroids, atol=1e-9
    )


def test_small_outlier_group_gets_its_own_cluster(spark):
    points = 1 + np.random.default_rng(20).normal(size=(9000, 5)) / 100
    points[-4:] *= -1
    clusters = cluster_users(
        make_model(spark, dict(enumerate(points)), {0: points[0]}).users, rank=5, k=2
    )
    assert collect_sorted_rows(clusters.means.drop("mean")) == [(0, 8996), (8996, 4)]


def test_fewer_than_k_distinct_vectors_each_get_a_cluster(spark):
    users = {5: [1.0, 0.0], 3: [1.0, -0.0], 9: [-2.0, 1.0]}
    clusters = cluster_users(make_model(spark, users, users).users, rank=2)
    assert collect_sorted_rows(clusters.users) == [
        (3, 3, 0.0),
        (5, 3, 0.0),
        (9, 9, 0.0),
    ]


def test_monthly_count_estimates_are_within_tolerance(spark):
    ts_expr = "array(0, 2678399, 2678400, NULL, -1, 4102444800)[int(id % 6)]"
    ratings_df = spark.range(120_000).selectExpr(
        "id * 5000000000 AS user_id", "id % 7 AS item_id", f"{ts_expr} AS ts"
    )
    counts_by_period = {
        "1970-01": 40_000,
        "1970-02": 20_000,
        "all": 120_000,
        "unknown": 60_000,
    }
    expected = [
        (period, count, pytest.approx(count, rel=0.03), 7)
        for period, count in counts_by_period.items()
    ]
    assert collect_sorted_rows(estimate_monthly_counts(ratings_df)) == expected


def test_count_quantiles_are_within_rank_tolerance(spark):
    ratings_df = spark.range(60_000).selectExpr(
        "floor(pow(id, 0.8)) AS user_id", "floor(sqrt(id)) AS item_id"
    )
    ratings_pdf = ratings_df.toPandas()
    quantiles = collect_sorted_rows(
        estimate_count_quantiles(ratings_df, (250, 900, 999))
    )
    assert len(quantiles) == 6
    for kind, permille, estimate in quantiles:
        counts = np.sort(ratings_pdf[f"{kind}_id"].value_counts())
        target_rank = len(counts) * permille / 1000
        tolerance = len(counts) / 2000 + 1
        assert (
            estimate
            in counts[
                math.ceil(target_rank - tolerance)
                - 1 : math.floor(target_rank + tolerance)
            ]
        )
