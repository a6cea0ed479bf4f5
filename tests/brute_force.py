"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import itertools
from collections import Counter, defaultdict

import numpy as np


def histories(ratings):
    by_user = defaultdict(list)
    for user, item, rating in ratings:
        by_user[user].append((item, rating))
    return by_user


def transpose(ratings):
    return [(item, user, rating) for user, item, rating in ratings]


def binarize_ratings(ratings):
    return sorted({(user, item, 1.0) for user, item, _ in ratings})


def cooccurrence_matrix(ratings):
    return Counter(
        (a, b)
        for history in histories(ratings).values()
        for a, _ in history
        for b, _ in history
    )


def scores(ratings, cooccurrences):
    totals = defaultdict(float)
    for (user, item, rating), ((a, b), n) in itertools.product(
        ratings, cooccurrences.items()
    ):
        if item == a:
            totals[user, b] += rating * n
    return dict(totals)


def top(pair_scores, k):
    """Return the top k candidates per key as sorted (key, rank, candidate, score) rows."""
    sorted_rows = sorted(
        (key, -score, candidate) for (key, candidate), score in pair_scores.items()
    )
    return [
        (key, rank, candidate, -neg_score)
        for _, rows in itertools.groupby(sorted_rows, key=lambda row: row[0])
        for rank, (key, neg_score, candidate) in zip(range(1, k + 1), rows)
    ]


def solve_user_vectors(ratings, item_factors, regularization=0.1, confidence=None):
    """Solve for each user's vector by least squares, with one equation per loss term."""
    rank = len(next(iter(item_factors.values())))
    user_factors = {}
    for user, history in histories(ratings).items():
        weight = np.sqrt(confidence or 1)
        terms = [
            (weight * item_factors[item], weight * rating) for item, rating in history
        ]
        if confidence:
            terms += [
                (item_factors[item], 0)
                for item in item_factors.keys() - dict(history).keys()
            ]
        terms += [
            (np.sqrt(regularization * len(history)) * axis, 0) for axis in np.eye(rank)
        ]
        user_factors[user] = np.linalg.lstsq(*map(np.array, zip(*terms)))[0]
    return user_factors


def loss(ratings, users, items, regularization=0.1, confidence=None):
    x = np.array([users[row[0]] for row in ratings])
    y = np.array([items[row[1]] for row in ratings])
    predictions = (x * y).sum(axis=1)
    actual = np.array([row[2] for row in ratings])
    total = (confidence or 1) * np.square(
        actual - predictions
    ).sum() + regularization * (x * x + y * y).sum()
    if confidence:
        all_predictions = (
            np.array(list(users.values())) @ np.array(list(items.values())).T
        )
        total += np.square(all_predictions).sum() - np.square(predictions).sum()
    return total


def biases(ratings, penalty=5.0):
    keys = sorted(
        {("user", row[0]) for row in ratings} | {("item", row[1]) for row in ratings}
    )
    key_to_index = {key: index for index, key in enumerate(keys)}
    design = np.zeros((len(ratings), len(keys)))
    for row, (user, item, _) in zip(design, ratings):
        row[[key_to_index["user", user], key_to_index["item", item]]] = 1
    values = np.array([row[2] for row in ratings])
    solution = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(keys)),
        design.T @ (values - values.mean()),
    )
    return dict(zip(keys, solution))


def adjacency_matrix(ratings):
    """Return the sorted items and their co-occurrence matrix with a zero diagonal."""
    items = sorted({row[1] for row in ratings})
    item_to_index = {item: index for index, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for (a, b), n in cooccurrence_matrix(ratings).items():
        weights[item_to_index[a], item_to_index[b]] = n * (a != b)
    return items, weights


def components(ratings):
    """Map each item to the set of items in its connected component."""
    component_by_item = {item: {item} for _, item, _ in ratings}
    for history in histories(ratings).values():
        merged = set().union(*(component_by_item[item] for item, _ in history))
        component_by_item.update(dict.fromkeys(merged, merged))
    return component_by_item


def pagerank(ratings, iterations):
    items, weights = adjacency_matrix(ratings)
    weights[~weights.any(axis=1)] = 1
    ranks = np.full(len(items), 1 / len(items))
    for _ in range(iterations):
        ranks = 0.15 / len(items) + 0.85 * ranks @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return dict(zip(items, ranks))


def modularity(weights, labels):
    degrees = weights.sum(axis=1)
    labels = np.asarray(labels)
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    return modularity_matrix[labels[:, None] == labels].sum() / degrees.sum()


def louvain(weights):
    """Return community labels computed by the sequential Louvain algorithm."""
    degrees = weights.sum(axis=1)
    labels = np.arange(len(weights))
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    np.fill_diagonal(modularity_matrix, 0)
    moved = True
    while moved:
        moved = False
        for node in range(len(weights)):
            gains = np.bincount(labels, modularity_matrix[node], len(weights))
            if gains.max() > gains[labels[node]] + 1e-9:
                labels[node], moved = gains.argmax(), True
    labels = np.unique(labels, return_inverse=True)[1]
    if labels.max() + 1 == len(weights):
        return labels
    membership = np.eye(labels.max() + 1)[labels]
    return louvain(membership.T @ weights @ membership)[labels]


def kmeans_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centers = points[[rng.integers(len(points))]]
    while len(centers) < k:
        min_sq_distances = np.square(points[:, None] - centers).sum(axis=2).min(axis=1)
        centers = np.vstack(
            [centers, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(50):
        sq_distances = np.square(points[:, None] - centers).sum(axis=2)
        assignments = sq_distances.argmin(axis=1)
        centers = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return sq_distances.min(axis=1).sum()


def similar_users(ratings, min_jaccard, min_items):
    item_sets = {
        user: {item for item, _ in history}
        for user, history in histories(ratings).items()
    }
    pairs = itertools.combinations(
        sorted(user for user in item_sets if len(item_sets[user]) >= min_items), 2
    )
    scored_pairs = [
        (
            a,
            b,
            len(item_sets[a] & item_sets[b]),
            len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]),
        )
        for a, b in pairs
    ]
    return [pair for pair in scored_pairs if pair[3] >= min_jaccard]
