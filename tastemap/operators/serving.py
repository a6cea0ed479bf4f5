"""Recommendations and predictions from a factor model. Results are ranked by score, with ties broken by lowest id."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit, sqrt, when

from tastemap.functions.vectors import dot
from tastemap.operators.joins import ROW_BYTES, broadcast_if_small, lookup_join
from tastemap.operators.ranking import DEFAULT_TOP_K, top_per_group
from tastemap.operators.ratings import count_raters_per_item, get_distinct_users
from tastemap.operators.search import find_top_matches
from tastemap.runtime.scratch import count_frame, materialize
from tastemap.sources.models import FactorModel


def filter_model_users(model: FactorModel, users: DataFrame) -> FactorModel:
    """Filter the model's user vectors to ``users``, which may contain duplicate or unknown ids."""
    user_factors = model.users.join(
        users.select("user_id").distinct(), "user_id", "semi"
    )
    return replace(model, users=materialize(user_factors).frame)


def filter_model_items(model: FactorModel, items: DataFrame) -> FactorModel:
    """Filter the model's item vectors to ``items``, which may contain duplicate or unknown ids."""
    item_factors = model.items.join(
        items.select("item_id").distinct(), "item_id", "semi"
    )
    return replace(model, items=materialize(item_factors).frame)


def top_items(
    model: FactorModel, k: int = DEFAULT_TOP_K, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` items as ``user_id``, ``rank``, ``item_id`` and ``score``.

    User-item pairs in ``seen`` are excluded.
    """
    return find_top_matches(
        count_frame(model.users), count_frame(model.items), model.rank, k, skip=seen
    )


def top_users(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each item's top ``k`` users as ``item_id``, ``rank``, ``user_id`` and ``score``."""
    return find_top_matches(
        count_frame(model.items), count_frame(model.users), model.rank, k
    )


def top_items_from_shortlists(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Like :func:`top_items`, but score each group of similar users against a pruned set of candidate items.

    With few factors, a small part of the catalogue accounts for nearly all top results. Items are pruned using score
    bounds that hold for every user in the group, so the results are exact even for outliers.
    """
    return find_top_matches(
        count_frame(model.users), count_frame(model.items), model.rank, k, bundled=True
    )


def find_similar_items(
    items: DataFrame, rank: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each item's ``k`` nearest neighbors as ``item_id``, ``rank``, ``neighbor_id`` and ``cosine``.

    Cosine similarities that are equal to nine decimal places count as ties.
    """
    # Scale by the largest absolute value first so that the squares do not overflow or underflow.
    with_max_abs = items.selectExpr(
        "item_id", "features", "array_max(transform(features, x -> abs(x))) AS peak"
    )
    scaled = with_max_abs.where("peak > 0").selectExpr(
        "item_id", "transform(features, x -> x / peak) AS scaled"
    )
    with_norm = scaled.withColumn("length", sqrt(dot("scaled", "scaled", rank)))
    normed = materialize(
        with_norm.selectExpr(
            "item_id", "transform(scaled, x -> x / length) AS features"
        )
    )
    neighbors = normed.select(col("item_id").alias("neighbor_id"), "features")
    self_pairs = normed.frame.selectExpr("item_id", "item_id AS neighbor_id")
    return find_top_matches(
        normed, neighbors, rank, k, skip=self_pairs, decimals=9
    ).withColumnRenamed("score", "cosine")


def _estimate_row_bytes(model: FactorModel) -> int:
    return ROW_BYTES + 16 * model.rank


def with_user_vectors(
    rows: DataFrame, model: FactorModel, few_per_user: bool = False
) -> DataFrame:
    """Add ``user_features``, which is null for users missing from the model.

    Set ``few_per_user`` to skip skew detection when no user has many rows.
    """
    users = count_frame(model.users.selectExpr("user_id", "features AS user_features"))
    if few_per_user:
        return rows.join(
            broadcast_if_small(users, _estimate_row_bytes(model)), "user_id", "left"
        )
    return lookup_join(rows, users, ["user_id"], "left", _estimate_row_bytes(model))


def with_vectors(
    pairs: DataFrame, model: FactorModel, few_per_user: bool = False
) -> DataFrame:
    """Add ``item_features`` (null for unknown items) and, if missing, ``user_features`` via :func:`with_user_vectors`."""
    if "user_features" not in pairs.columns:
        pairs = with_user_vectors(pairs, model, few_per_user)
    items = count_frame(model.items.selectExpr("item_id", "features AS item_features"))
    return lookup_join(pairs, items, ["item_id"], "left", _estimate_row_bytes(model))


def predict(
    pairs: DataFrame, model: FactorModel, few_per_user: bool = False
) -> DataFrame:
    """Add the unclipped ``prediction`` for each user-item pair, and a ``status`` that explains null predictions."""
    status = (
        when(col("user_id").isNull() | col("item_id").isNull(), "incomplete")
        .when(col("user_features").isNull(), "unknown_user")
        .when(col("item_features").isNull(), "unknown_item")
        .otherwise("ok")
    )
    prediction = dot("user_features", "item_features", model.rank)
    return with_vectors(pairs, model, few_per_user).select(
        *pairs.columns, status.alias("status"), prediction.alias("prediction")
    )


def top_items_or_popular(
    model: FactorModel, requests: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend items to every requesting user, falling back to the most rated items for cold-start users.

    The ``origin`` column records which source was used.
    """
    users = get_distinct_users(requests).frame
    personalized = top_items(filter_model_users(model, users), k).withColumn(
        "origin", lit("model")
    )
    most_rated = (
        count_raters_per_item(ratings).orderBy(desc("n_raters"), "item_id").limit(k)
    )
    popular_items = most_rated.agg(
        expr("sort_array(collect_list(struct(-n_raters AS place, item_id)))")
    ).scalar()
    cold_start_users = users.join(model.users, "user_id", "anti").withColumn(
        "chart", popular_items
    )
    fallback = cold_start_users.selectExpr(
        "user_id", "posexplode(chart) AS (index, entry)"
    ).selectExpr(
        "user_id",
        "index + 1 AS rank",
        "entry.item_id",
        "double(-entry.place) AS score",
        "'popular' AS origin",
    )
    return personalized.unionByName(fallback)


def with_recommendations(
    requests: DataFrame, model: FactorModel, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add a ``list`` of recommended ``item_id`` and ``score`` for each row's user, excluding the row's ``viewed`` item.

    The list is null for users without a vector. The top ``k + 1`` items are computed once for every user in
    ``model``, regardless of how many requests they have.
    """
    ranked_list = expr("sort_array(collect_list(struct(rank, item_id, score))) AS list")
    recommendations = materialize(
        top_items(model, k + 1).groupBy("user_id").agg(ranked_list)
    )
    joined = lookup_join(
        requests, recommendations, ["user_id"], "left", row_bytes=ROW_BYTES + 80 * k
    )
    return joined.withColumn(
        "list",
        expr(f"slice(filter(list, entry -> NOT entry.item_id <=> viewed), 1, {k})"),
    )


def recommend_for_requests(
    requests: DataFrame, model: FactorModel, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``request_id``, ``rank``, ``item_id`` and ``score``, excluding the item viewed in each request.

    Filter a large ``model`` to the requesting users first, for example with :func:`filter_model_users`.
    """
    responses = with_recommendations(
        requests.selectExpr("request_id", "user_id", "item_id AS viewed"), model, k
    )
    return responses.selectExpr(
        "request_id", "posexplode(list) AS (index, entry)"
    ).selectExpr("request_id", "index + 1 AS rank", "entry.item_id", "entry.score")


def rerank(
    candidates: DataFrame, model: FactorModel, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rerank short candidate lists by the model's ``prediction``; items without one rank last, ordered by score.

    If ``candidates`` already has ``user_features``, only the top ``k`` rows of each list are shuffled by user.
    """
    input_cols = [
        name
        for name in candidates.columns
        if name in ("user_id", "item_id", "score", "user_features")
    ]
    predicted = predict(candidates.select(*input_cols), model, few_per_user=True)
    order = [desc_nulls_last("prediction"), desc("score"), "item_id"]
    return top_per_group(predicted, "user_id", order, k).select(
        "user_id", "rank", "item_id", "score", "prediction"
    )
