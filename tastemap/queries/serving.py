"""Queries that serve recommendations from the data directory's saved factor model, alone or with co-occurrence."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import serving
from tastemap.operators.evaluation import compare_recommenders, measure_exposure
from tastemap.operators.ratings import bucket_by_user
from tastemap.operators.scoring import Scorer
from tastemap.plans.factors import export_reports, serve_items, serve_model
from tastemap.plans.lists import (
    publish_blended_lists,
    publish_model_lists,
    publish_titled_lists,
)
from tastemap.queries import sql
from tastemap.queries.inputs import load_history, load_history_totals
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.models import load_model, load_vectors
from tastemap.sources.tables import read_table, table_path

_RECOMMENDATIONS = (
    f"{sql.MODEL}, {sql.PREDICTIONS}, lists AS {sql.top_items('predictions')}"
)


def als_serve_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top 10 items for each user in the rating files and write them as a report."""
    return serve_model(
        spark,
        table_path(data_dir, "rating_lines"),
        data_dir,
        scratch_path(spark, "served"),
    ).rows


SERVED_LISTS_SQL = f"""
WITH {_RECOMMENDATIONS}, {sql.TYPED_LINES}
SELECT * FROM lists WHERE user_id IN (SELECT user_id FROM typed_lines WHERE item_id IS NOT NULL)
"""


def als_serve_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top 10 users for each item in the rating files and write them as a report."""
    return serve_items(
        spark,
        table_path(data_dir, "rating_lines"),
        data_dir,
        scratch_path(spark, "served"),
    ).rows


SERVED_AUDIENCES_SQL = f"""
WITH {sql.MODEL}, {sql.PREDICTIONS}, {sql.TYPED_LINES}
SELECT item_id, rank, user_id, score FROM {sql.top("predictions", "item_id", "score DESC, user_id")}
WHERE item_id IN (SELECT item_id FROM typed_lines WHERE user_id IS NOT NULL)
"""


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items by predicted rating for each user in the model."""
    return serving.top_items(load_model(spark, data_dir))


TOP_ITEMS_SQL = f"WITH {_RECOMMENDATIONS} SELECT * FROM lists"


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by predicted rating for each item in the model."""
    return serving.top_users(load_model(spark, data_dir))


TOP_USERS_SQL = f"""
WITH {sql.MODEL}, {sql.PREDICTIONS}
SELECT item_id, rank, user_id, score FROM {sql.top("predictions", "item_id", "score DESC, user_id")}
"""


def approx_top_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items, using score bounds to prune candidates before scoring."""
    return serving.top_items_from_shortlists(load_model(spark, data_dir))


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model's top 10 recommendations as text reports, with one block per user and one per item."""
    return export_reports(spark, data_dir, scratch_path(spark, "reports")).rows


def top_unseen_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 unrated items for each user in the model."""
    return publish_model_lists(
        spark, table_path(data_dir, "ratings"), data_dir, scratch_path(spark, "lists")
    ).rows


TOP_UNSEEN_PREDICTIONS_SQL = f"""
WITH {sql.MODEL}, {sql.PREDICTIONS}, {sql.VALID_RATINGS}
FROM {sql.top_items("predictions ANTI JOIN used USING (user_id, item_id)")}
"""


def titled_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top 10 items with their latest titles."""
    return publish_titled_lists(
        spark,
        table_path(data_dir, "title_lines"),
        data_dir,
        scratch_path(spark, "lists"),
    ).rows


TITLED_LISTS_SQL = f"""
WITH {_RECOMMENDATIONS}, titles AS (
    SELECT {sql.as_id("regexp_replace(f[1], '[.]0+$', '')")} AS item_id,
           arg_max(f[2], (file_name, byte_offset)) AS title
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM title_lines) WHERE len(f) >= 2 GROUP BY ALL
)
SELECT lists.*, title FROM lists LEFT JOIN titles USING (item_id)
"""


def predict_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating for each requested user-item pair, with a status explaining any missing prediction."""
    predictions = serving.predict(
        read_table(spark, data_dir, "serve_requests"), load_model(spark, data_dir)
    )
    return predictions.select("request_id", "status", "prediction")


REQUEST_PREDICTIONS_SQL = f"""
WITH {sql.MODEL}
SELECT request_id,
       CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'incomplete' WHEN u.features IS NULL THEN 'unknown_user'
            WHEN i.features IS NULL THEN 'unknown_item' ELSE 'ok' END AS status,
       {sql.dot("u", "i")} AS prediction
FROM serve_requests LEFT JOIN model_users u USING (user_id) LEFT JOIN model_items i USING (item_id)
"""


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbors by cosine similarity of the factor vectors."""
    return serving.find_similar_items(*load_vectors(spark, data_dir, "item"))


SIMILAR_ITEMS_SQL = f"""
WITH {sql.MODEL}, measured AS (SELECT *, sqrt({sql.dot("i", "i")}) AS size FROM model_items i WHERE size > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id, {sql.dot("a", "b")} / (a.size * b.size) AS cosine
    FROM measured a JOIN measured b ON a.item_id != b.item_id
)
SELECT item_id, rank, neighbor_id, cosine FROM {sql.top("cosines", "item_id", "round(cosine, 9) DESC, neighbor_id")}
"""


def serve_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve model recommendations to each requesting user, falling back to popular items for cold-start users."""
    requests = read_table(spark, data_dir, "serve_requests")
    return serving.top_items_or_popular(
        load_model(spark, data_dir), requests, load_history(spark, data_dir)
    )


LISTS_WITH_FALLBACK_SQL = f"""
WITH {_RECOMMENDATIONS}, {sql.RATED_PAIRS}, asking AS (SELECT DISTINCT user_id FROM serve_requests WHERE user_id IS NOT NULL),
popularity AS (SELECT item_id, count(*)::DOUBLE AS score FROM rated GROUP BY item_id),
strangers AS (SELECT * FROM asking ANTI JOIN model_users USING (user_id))
SELECT *, 'model' AS origin FROM lists SEMI JOIN asking USING (user_id)
UNION ALL SELECT *, 'popular' FROM {sql.top_items("strangers, popularity")}
"""


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often the model recommends each item with the number of users who rated it."""
    return measure_exposure(load_model(spark, data_dir), load_history(spark, data_dir))


ITEM_EXPOSURE_SQL = f"""
WITH {_RECOMMENDATIONS}, {sql.RATED_PAIRS}
SELECT item_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       (SELECT count(*) FROM rated WHERE rated.item_id = model_items.item_id) AS n_raters
FROM model_items LEFT JOIN lists USING (item_id) GROUP BY model_items.item_id
"""


def recommender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-user overlap between the top 10 items from co-occurrence and from the factor model."""
    return compare_recommenders(
        load_history_totals(spark, data_dir), load_model(spark, data_dir)
    )


LIST_OVERLAP_SQL = f"""
WITH {_RECOMMENDATIONS}, {sql.VALID_RATINGS}, {sql.MATRIX}, {sql.SCORES}
SELECT user_id, count(a.rank)::INTEGER AS n_cooccurrence, count(b.rank)::INTEGER AS n_factor,
       count(a.rank + b.rank)::INTEGER AS n_common
FROM {sql.top_items("scores")} a FULL JOIN lists b USING (user_id, item_id)
WHERE user_id IN (SELECT user_id FROM used INTERSECT SELECT user_id FROM model_users) GROUP BY user_id
"""


def rerank_candidates_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 50 unrated candidates per user by co-occurrence, rerank them with the model and keep the top 10."""
    rating_totals = load_history_totals(spark, data_dir)
    by_user = bucket_by_user(rating_totals)
    model = load_model(spark, data_dir)
    add_vectors = partial(serving.with_user_vectors, model=model, few_per_user=True)
    return serving.rerank(
        Scorer.from_tallies(by_user).top(
            by_user, 50, unseen_only=True, annotate=add_vectors
        ),
        model,
    )


RERANKED_LISTS_SQL = f"""
WITH {sql.MODEL}, {sql.VALID_RATINGS}, {sql.MATRIX}, {sql.SCORES}, {sql.UNSEEN_SCORES}, predicted AS (
    SELECT user_id, item_id, score, {sql.dot("u", "i")} AS prediction
    FROM {sql.top_items("unseen", 50)} LEFT JOIN model_users u USING (user_id) LEFT JOIN model_items i USING (item_id)
)
SELECT user_id, rank, item_id, score, prediction
FROM {sql.top("predicted", "user_id", "prediction DESC NULLS LAST, score DESC, item_id")}
"""


def learned_blend_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a blend of co-occurrence, model and popularity scores on the feed and publish each user's top 10."""
    ratings_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return publish_blended_lists(
        spark, ratings_path, feed_path, data_dir, scratch_path(spark, "lists")
    ).rows
