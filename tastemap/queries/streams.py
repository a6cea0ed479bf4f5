"""Queries that run a streaming job over all available input and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.plans import streams
from tastemap.queries import sql
from tastemap.queries.inputs import create_cell_view
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.tables import table_path


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines exactly once as they arrive, quarantining invalid lines."""
    return streams.follow_rating_files(
        spark, table_path(data_dir, "rating_lines"), scratch_path(spark, "stream")
    ).rows


INGESTED_RATINGS_SQL = f"""
WITH {sql.TYPED_LINES} SELECT file_name, user_id, item_id, rating FROM typed_lines WHERE {sql.IS_VALID_RATING}
"""


def stream_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rating records from a stream of cell puts, handling late and out-of-order writes."""
    puts_path = table_path(data_dir, "cell_puts")
    return streams.follow_puts(
        spark,
        puts_path,
        create_cell_view(spark, data_dir),
        scratch_path(spark, "stream"),
    ).rows


WRITTEN_RECORDS_SQL = f"""
WITH {sql.MERGED_CELLS}, {sql.records_cte("merged")}
SELECT row_key, user_text, item_text, rating_text, max(written_at) AS last_written_at
FROM cell_puts LEFT JOIN records USING (row_key) GROUP BY ALL
"""


def stream_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's rating vector from the feed."""
    return streams.follow_user_vectors(
        spark, table_path(data_dir, "rating_feed"), scratch_path(spark, "stream")
    ).rows


FEED_VECTORS_SQL = f"""
WITH {sql.EVENTS}
SELECT user_id, count(*) AS n_entries, string_agg(item_id || ':' || rating, ',' ORDER BY item_id, rating) AS entries
FROM feed GROUP BY user_id
"""


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the co-occurrence matrix from the feed."""
    return streams.follow_matrix(
        spark, table_path(data_dir, "rating_feed"), scratch_path(spark, "stream")
    ).rows


FEED_MATRIX_SQL = f"WITH {sql.EVENTS}, used AS (SELECT * FROM feed), {sql.MATRIX} SELECT * FROM matrix"


def stream_daily_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings per item and day, updating past days when late events arrive."""
    return streams.follow_daily_ratings(
        spark, table_path(data_dir, "rating_feed"), scratch_path(spark, "stream")
    ).rows


DAILY_RATINGS_SQL = f"""
WITH {sql.EVENTS}
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 86400e6) AS n_late
FROM feed WHERE rated_at IS NOT NULL GROUP BY ALL
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's daily error and coverage on the feed to help decide when to retrain."""
    feed_path = table_path(data_dir, "rating_feed")
    return streams.follow_model_error(
        spark, feed_path, data_dir, scratch_path(spark, "stream")
    ).rows


DAILY_ERRORS_SQL = f"""
WITH {sql.EVENTS}, {sql.MODEL}, errors AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, rating - {sql.dot("u", "i")} AS miss
    FROM feed LEFT JOIN model_users u USING (user_id) LEFT JOIN model_items i USING (item_id)
)
SELECT received_on, count(*) AS n_events, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY received_on
"""


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the model's top 10 items for each incoming request, excluding the item being viewed."""
    requests_path = table_path(data_dir, "serve_requests")
    return streams.follow_requests(
        spark, requests_path, data_dir, scratch_path(spark, "stream")
    ).rows


_REQUEST_RECOMMENDATIONS = f"""{sql.MODEL}, {sql.PREDICTIONS}, options AS (
    SELECT request_id, p.item_id, score
    FROM serve_requests r JOIN predictions p ON r.user_id = p.user_id AND r.item_id IS DISTINCT FROM p.item_id
), answers AS {sql.top("options", "request_id", "score DESC, item_id")}"""

REQUEST_RECOMMENDATIONS_SQL = f"WITH {_REQUEST_RECOMMENDATIONS} SELECT request_id, rank, item_id, score FROM answers"


def stream_attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each rating to the user's latest prior request, with the item's served rank for online evaluation."""
    feed_path = table_path(data_dir, "rating_feed")
    requests_path = table_path(data_dir, "serve_requests")
    return streams.follow_attributions(
        spark, feed_path, requests_path, data_dir, scratch_path(spark, "stream")
    ).rows


ATTRIBUTED_RATINGS_SQL = f"""
WITH {_REQUEST_RECOMMENDATIONS}, {sql.EVENTS}, tied AS (
    SELECT event_id, feed.item_id, request_id, (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM feed LEFT JOIN serve_requests r ON feed.user_id = r.user_id AND requested_at <= rated_at
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT event_id, request_id, delay_seconds, rank FROM tied LEFT JOIN answers USING (request_id, item_id)
"""


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user's top 10 co-occurrence recommendations on each new rating, between matrix rebuilds."""
    feed_path = table_path(data_dir, "rating_feed")
    ratings_path = table_path(data_dir, "ratings")
    return streams.follow_recommendations(
        spark, feed_path, ratings_path, scratch_path(spark, "stream")
    ).rows


REFRESHED_LISTS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.EVENTS}, {sql.MATRIX}, known AS (
    SELECT user_id, item_id, rating FROM used SEMI JOIN feed USING (user_id)
    UNION ALL SELECT user_id, item_id, rating FROM feed
), scores AS (
    SELECT user_id, item_b AS item_id, sum(rating * n) AS score FROM known JOIN matrix ON item_id = item_a GROUP BY 1, 2
)
FROM {sql.top_items("scores ANTI JOIN known USING (user_id, item_id)")}
"""


def stream_als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model from the feed and return the latest vectors, each with the version that wrote it."""
    feed_path = table_path(data_dir, "rating_feed")
    ratings_path = table_path(data_dir, "ratings")
    return streams.follow_factors(
        spark, feed_path, ratings_path, data_dir, scratch_path(spark, "stream")
    ).rows
