"""Queries that count and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import profiles
from tastemap.queries import sql
from tastemap.queries.inputs import read_archived_lines, load_history
from tastemap.sources.quarantine import filter_valid_rows
from tastemap.sources.records import parse_rating_lines
from tastemap.sources.tables import read_table


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each rating source, including invalid ones. The cell table is counted by row key."""
    return profiles.count_rows(
        {
            "ratings": read_table(spark, data_dir, "ratings"),
            "rating_lines": read_archived_lines(spark, data_dir, "rating_lines"),
            "loader_lines": read_archived_lines(spark, data_dir, "loader_lines"),
            "rating_cells": read_table(spark, data_dir, "rating_cells")
            .select("row_key")
            .distinct(),
        }
    )


SOURCE_SIZES_SQL = """
SELECT 'ratings' AS source, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
UNION ALL SELECT 'loader_lines', count(*) FROM loader_lines
UNION ALL SELECT 'rating_cells', count(DISTINCT row_key) FROM rating_cells
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, distinct users and distinct items in the valid lines of the rating files."""
    return profiles.count_distinct_ids(
        filter_valid_rows(
            parse_rating_lines(read_archived_lines(spark, data_dir, "rating_lines"))
        )
    )


FILE_ID_COUNTS_SQL = f"""
WITH {sql.TYPED_LINES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM typed_lines WHERE {sql.IS_VALID_RATING}
"""


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct user IDs and item IDs, numbering each set in ascending order."""
    return profiles.list_ids(load_history(spark, data_dir))


NUMBERED_IDS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) AS id_no
FROM (SELECT 'user' AS kind, user_id AS id FROM used UNION SELECT 'item', item_id FROM used)
"""


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues that would break or bias the recommenders: missing values, duplicates and IDs over 32 bits."""
    return profiles.profile_data_quality(read_table(spark, data_dir, "ratings"))


QUALITY_COUNTS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.RATED_PAIRS}
SELECT count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS n_null_id,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_bad_rating,
       count(*) FILTER (ts IS NULL) AS n_null_ts,
       count(*) FILTER (least(user_id, item_id) < -2147483648 OR greatest(user_id, item_id) > 2147483647) AS n_wide_id,
       (SELECT count(*) FROM used) AS n_usable,
       (SELECT count(*) FROM used) - (SELECT count(*) FROM (SELECT DISTINCT * FROM used)) AS n_repeated_rows,
       (SELECT count(*) FROM used) - (SELECT count(*) FROM rated) AS n_repeated_pairs
FROM ratings
"""


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each item's popularity and ratings, including the maximum number of ratings from one user."""
    return profiles.profile_items(load_history(spark, data_dir))


ITEM_PROFILES_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       max(votes) AS max_per_user, count(*) / (SELECT count(*) FROM used) AS rating_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS votes FROM used) GROUP BY item_id
"""


def user_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's rating history to find the accounts that dominate the co-occurrence matrix."""
    return profiles.profile_users(load_history(spark, data_dir))


USER_PROFILES_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       count(*) * count(*) AS n_pairs, n_pairs / sum(n_pairs) OVER () AS pair_share
FROM used GROUP BY user_id
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and estimate distinct users and items, per month and overall."""
    return profiles.estimate_monthly_counts(load_history(spark, data_dir))


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user history length and item popularity to anticipate data skew."""
    return profiles.estimate_count_quantiles(
        load_history(spark, data_dir), (250, 500, 750, 900, 990, 999)
    )
