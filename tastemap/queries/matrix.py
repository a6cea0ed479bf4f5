"""Queries that build, store and describe sparse vectors and the co-occurrence matrix."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tastemap.operators.cooccurrence import (
    build_matrix,
    compute_matrix_stats,
    compute_similarities,
    top_neighbors,
)
from tastemap.operators.itemsets import find_frequent_pairs, find_frequent_triples
from tastemap.operators.ranking import add_line_numbers
from tastemap.operators.ratings import get_latest_items
from tastemap.operators.vectors import (
    build_neighbor_lists,
    vectors_by_item,
    vectors_by_user,
)
from tastemap.plans.cooccurrence import write_sorted_stages
from tastemap.plans.updates import (
    merge_feed,
    remove_from_matrix,
    store_matrix,
    update_matrix,
)
from tastemap.queries import sql
from tastemap.queries.inputs import load_history, load_history_totals
from tastemap.runtime.scratch import count_frame, materialize, scratch_path
from tastemap.sources import stages
from tastemap.sources.tables import table_path


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's rating vector as one line of text and read the result back."""
    path = scratch_path(spark, "user-vectors")
    stages.write_vectors(
        vectors_by_user(count_frame(load_history(spark, data_dir))), "user_id", path
    )
    return stages.read_vectors(spark, "user_id", path)


USER_VECTORS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, count(*) AS n_entries, string_agg(item_id || ':' || rating, ',' ORDER BY item_id, rating) AS entries
FROM used GROUP BY user_id
"""


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each item's rating vector as one line of text and read the result back."""
    path = scratch_path(spark, "item-vectors")
    stages.write_vectors(
        vectors_by_item(count_frame(load_history(spark, data_dir))), "item_id", path
    )
    return stages.read_vectors(spark, "item_id", path)


ITEM_VECTORS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT item_id, count(*) AS n_entries, string_agg(user_id || ':' || rating, ',' ORDER BY user_id, rating) AS entries
FROM used GROUP BY item_id
"""


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the item co-occurrence matrix, then read it back."""
    path = scratch_path(spark, "matrix")
    stages.write_matrix(build_matrix(load_history_totals(spark, data_dir)), path)
    return stages.read_matrix(spark, path)


MATRIX_SQL = f"WITH {sql.VALID_RATINGS}, {sql.MATRIX} SELECT * FROM matrix"


def key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first three stage directories sorted by key and return the keys in file order."""
    lines = write_sorted_stages(
        spark, table_path(data_dir, "ratings"), scratch_path(spark, "sorted")
    ).rows
    keys = lines.select(
        col("source").alias("stage"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "position",
        substring_index("line_text", "\t", 1).alias("line_key"),
    )
    return add_line_numbers(keys, "line_no", within=["stage"]).frame.select(
        "stage", "line_no", "line_key"
    )


SORTED_KEYS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}
SELECT 'output1' AS stage, row_number() OVER (ORDER BY user_id) AS line_no, user_id::VARCHAR AS line_key
FROM used GROUP BY user_id
UNION ALL SELECT 'output2', row_number() OVER (ORDER BY item_a || ':' || item_b), item_a || ':' || item_b FROM matrix
UNION ALL SELECT 'output3', row_number() OVER (ORDER BY item_id), item_id::VARCHAR FROM used
"""


def cooccurrence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the co-occurrence matrix to one complete neighbor list per item."""
    return build_neighbor_lists(
        materialize(build_matrix(load_history_totals(spark, data_dir)))
    )


NEIGHBOR_LISTS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}
SELECT item_a, count(*) AS n_neighbors, string_agg(item_b || ':' || n, ',' ORDER BY item_b) AS neighbors
FROM matrix GROUP BY item_a
"""


def cooccurrence_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix size and scoring workload for capacity planning."""
    return compute_matrix_stats(load_history_totals(spark, data_dir))


MATRIX_SIZE_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}
SELECT count(DISTINCT item_a) AS n_items, count(*) AS n_entries, coalesce(sum(n), 0)::BIGINT AS n_pairs,
       (SELECT count(*) FROM used JOIN matrix ON item_id = item_a) AS n_products
FROM matrix
"""


def also_rated_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbors by co-occurrence count, excluding the item itself."""
    return top_neighbors(build_matrix(load_history_totals(spark, data_dir)))


TOP_NEIGHBORS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}
SELECT item_a AS item_id, rank, item_b AS neighbor_id, n
FROM {sql.top("matrix WHERE item_a != item_b", "item_a", "n DESC, item_b")}
"""


def item_similarity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard, cosine and lift per item pair, so popular items and repeat ratings do not dominate."""
    return compute_similarities(load_history_totals(spark, data_dir))


ITEM_SIMILARITIES_SQL = f"""
WITH {sql.RATED_PAIRS}, sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM rated)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard, n_shared / sqrt(a.size * b.size) AS cosine,
       n_shared * (SELECT count(DISTINCT user_id) FROM rated) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.size, b.size
"""


def capped_history_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix from each user's 50 latest items, so that no single user can dominate it."""
    return build_matrix(get_latest_items(load_history(spark, data_dir), 50))


RECENT_MATRIX_SQL = f"""
WITH dated AS (SELECT user_id, item_id, max(ts) AS ts FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY ALL),
used AS {sql.top("dated", "user_id", "ts DESC NULLS LAST, item_id", 50)}, {sql.MATRIX}
SELECT * FROM matrix
"""


def approx_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs rated by at least 1% of users, at a fraction of the cost of the full matrix."""
    return find_frequent_pairs(load_history_totals(spark, data_dir), Fraction(1, 100))


FREQUENT_PAIRS_SQL = f"""
WITH {sql.RATED_PAIRS}
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_users
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(DISTINCT user_id) FROM rated)
"""


def frequent_item_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent 3-itemsets with a minimum support of both 5 users and 0.5% of all users."""
    return find_frequent_triples(
        load_history_totals(spark, data_dir), Fraction(1, 200), min_users=5
    )


FREQUENT_TRIPLES_SQL = f"""
WITH {sql.RATED_PAIRS},
held AS (
    SELECT user_id, x.item_id AS a, y.item_id AS b FROM rated x JOIN rated y USING (user_id) WHERE x.item_id < y.item_id
),
pairs AS (SELECT a, b, count(*) AS n FROM held GROUP BY ALL),
triples AS (
    SELECT a AS item_a, b AS item_b, item_id AS item_c, count(*) AS n_users
    FROM held JOIN rated USING (user_id) WHERE b < item_id
    GROUP BY ALL HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT count(DISTINCT user_id) FROM rated)
)
SELECT triples.*, n_users / bc.n AS confidence_a, n_users / ac.n AS confidence_b, n_users / ab.n AS confidence_c
FROM triples
JOIN pairs ab ON ab.a = item_a AND ab.b = item_b
JOIN pairs ac ON ac.a = item_a AND ac.b = item_c
JOIN pairs bc ON bc.a = item_b AND bc.b = item_c
"""


def cooccurrence_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix for the rating history, apply the feed as one batch and return the changed entries."""
    path = scratch_path(spark, "stored-matrix")
    store_matrix(spark, table_path(data_dir, "ratings"), path)
    return update_matrix(
        spark, table_path(data_dir, "rating_feed"), path, batch_id=1
    ).rows


CHANGED_ENTRIES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.EVENTS},
together AS (SELECT user_id, item_id, true AS old FROM used UNION ALL SELECT user_id, item_id, false FROM feed)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) FILTER (a.old AND b.old) AS n_before, count(*) AS n_after
FROM together a JOIN together b USING (user_id) GROUP BY ALL HAVING n_before != n_after
"""


def cooccurrence_remove_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix for the rating history, subtract removed users and return all counts before and after."""
    path = scratch_path(spark, "stored-matrix")
    store_matrix(spark, table_path(data_dir, "ratings"), path)
    return remove_from_matrix(
        spark, table_path(data_dir, "account_removals"), path, batch_id=1
    ).rows


REMAINING_ENTRIES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.REMOVED_USERS}, marked AS (SELECT *, user_id NOT IN (FROM removed) AS stays FROM used)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_before, count(*) FILTER (a.stays) AS n_after
FROM marked a JOIN marked b USING (user_id) GROUP BY ALL
"""


def merge_feed_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the rating history, keeping the latest rating per user and item."""
    ratings_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return merge_feed(
        spark, ratings_path, feed_path, scratch_path(spark, "current-ratings")
    ).rows


CURRENT_RATINGS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.EVENTS}
SELECT user_id, item_id, rating, ts, origin
FROM (
    SELECT *, 'stored' AS origin FROM used
    UNION ALL BY NAME SELECT *, floor(epoch_us(rated_at) / 1e6)::BIGINT AS ts, 'feed' AS origin FROM feed
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
)
"""
