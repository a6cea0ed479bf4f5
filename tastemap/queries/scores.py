"""Queries that score and recommend by co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.scoring import (
    Scorer,
    explain_scores,
    predict_from_neighbors,
    score_users,
)
from tastemap.plans.cooccurrence import (
    recommend_from_files,
    resume_from_vectors,
    score_stages,
)
from tastemap.plans.lists import publish_matrix_lists
from tastemap.plans.studies import backtest_matrix
from tastemap.queries import sql
from tastemap.queries.inputs import HOLDOUT_CUTOFF, load_history, load_history_totals
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.tables import read_table, table_path


def recommend_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full co-occurrence pipeline on the rating files, writing stage outputs and scoring all users."""
    return recommend_from_files(
        spark, table_path(data_dir, "rating_lines"), scratch_path(spark, "run")
    ).rows


FILE_SCORES_SQL = f"""
WITH {sql.TYPED_LINES}, used AS (SELECT * FROM typed_lines WHERE {sql.IS_VALID_RATING}), {sql.MATRIX}, {sql.SCORES}
SELECT * FROM scores
"""


def resume_from_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted runs from their user-vector files and return the scores."""
    return resume_from_vectors(
        spark, [table_path(data_dir, "stage_lines")], scratch_path(spark, "run")
    ).rows


RESUMED_SCORES_SQL = f"""
WITH {sql.STAGED}, {sql.VECTOR_ENTRIES}, used AS (SELECT * FROM entries), matrix AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
    FROM entries a JOIN entries b USING (file_path, byte_offset) GROUP BY ALL
), {sql.SCORES}
SELECT * FROM scores
"""


def score_stage_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the scoring stage, using stored matrix files and rating files keyed by item."""
    return score_stages(
        spark, [table_path(data_dir, "stage_lines")], scratch_path(spark, "run")
    ).rows


STAGED_SCORES_SQL = f"""
WITH {sql.STAGED}, matrix AS (
    SELECT {sql.as_id("k[1]")} AS item_a, {sql.as_id("k[2]")} AS item_b, {sql.as_id("f[2]")} AS n
    FROM (SELECT f, string_split(f[1], ':') AS k FROM staged WHERE source = 'output2')
    WHERE len(k) = 2 AND item_b IS NOT NULL AND n IS NOT NULL
), used AS (
    SELECT {sql.as_id("f[1]")} AS item_id, {sql.as_id("v[1]")} AS user_id, {sql.as_number("v[2]")} AS rating
    FROM (SELECT f, string_split(f[2], ':') AS v FROM staged WHERE source = 'output3')
    WHERE len(v) = 2 AND {sql.IS_VALID_RATING}
), {sql.SCORES}
SELECT * FROM scores
"""


def item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all co-occurring items for each user in the ratings table, without writing stage files."""
    rating_totals = load_history_totals(spark, data_dir)
    return Scorer.from_tallies(rating_totals).scores(rating_totals)


HISTORY_SCORES_SQL = (
    f"WITH {sql.VALID_RATINGS}, {sql.MATRIX}, {sql.SCORES} SELECT * FROM scores"
)


def top_unseen_by_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top 10 unrated items by co-occurrence score."""
    return publish_matrix_lists(
        spark, table_path(data_dir, "ratings"), scratch_path(spark, "lists")
    ).rows


TOP_UNSEEN_SQL = f"WITH {sql.VALID_RATINGS}, {sql.MATRIX}, {sql.SCORES}, {sql.UNSEEN_SCORES} FROM {sql.top_items('unseen')}"


def scores_for_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the users in ``serve_requests``, using the ratings of all users."""
    return score_users(
        load_history(spark, data_dir), read_table(spark, data_dir, "serve_requests")
    )


REQUESTED_SCORES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}, {sql.SCORES} SELECT * FROM scores SEMI JOIN serve_requests USING (user_id)
"""


def explain_requested_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each requested user-item score into contributions from the user's rated items."""
    return explain_scores(
        load_history_totals(spark, data_dir),
        read_table(spark, data_dir, "serve_requests"),
    )


_REQUESTED_PAIRS = "asked AS (SELECT DISTINCT user_id, item_id FROM serve_requests WHERE user_id NOT NULL AND item_id NOT NULL)"

PARTIAL_SCORES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}, {_REQUESTED_PAIRS}
SELECT user_id, asked.item_id, item_a AS rated_item_id, n, n * sum(rating) AS partial_score,
       row_number() OVER (PARTITION BY user_id, asked.item_id ORDER BY partial_score DESC, item_a)::INTEGER AS rank
FROM asked JOIN used USING (user_id) JOIN matrix ON item_a = used.item_id AND item_b = asked.item_id
GROUP BY user_id, asked.item_id, item_a, n
"""


def neighbor_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested item's rating from the user's other ratings, weighted by co-occurrence."""
    return predict_from_neighbors(
        load_history_totals(spark, data_dir),
        read_table(spark, data_dir, "serve_requests"),
    )


NEIGHBOR_PREDICTIONS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.MATRIX}, {_REQUESTED_PAIRS}
SELECT asked.user_id, asked.item_id, coalesce(sum(n), 0)::BIGINT AS weight, sum(rating * n) / sum(n) AS prediction
FROM asked
LEFT JOIN used ON used.user_id = asked.user_id AND used.item_id != asked.item_id
LEFT JOIN matrix ON item_a = used.item_id AND item_b = asked.item_id
GROUP BY ALL
"""


def cooccurrence_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommender by counting how many of each user's top 10 items they rated in the holdout set."""
    return backtest_matrix(spark, table_path(data_dir, "ratings"), HOLDOUT_CUTOFF).rows


HOLDOUT_HITS_SQL = f"""
WITH used AS (SELECT * FROM ratings WHERE {sql.IS_VALID_RATING} AND NOT {sql.IS_HELD_OUT}),
{sql.RATED_PAIRS}, {sql.MATRIX}, {sql.SCORES}, {sql.UNSEEN_SCORES},
targets AS (SELECT * FROM rated ANTI JOIN used USING (user_id, item_id) WHERE user_id IN (SELECT user_id FROM used))
SELECT user_id, count(*) AS n_targets, count(rank) AS n_hits, min(rank) AS first_hit_rank
FROM targets LEFT JOIN {sql.top_items("unseen")} USING (user_id, item_id) GROUP BY user_id
"""
