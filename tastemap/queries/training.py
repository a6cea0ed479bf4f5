"""Queries that fit, tune and save rating models."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.baseline import fit_biases
from tastemap.operators.evaluation import backtest_all
from tastemap.plans import factors
from tastemap.plans.releases import release_model
from tastemap.plans.studies import backtest_model
from tastemap.queries import sql
from tastemap.queries.inputs import HOLDOUT_CUTOFF, load_history, load_history_totals
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.models import load_model, save_model
from tastemap.sources.tables import table_path

# 2025-01-22 in epoch seconds. Releases are evaluated on events received at or after this time.
_RELEASE_CUTOFF = 1_737_504_000


def als_train_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model on the rating files, save it, and return its factor vectors."""
    return factors.train_model(
        spark, table_path(data_dir, "rating_lines"), scratch_path(spark, "model")
    ).rows


def recommend_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ALS end to end on the rating files: train, save, reload and return each user's top 10 items."""
    lines_path = table_path(data_dir, "rating_lines")
    return factors.train_and_serve(
        spark, lines_path, scratch_path(spark, "model"), scratch_path(spark, "run")
    ).rows


def als_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the factor tables in ``data_dir`` as a model, reload it, and return its vectors."""
    return factors.import_model(spark, data_dir, scratch_path(spark, "model")).rows


MODEL_VECTORS_SQL = f"""
WITH {sql.MODEL}
SELECT kind, id, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5
FROM (SELECT 'user', * FROM model_users UNION ALL SELECT 'item', * FROM model_items) AS vectors(kind, id, f)
"""


def als_export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model in MLlib's ALS format and return the reloaded vectors with their original and exported ids."""
    return factors.export_model(spark, data_dir, scratch_path(spark, "export")).rows


def als_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate, compare it with the saved model on the feed's last week, and promote the better one."""
    save_model(load_model(spark, data_dir), model_path := scratch_path(spark, "model"))
    ratings_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return release_model(
        spark, ratings_path, feed_path, _RELEASE_CUTOFF, model_path
    ).rows


# The release comparison with a baseline candidate that predicts the training mean. The real candidate must beat it.
RELEASE_BASELINES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.EVENTS}, {sql.MODEL}, training AS (
    SELECT user_id, item_id, rating FROM used
    UNION ALL SELECT user_id, item_id, rating FROM feed WHERE epoch(received_at) < {_RELEASE_CUTOFF}
), misses AS (
    SELECT rating - {sql.dot("u", "i")} AS saved,
           CASE WHEN user_id IN (SELECT user_id FROM training) AND item_id IN (SELECT item_id FROM training)
                THEN rating - (SELECT avg(rating) FROM training) END AS candidate
    FROM feed LEFT JOIN model_users u USING (user_id) LEFT JOIN model_items i USING (item_id)
    WHERE epoch(received_at) >= {_RELEASE_CUTOFF}
)
SELECT 'saved', (SELECT count(*) FROM model_users), (SELECT count(*) FROM model_items), count(saved),
       count(saved + candidate), sqrt(avg(saved * saved) FILTER (candidate NOT NULL))
FROM misses
UNION ALL
SELECT 'candidate', (SELECT count(DISTINCT user_id) FROM training), (SELECT count(DISTINCT item_id) FROM training),
       count(candidate), count(saved + candidate), sqrt(avg(candidate * candidate) FILTER (saved NOT NULL))
FROM misses
"""


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the feed's new users without retraining, and save the updated model."""
    feed_path = table_path(data_dir, "rating_feed")
    return factors.fold_in_users(
        spark, feed_path, data_dir, scratch_path(spark, "model")
    ).rows


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the rating history, warm-starting from the saved model's item vectors."""
    return factors.retrain_model(
        spark, table_path(data_dir, "ratings"), data_dir, scratch_path(spark, "model")
    ).rows


def als_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an implicit-feedback model, the matrix factorization counterpart of co-occurrence."""
    return factors.train_implicit_model(
        spark, table_path(data_dir, "ratings"), scratch_path(spark, "model")
    ).rows


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before the cutoff and predict the holdout set to measure out-of-sample accuracy."""
    return backtest_model(spark, table_path(data_dir, "ratings"), HOLDOUT_CUTOFF).rows


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three ranks and three regularization values by holdout error, and save the best model."""
    trials = factors.tune_model(
        spark,
        table_path(data_dir, "ratings"),
        scratch_path(spark, "model"),
        HOLDOUT_CUTOFF,
    )
    return trials.rows.selectExpr(
        "rank AS n_factors",
        "int(rint(100 * regularization)) AS reg_percent",
        "* EXCEPT (rank, regularization)",
    )


def recommender_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest popularity, co-occurrence and both factor models on the same holdout set for model selection."""
    return backtest_all(load_history(spark, data_dir), HOLDOUT_CUTOFF)


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases as a baseline that a factor model should beat."""
    return fit_biases(load_history_totals(spark, data_dir))
