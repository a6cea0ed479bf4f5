"""Jobs that analyze a ratings table and report summary metrics."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tastemap.operators.als import AlsSettings
from tastemap.operators.communities import find_communities
from tastemap.operators.evaluation import backtest_cooccurrence, predict_held_out
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import materialize_rating_totals
from tastemap.plans.imports import read_history
from tastemap.plans.result import Result, finish
from tastemap.runtime.scratch import materialize


def backtest_matrix(
    spark: SparkSession, ratings_path: str, cutoff: int, k: int = DEFAULT_TOP_K
) -> Result:
    """Report the co-occurrence hit rate: the fraction of users who rated a recommended item at or after ``cutoff``."""
    user_hits = materialize(
        backtest_cooccurrence(read_history(spark, ratings_path), cutoff, k),
        hit_share=expr("avg(double(n_hits > 0))"),
    )
    return finish(
        "backtest_matrix",
        user_hits.frame,
        n_users=user_hits.rows,
        hit_share=user_hits.totals["hit_share"],
    )


def backtest_model(
    spark: SparkSession,
    ratings_path: str,
    cutoff: int,
    settings: AlsSettings = AlsSettings(),
) -> Result:
    """Report the ALS model's RMSE on ratings at or after ``cutoff``, and the fraction of pairs with no prediction."""
    metrics = {
        "rmse": expr("sqrt(avg(pow(prediction - mean_rating, 2)))"),
        "unpredicted_share": expr("avg(double(prediction IS NULL))"),
    }
    predictions = materialize(
        predict_held_out(read_history(spark, ratings_path), cutoff, settings), **metrics
    )
    return finish(
        "backtest_model",
        predictions.frame,
        n_pairs=predictions.rows,
        **{name: predictions.totals[name] for name in metrics}
    )


def group_items(spark: SparkSession, ratings_path: str) -> Result:
    """Detect genre-like item communities and report their modularity."""
    items, modularity = find_communities(
        materialize_rating_totals(read_history(spark, ratings_path))
    )
    return finish("group_items", items, modularity=modularity)
