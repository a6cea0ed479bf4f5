"""Jobs that publish recommendation tables. Each run replaces the table; read it with ``versions.read_current``."""

from pyspark.sql import SparkSession

from tastemap.operators.blend import Blender
from tastemap.operators.presentation import with_titles
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import materialize_rating_totals
from tastemap.operators.scoring import Scorer
from tastemap.operators.serving import top_items
from tastemap.plans.imports import read_events, read_history
from tastemap.plans.result import Result, finish
from tastemap.sources.lines import read_lines
from tastemap.sources.models import load_model
from tastemap.sources.quarantine import filter_valid_rows
from tastemap.sources.records import parse_title_lines
from tastemap.sources.versions import publish


def publish_matrix_lists(
    spark: SparkSession, ratings_path: str, table_path: str, k: int = DEFAULT_TOP_K
) -> Result:
    """Publish each user's top-k unrated items by co-occurrence score."""
    rating_totals = materialize_rating_totals(read_history(spark, ratings_path))
    recommendations = Scorer.from_tallies(rating_totals).top(
        rating_totals, k, unseen_only=True
    )
    return finish(
        "publish_matrix_lists", publish(recommendations, table_path), table=table_path
    )


def publish_model_lists(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    table_path: str,
    k: int = DEFAULT_TOP_K,
) -> Result:
    """Publish the top-k unrated items for each user in a saved model."""
    recommendations = top_items(
        load_model(spark, model_path), k, seen=read_history(spark, ratings_path)
    )
    return finish(
        "publish_model_lists", publish(recommendations, table_path), table=table_path
    )


def publish_titled_lists(
    spark: SparkSession,
    titles_path: str,
    model_path: str,
    table_path: str,
    k: int = DEFAULT_TOP_K,
) -> Result:
    """Publish the top-k items, with their current titles, for each user in a saved model."""
    titles = filter_valid_rows(parse_title_lines(read_lines(spark, titles_path)))
    recommendations = with_titles(top_items(load_model(spark, model_path), k), titles)
    return finish(
        "publish_titled_lists", publish(recommendations, table_path), table=table_path
    )


def publish_blended_lists(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    model_path: str,
    table_path: str,
    k: int = DEFAULT_TOP_K,
) -> Result:
    """Publish recommendations that blend co-occurrence, model and popularity scores with weights learned from a feed.

    Training features come from the history only, which prevents data leakage from the later feed.
    Each user in the history, feed or model gets the top-k of all items they have not rated in the history or the
    feed. The report contains the learned weights.
    """
    model = load_model(spark, model_path)
    blender = Blender(
        materialize_rating_totals(read_history(spark, ratings_path)),
        materialize_rating_totals(read_events(spark, feed_path)),
        model,
    )
    weights = blender.learn_weights()
    return finish(
        "publish_blended_lists",
        publish(blender.top(weights, k), table_path),
        **weights,
        table=table_path
    )
