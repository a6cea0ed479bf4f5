"""Queries for graph analysis, similarity search and clustering of items and users."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.centrality import pagerank
from tastemap.operators.components import find_item_components
from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.twins import find_similar_users
from tastemap.plans.factors import segment_users
from tastemap.plans.studies import group_items
from tastemap.queries.inputs import load_history_totals
from tastemap.runtime.scratch import materialize, scratch_path
from tastemap.sources.tables import table_path


def item_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-occurrence graph. Recommendations never cross components."""
    return find_item_components(load_history_totals(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank on the co-occurrence graph, for recommendations that need no user history."""
    return pagerank(materialize(build_matrix(load_history_totals(spark, data_dir))))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like item communities using only the co-occurrence graph."""
    return group_items(spark, table_path(data_dir, "ratings")).rows


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with near-identical sets of 20 or more items, indicating similar preferences or duplicate accounts."""
    return find_similar_users(load_history_totals(spark, data_dir))


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the model's users into eight clusters by factor vector and save the centroids."""
    return segment_users(spark, data_dir, scratch_path(spark, "clusters")).rows
