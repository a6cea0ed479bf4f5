"""Input readers shared across queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.ratings import materialize_rating_totals, filter_valid_ratings
from tastemap.runtime.scratch import Counted
from tastemap.sources.lines import read_lines
from tastemap.sources.tables import read_table, table_path

# 2024-10-01 in epoch seconds. Backtests train on earlier ratings and evaluate on the rest.
HOLDOUT_CUTOFF = 1_727_740_800


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the rating history."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_history_totals(spark: SparkSession, data_dir: str) -> Counted:
    return materialize_rating_totals(load_history(spark, data_dir))


def read_archived_lines(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_lines(spark, table_path(data_dir, table_name))


def create_cell_view(spark: SparkSession, data_dir: str) -> str:
    """Create a temporary view of ``rating_cells`` and return its name, for jobs that read a table by name."""
    view_name = f"rating_cells_{uuid.uuid4().hex}"
    read_table(spark, data_dir, "rating_cells").createTempView(view_name)
    return view_name
