"""Queries on removed accounts."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.plans import erasure
from tastemap.queries import sql
from tastemap.runtime.scratch import scratch_path
from tastemap.sources.tables import table_path

_TABLES = ("ratings", "rating_feed", "serve_requests", "rating_cells", "user_factors")


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five user data tables without the removed accounts, and count the erased and retained rows."""
    paths = (table_path(data_dir, name) for name in ("account_removals", *_TABLES))
    return erasure.erase_accounts(spark, *paths, scratch_path(spark, "erased")).rows


ERASED_COUNTS_SQL = f"""
WITH {sql.REMOVED_USERS}, {sql.RECORDS},
owned_cells AS (SELECT {sql.as_id("user_text")} AS user_id FROM rating_cells JOIN records USING (row_key))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(DISTINCT removed.user_id) AS n_accounts, count(removed.user_id) AS n_erased,
               count(*) - n_erased AS n_kept
        FROM {name.replace("rating_cells", "owned_cells")} t LEFT JOIN removed ON t.user_id = removed.user_id"""
    for name in _TABLES
)
