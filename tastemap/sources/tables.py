"""Schemas and I/O helpers for the standard Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "rating_cells": "row_key string, col_family string, qualifier string, cell_value string",
    "cell_puts": (
        "put_id bigint, row_key string, col_family string, qualifier string, cell_value string, "
        "written_at timestamp"
    ),
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, "
        "received_at timestamp"
    ),
    "serve_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "account_removals": "removal_id bigint, user_id bigint, reason string, decided_at timestamp",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet path using the schema of the standard table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the standard table ``table_name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
