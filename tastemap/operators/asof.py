"""Skew-tolerant as-of join: match each row to the latest row of another table at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, unix_micros

_PERIOD_MICROS = 60 * 10**6


def asof_join(
    left: DataFrame, left_time_col: str, right: DataFrame, right_time_col: str, key: str
) -> DataFrame:
    """Add ``latest``: the most recent ``right`` row with the same ``key`` at or before each ``left`` row's timestamp.

    The column is a struct without the key, and is null if there is no match or the left timestamp is null. Timestamp
    ties are broken by the remaining right columns, descending. To handle skew, each key's rows are split into
    one-minute buckets that are sorted in parallel, each seeded with the latest right row from earlier buckets.
    """
    value_cols = [name for name in right.columns if name not in (key, right_time_col)]
    right_events = right.dropna(subset=[key, right_time_col]).select(
        key,
        unix_micros(right_time_col).alias("time"),
        struct(right_time_col, *value_cols).alias("mark"),
    )
    left_events = left.select(
        key,
        unix_micros(left_time_col).alias("time"),
        struct(*left.columns).alias("fact"),
    )
    bucket_start = col("time") - pmod("time", lit(_PERIOD_MICROS))
    events = right_events.unionByName(left_events, allowMissingColumns=True).withColumn(
        "period", bucket_start
    )
    timestamped = events.where("time IS NOT NULL")

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_bucket = timestamped.groupBy(key, "period").agg(
        F.max("mark").alias("mark")
    )
    seed_rows = latest_per_bucket.withColumn(
        "mark", F.max("mark").over(preceding_window)
    )
    # Seed rows have a null time, so they sort first. The range frame includes all rows with the same timestamp.
    running_latest = F.max("mark").over(
        Window.partitionBy(key, "period").orderBy("time")
    )
    forward_filled = timestamped.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumn("mark", running_latest)
    joined = forward_filled.where("fact IS NOT NULL").unionByName(
        events.where("time IS NULL")
    )
    return joined.select("fact.*", col("mark").alias("latest"))
