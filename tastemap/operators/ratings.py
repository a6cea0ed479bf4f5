"""Filter, aggregate and upsert ratings: rows of ``user_id``, ``item_id`` and ``rating``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
    unix_seconds,
    when,
)

from tastemap.functions.fields import is_finite
from tastemap.operators.ranking import top_per_group
from tastemap.operators.skew import split_hot_keys
from tastemap.operators.tiles import grouping_task_count
from tastemap.runtime.scratch import BucketSpec, Counted, materialize, materialize_table

RATING_COLUMNS = ("user_id", "item_id", "rating")
RATING_TOTALS_SCHEMA = (
    "user_id bigint, item_id bigint, n_ratings bigint, rating_sum double"
)


def is_valid_rating() -> Column:
    """Check that both ids are non-null and the rating is finite. Ratings are unbounded, and 0 is a valid id."""
    return (
        col("user_id").isNotNull()
        & col("item_id").isNotNull()
        & is_finite(col("rating"))
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating())


def with_validation_errors(ratings: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each invalid row's error type, for quarantining."""
    has_null_id = col("user_id").isNull() | col("item_id").isNull()
    error_type = (
        when(is_valid_rating(), None)
        .when(has_null_id, "null_id")
        .otherwise("bad_rating")
    )
    return ratings.withColumn("fault", error_type)


def deduplicate_valid_events(feed: DataFrame) -> DataFrame:
    """Deduplicate valid events by ``event_id``. Streaming state never expires, as duplicates can arrive at any time."""
    return filter_valid_ratings(feed).dropDuplicates(["event_id"])


def aggregate_by_user_item(ratings: DataFrame) -> DataFrame:
    """Return one row per user and item, with ``n_ratings`` and ``rating_sum``."""
    return ratings.groupBy("user_id", "item_id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def materialize_rating_totals(ratings: DataFrame) -> Counted:
    """Materialize the result of :func:`aggregate_by_user_item`.

    Both recommenders depend on ratings only through these totals. Repeated pairs are combined before the shuffle,
    and each user ends up with at most one row per item.
    """
    return materialize_table(aggregate_by_user_item(ratings))


def bucket_by_user(totals: Counted) -> Counted:
    """Materialize rating totals bucketed by user, so all steps that need full user histories share one shuffle."""
    bucket_spec = BucketSpec(grouping_task_count(totals), "user_id")
    return materialize_table(totals.frame.repartition(*bucket_spec), bucket_spec)


def aggregate_and_bucket_by_user(ratings: DataFrame) -> Counted:
    """Combine :func:`materialize_rating_totals` and :func:`bucket_by_user` in one shuffle.

    Intended for ratings that are cheap to rescan. Only hot users are pre-aggregated before bucketing.
    """
    regular, hot = split_hot_keys(ratings, "user_id")
    bucket_spec = BucketSpec(grouping_task_count(regular), "user_id")
    totals = aggregate_by_user_item(regular.frame.repartition(*bucket_spec))
    return materialize_table(
        totals.unionByName(aggregate_by_user_item(hot).repartition(*bucket_spec)),
        bucket_spec,
    )


def binarize_totals(totals: Counted) -> Counted:
    """Convert rating totals to binary interactions by setting ``n_ratings`` and ``rating_sum`` to 1."""
    return totals.select(
        "user_id", "item_id", expr("1L AS n_ratings"), expr("1D AS rating_sum")
    )


def get_latest_items(ratings: DataFrame, k: int) -> Counted:
    """Return binarized totals for each user's ``k`` most recently rated distinct items. Null timestamps are oldest.

    Ratings are shuffled once, by user, and materialized in those buckets. Only hot users are deduplicated beforehand.
    """
    regular, hot = split_hot_keys(ratings.select("user_id", "item_id", "ts"), "user_id")
    combined = regular.frame.unionByName(
        hot.groupBy("user_id", "item_id").agg(F.max("ts").alias("ts"))
    )
    bucket_spec = BucketSpec(grouping_task_count(regular), "user_id")
    latest_first = desc_nulls_last("ts")
    deduplicated = top_per_group(
        combined.repartition(*bucket_spec), ["user_id", "item_id"], [latest_first], 1
    )
    latest_items = top_per_group(deduplicated, "user_id", [latest_first, "item_id"], k)
    return binarize_totals(
        materialize_table(latest_items.select("user_id", "item_id"), bucket_spec)
    )


def get_distinct_users(rows: DataFrame) -> Counted:
    """Materialize the distinct non-null ``user_id`` values in ``rows``."""
    return materialize(rows.select("user_id").dropna().distinct())


def count_raters_per_item(ratings: DataFrame) -> DataFrame:
    """Count distinct users per ``item_id`` as ``n_raters``."""
    return ratings.groupBy("item_id").agg(count_distinct("user_id").alias("n_raters"))


def is_held_out(cutoff: int) -> Column:
    """Check whether ``ts`` is at or after ``cutoff`` (epoch seconds). Rows with a null timestamp are not held out."""
    return coalesce(col("ts") >= cutoff, lit(False))


def current_ratings(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest rating per user and item from already validated stored rows and feed events.

    Null timestamps are oldest. Ties prefer an event over a stored row, then the greater ``event_id``, then the
    greater rating. The selected row keeps its ``event_id``, so the result can be passed as ``stored`` with the
    next feed and does not depend on how events were batched into feeds.
    """
    events = feed.select(
        *RATING_COLUMNS, unix_seconds("rated_at").alias("ts"), "event_id"
    )
    combined = stored.drop("origin").unionByName(events, allowMissingColumns=True)
    latest = combined.groupBy("user_id", "item_id").agg(
        expr("max(struct(ts, event_id, rating)) AS last")
    )
    origin_expr = "if(last.event_id IS NULL, 'stored', 'feed') AS origin"
    return latest.selectExpr(
        "user_id", "item_id", "last.rating", "last.ts", origin_expr, "last.event_id"
    )
