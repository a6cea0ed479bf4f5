"""Profiling and summary statistics for ratings and their source files."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    when,
)

from tastemap.functions.dates import utc_month
from tastemap.functions.fields import is_finite
from tastemap.operators.joins import lookup_join
from tastemap.operators.ranking import add_row_numbers
from tastemap.operators.ratings import is_valid_rating, aggregate_by_user_item
from tastemap.runtime.scratch import materialize

# 2100-01-01 in epoch seconds. Later timestamps are assumed to use a different unit.
_MAX_PLAUSIBLE_TIMESTAMP = 4_102_444_800

# 2**15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 10_000


def count_by_id(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per item, returning ``kind``, ``id`` and ``n_ratings``."""
    ids = ratings.selectExpr("stack(2, 'user', user_id, 'item', item_id) AS (kind, id)")
    return ids.groupBy("kind", "id").agg(F.count("*").alias("n_ratings"))


def count_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source`` and ``n_rows`` for each named DataFrame."""
    counts = [
        df.agg(lit(name).alias("source"), F.count("*").alias("n_rows"))
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact ``n_ratings``, ``n_users`` and ``n_items``."""
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )


def list_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct ids of each ``kind``, numbered in ascending order in ``id_no``."""
    return add_row_numbers(
        count_by_id(ratings).select("kind", "id"), ["id"], "id_no", within=["kind"]
    )


def profile_items(ratings: DataFrame) -> DataFrame:
    """Return each item's rating count, user count, mean rating, maximum ratings per user and share of all ratings."""
    total_ratings = ratings.agg(F.count("*")).scalar()
    profile = (
        aggregate_by_user_item(ratings)
        .groupBy("item_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_users"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
            F.max("n_ratings").alias("max_per_user"),
        )
    )
    return profile.withColumn("rating_share", profile.n_ratings / total_ratings)


def profile_users(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, item count, mean rating, and count and share of co-occurrence pairs."""
    profile = (
        aggregate_by_user_item(ratings)
        .groupBy("user_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_items"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
            (F.sum("n_ratings") * F.sum("n_ratings")).alias("n_pairs"),
        )
    )
    materialized = materialize(profile, all_pairs=F.sum(col("n_pairs").cast("double")))
    return materialized.frame.withColumn(
        "pair_share", col("n_pairs") / lit(materialized.totals["all_pairs"])
    )


def profile_data_quality(ratings: DataFrame) -> DataFrame:
    """Return one row counting the nulls, invalid ratings, duplicates and ids outside int32 in unfiltered ratings."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    def overflows_int32(column: str) -> Column:
        return ~col(column).between(-(2**31), 2**31 - 1)

    distinct_rows = ratings.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.count("*").alias("copies")
    )
    n_valid = count_where(is_valid_rating())
    n_pairs = count_distinct(when(is_valid_rating(), col("user_id")), "item_id")
    return distinct_rows.agg(
        count_where(lit(True)).alias("n_rows"),
        count_where(col("user_id").isNull() | col("item_id").isNull()).alias(
            "n_null_id"
        ),
        count_where(col("rating").isNull() | ~is_finite(col("rating"))).alias(
            "n_bad_rating"
        ),
        count_where(col("ts").isNull()).alias("n_null_ts"),
        count_where(overflows_int32("user_id") | overflows_int32("item_id")).alias(
            "n_wide_id"
        ),
        n_valid.alias("n_usable"),
        (n_valid - count_if(is_valid_rating())).alias("n_repeated_rows"),
        (n_valid - n_pairs).alias("n_repeated_pairs"),
    )


def estimate_monthly_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users and items per UTC month and for ``all``, in one HyperLogLog pass."""
    ts = col("ts")
    month = when((ts >= 0) & (ts < _MAX_PLAUSIBLE_TIMESTAMP), utc_month(ts)).otherwise(
        "unknown"
    )
    monthly = ratings.groupBy(month.alias("month")).agg(
        F.count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("item_id", _SKETCH_BITS).alias("items"),
    )
    periods = monthly.withColumn("period", explode(array("month", lit("all"))))
    default_total = ratings.sparkSession.sql("SELECT 'all' AS period, 0L AS n_ratings")
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("items")).alias("n_items"),
        )
    )


def estimate_count_quantiles(ratings: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return approximate quantiles of the number of ratings per user and per item."""
    fractions = [permille / 1000 for permille in permilles]
    quantiles = percentile_approx("n_ratings", fractions, _QUANTILE_ACCURACY).alias(
        "n_ratings"
    )
    per_kind = (
        count_by_id(ratings)
        .groupBy("kind")
        .agg(lit(list(permilles)).alias("permille"), quantiles)
    )
    return per_kind.select("kind", inline(arrays_zip("permille", "n_ratings")))


def summarize_file_errors(parsed: DataFrame) -> DataFrame:
    """Return each rating file's parse error counts by type and the line number of its first error."""
    error_type = col("fault")
    error_counts = {
        f"n_{kind}": count_if(error_type == kind)
        for kind in ("short", "bad_id", "bad_rating")
    }
    file_stats = materialize(
        parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            *(count.alias(name) for name, count in error_counts.items()),
            F.min(when(error_type.isNotNull(), col("position"))).alias("first_bad"),
        )
    )
    # Counting the lines up to the first error gives its line number without sorting any file.
    invalid_files = file_stats.where("first_bad IS NOT NULL").select(
        "file_name", "first_bad"
    )
    lines = lookup_join(
        parsed.select("file_name", "position"), invalid_files, ["file_name"]
    )
    first_errors = (
        lines.where("position <= first_bad")
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    return file_stats.frame.join(first_errors, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        *error_counts,
        "first_bad_line",
        "first_bad IS NULL AS accepted",
    )


def summarize_folders(lines: DataFrame) -> DataFrame:
    """Count files, lines and bytes per ``source`` folder name."""
    return lines.groupBy("source").agg(
        count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.sum(octet_length("line_text") + 1).alias("n_bytes"),
    )
