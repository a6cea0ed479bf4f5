"""Serialize sparse vectors as comma-separated ``id:value`` entries, sorted by id and then value.

Vectors are never split or truncated. A vector stored in a row must fit in a Spark string; otherwise an error
reports its key. A vector written as a line in a file can be any length; see :func:`build_user_vector_chunks`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    repeat,
    sequence,
    shiftright,
    struct,
)

from tastemap.functions.fields import decimal_text
from tastemap.runtime.limits import ROWS_PER_TASK, limit
from tastemap.runtime.scratch import Counted

# Spark's maximum row size, minus headroom for the other columns.
MAX_TEXT_BYTES = 2**31 - 2**10

# Each segment covers 2**_SEGMENT_BITS consecutive ids.
_SEGMENT_BITS = 16
_COPIES_PER_CHUNK = 256


class VectorTooLongError(ValueError):
    """Raised when a serialized vector exceeds the maximum row size."""


def _distinct_entries(
    entries: DataFrame, key: str, index_col: str, value_col: str
) -> DataFrame:
    """Deduplicate entries, adding the serialized ``text`` and a ``copies`` count pre-aggregated before the shuffle.

    If the input already has a ``copies`` column, each row counts as that many entries.
    """
    copies = F.sum("copies") if "copies" in entries.columns else count("*")
    value_text = (
        decimal_text(col(value_col))
        if dict(entries.dtypes)[value_col] == "double"
        else col(value_col)
    )
    deduped = entries.groupBy(key, index_col, value_col).agg(copies.alias("copies"))
    return deduped.withColumn("text", concat_ws(":", index_col, value_text))


def _repeat_entry_text(copies: Column) -> Column:
    return concat(
        "text", repeat(concat(lit(","), "text"), copies.cast("int") - 1)
    ).alias("text")


def _validate_vector_sizes(deduped: DataFrame, key: str) -> None:
    sizes = deduped.groupBy(key).agg(
        expr("sum(copies * (octet_length(text) + 1)) - 1 AS size")
    )
    if (oversized := sizes.where(col("size") > MAX_TEXT_BYTES).first()) is not None:
        raise VectorTooLongError(
            f"The vector of {key} {oversized[key]} has {oversized.size} bytes, more than a row can hold."
        )


def _vectors(entries: Counted, key: str, index_col: str, value_col: str) -> DataFrame:
    """Build one serialized vector per key.

    Segments of a long vector are sorted and serialized in parallel, so the final task only concatenates them.
    """
    deduped = _distinct_entries(entries.frame, key, index_col, value_col)
    if entries.rows > limit(entries.spark, ROWS_PER_TASK):
        _validate_vector_sizes(deduped, key)
    serialized = deduped.withColumn(
        "entry", struct(index_col, value_col, _repeat_entry_text(col("copies")))
    )
    segments = serialized.groupBy(
        key, shiftright(index_col, _SEGMENT_BITS).alias("segment")
    ).agg(
        expr("sum(copies) AS n_entries"),
        expr("array_join(sort_array(collect_list(entry)).text, ',') AS text"),
    )
    return segments.groupBy(key).agg(
        expr("sum(n_entries) AS n_entries"),
        expr(
            "array_join(sort_array(collect_list(struct(segment, text))).text, ',') AS entries"
        ),
    )


def vectors_by_user(ratings: Counted) -> DataFrame:
    """Return ``user_id``, ``n_entries`` and all of the user's ratings as ``item:rating`` ``entries``.

    If ``ratings`` has a ``copies`` column, each row counts as that many ratings, and ``ratings.rows`` must be the
    sum of that column.
    """
    return _vectors(ratings, "user_id", "item_id", "rating")


def vectors_by_item(ratings: Counted) -> DataFrame:
    """Return ``item_id``, ``n_entries`` and all of the item's ratings as ``user:rating`` ``entries``."""
    return _vectors(ratings, "item_id", "user_id", "rating")


def build_neighbor_lists(matrix: Counted) -> DataFrame:
    """Return ``item_a``, ``n_neighbors`` and the item's full matrix row as ``item:n`` ``neighbors``."""
    return _vectors(matrix, "item_a", "item_b", "n").toDF(
        "item_a", "n_neighbors", "neighbors"
    )


def build_user_vector_chunks(ratings: DataFrame, ordered: bool = False) -> DataFrame:
    """Return ``user_id`` and short ``text`` chunks that form the user's vector when joined with commas.

    A user's chunks are consecutive rows in one partition and are never collected into a single value. If
    ``ordered`` is set, the output is globally sorted by user.
    """
    deduped = _distinct_entries(ratings, "user_id", "item_id", "rating")
    partitioned = (
        deduped.repartitionByRange("user_id")
        if ordered
        else deduped.repartition("user_id")
    )
    remaining_copies = explode(sequence("copies", lit(1), lit(-_COPIES_PER_CHUNK)))
    chunks = partitioned.sortWithinPartitions(
        "user_id", "item_id", "rating"
    ).withColumn("left", remaining_copies)
    return chunks.select(
        "user_id", _repeat_entry_text(least("left", lit(_COPIES_PER_CHUNK)))
    )


def flatten_vectors(vectors: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode parsed user vectors into one rating row per entry."""
    return vectors.select(*passthrough_cols, "user_id", inline("entries"))
