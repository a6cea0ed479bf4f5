"""The per-group cross join of a sparse matrix product, computed in tiles of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from tastemap.operators.joins import lookup_join
from tastemap.runtime.limits import TILE_SIZE, limit, task_count
from tastemap.runtime.scratch import Counted, materialize

_TYPICAL_GROUP_SIZE = 16


def grouping_task_count(members: Counted) -> int:
    """Return the number of tasks :func:`tiled_product` uses for grouping.

    Input with at least this many buckets on the group key avoids a shuffle.
    """
    return task_count(members.spark, members.rows * _TYPICAL_GROUP_SIZE)


def tiled_product(
    members: Counted,
    group_col: str,
    member_col: str,
    left: Column,
    right: Column | None = None,
) -> DataFrame:
    """Cross join the ``left`` and ``right`` values within each group, returning columns with those names.

    ``members`` has one row per group and member. A null value excludes the member from that side, and ``right``
    defaults to ``left``. Groups with more than ``spark.tastemap.tileSize`` members are split into chunks of about
    that size, and each pair of chunks forms a tile that can run in its own task. Only chunks are shuffled. Value
    pairs exist only in generated code: follow this with an aggregation to consume them without materializing them.
    """
    spark = members.spark
    chunk_counts = members.frame.groupBy(group_col).agg(
        ceil(count("*") / limit(spark, TILE_SIZE)).alias("_pieces")
    )
    large_groups = materialize(
        chunk_counts.where("_pieces > 1"), tiles=expr("sum(_pieces * _pieces)")
    )

    values = members.frame.withColumns(
        {"_left": left, "_right": left if right is None else right}
    )
    left_values = collect_list("_left")
    agg_exprs = left_values.alias("_left"), (
        left_values if right is None else collect_list("_right")
    ).alias("_right")
    small_group_rows = (
        lookup_join(values, large_groups, [group_col], "anti")
        if large_groups.rows
        else values
    )
    n_partitions = grouping_task_count(members)
    n_buckets = members.buckets_by(group_col)
    partitioned = (
        small_group_rows
        if n_buckets >= n_partitions
        else small_group_rows.repartition(n_partitions, group_col)
    )
    tiles = partitioned.groupBy(group_col).agg(*agg_exprs).select("_left", "_right")
    if (buckets_per_task := n_buckets // n_partitions) > 1:
        # Each task shuffles its own partial aggregates, so extra tasks would increase the shuffle size.
        tiles = tiles.coalesce(math.ceil(n_buckets / buckets_per_task))

    if large_groups.rows:
        chunk_id = pmod(xxhash64(member_col), col("_pieces")).alias("_piece")
        chunks = (
            lookup_join(values, large_groups, [group_col])
            .groupBy(group_col, "_pieces", chunk_id)
            .agg(*agg_exprs)
        )
        n_tasks = task_count(
            spark, large_groups.totals["tiles"] * limit(spark, TILE_SIZE) ** 2
        )
        tiles = tiles.unionByName(_join_chunks(chunks, group_col, n_tasks))

    exploded = tiles.select(explode("_left").alias("left"), "_right")
    return exploded.select("left", explode("_right").alias("right"))


def _join_chunks(chunks: DataFrame, group_col: str, n_tasks: int) -> DataFrame:
    join_keys = [group_col, "_row", "_column"]
    replicated = chunks.withColumn("_other", expr("explode(sequence(0L, _pieces - 1))"))
    left = replicated.selectExpr(
        group_col, "_piece AS _row", "_other AS _column", "_left"
    )
    right = replicated.selectExpr(
        group_col, "_other AS _row", "_piece AS _column", "_right"
    )
    tiles = left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return tiles.select("_left", "_right")
