"""Per-group ranking and consecutive row numbering across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tastemap.operators.joins import broadcast_if_small
from tastemap.runtime.scratch import Counted, materialize

DEFAULT_TOP_K = 10


def top_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows consecutively from 1 by ``order_by``, restarting for each non-null value of ``within``.

    A plain window would process each group in a single task. Instead, rows are range-partitioned and sorted, and
    each partition offsets its local row numbers by the row counts of the preceding partitions.
    """
    return _number_by_range_partition(df, order_by, output_col, within).frame


def add_line_numbers(
    lines: DataFrame, output_col: str, within: Sequence[str] = ()
) -> Counted:
    """Number lines by ``file_name`` and ``position``, like :func:`add_row_numbers`.

    ``lines`` may be filtered after reading but not otherwise transformed. Splits of plain files are already
    ordered, so only archives need sorting. ``within`` must be constant for each file.
    """
    if not isinstance(lines.schema["position"].dataType, StructType):
        return _number_by_range_partition(
            lines, ["file_name", "position"], output_col, within
        )
    return _number_sorted_runs(
        lines, struct("file_name", "position.split_start"), output_col, within
    )


def _number_by_range_partition(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str]
) -> Counted:
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return _number_sorted_runs(sorted_df, spark_partition_id(), output_col, within)


def _number_sorted_runs(
    df: DataFrame, run_key: Column, output_col: str, within: Sequence[str]
) -> Counted:
    """Number rows across sorted runs, each contained in a single partition.

    The checkpoint fixes the runs and their local row ids, so a task retry cannot change the numbering. The
    window processes only one row per run.
    """
    indexed = materialize(
        df.withColumns({"_run": run_key, "_step": monotonically_increasing_id()})
    )
    runs = indexed.frame.groupBy("_run", *within).agg(
        count("*").alias("_size"), F.min("_step").alias("_first")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_run")
    ) - col("_size")
    offsets = materialize(
        runs.select("_run", *within, (n_preceding + 1 - col("_first")).alias("_shift"))
    )
    with_offsets = indexed.frame.join(broadcast_if_small(offsets), ["_run", *within])
    return Counted(
        with_offsets.selectExpr(*df.columns, f"_step + _shift AS {output_col}"),
        indexed.rows,
    )
