"""Pre-partitioned Arrow blocks for numpy algorithms that make many passes over the same rows."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from tastemap.functions.arrays import to_list_array, to_matrix, rebatch_by_key
from tastemap.runtime.limits import ROWS_PER_TASK, fits_broadcast, limit, task_count
from tastemap.runtime.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_STRIP = 16


def _pack(batches: Batches, key: str) -> Batches:
    for batch in rebatch_by_key(batches, key):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


class Blocks:
    """Rows partitioned by the first column of ``order``, sorted, and checkpointed as Arrow batches.

    Each pass incurs Spark's per-row overhead only once per block. All rows for a key are stored in one block, so the
    caller must ensure they fit.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], tasks: int):
        key = order[0]
        sorted_rows = rows.repartition(tasks, key).sortWithinPartitions(*order)
        serialized = sorted_rows.mapInArrow(
            lambda batches: _pack(batches, key), "block binary"
        )
        self._blocks = materialize(
            serialized.withColumn("part", spark_partition_id().cast("bigint"))
        ).frame
        self._tasks = tasks

    def map(self, transform: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``transform`` like ``mapInArrow`` on the original rows, with one batch per block."""
        return self._blocks.mapInArrow(
            lambda batches: transform(_deserialize_blocks(batches)), schema
        )

    def meet(
        self,
        build_side: "Blocks",
        combine: Callable[[pa.Table, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Run ``combine`` on every pair of partitions, buffering the ``build_side`` one and streaming this side's.

        This is a block nested loop join, for a build side that is too large to broadcast.
        """
        spark = self._blocks.sparkSession
        n_build_partitions = build_side._tasks
        n_pairs = self._tasks * build_side._tasks
        stream_pair_ids = f"sequence(part * {n_build_partitions}, part * {n_build_partitions} + {n_build_partitions - 1})"
        build_pair_ids = f"sequence(part, {n_pairs - 1}L, {n_build_partitions}L)"
        replicated = self._blocks.selectExpr(
            f"explode({stream_pair_ids}) AS meeting", "true AS streams", "block"
        ).union(
            build_side._blocks.selectExpr(
                f"explode({build_pair_ids}) AS meeting", "false AS streams", "block"
            )
        )
        tasks = min(n_pairs, task_count(spark, n_pairs * limit(spark, ROWS_PER_TASK)))

        def join_partition_pairs(batches: Batches) -> Batches:
            rows = (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            )
            build_table, build_pair_id = None, None
            for (pair_id, is_stream_side), group in itertools.groupby(
                rows, lambda row: (row[0][0], row[1][0].as_py())
            ):
                if not is_stream_side:
                    build_table = pa.Table.from_batches(
                        _deserialize_blocks(group)
                    ).combine_chunks()
                    build_pair_id = pair_id
                elif pair_id == build_pair_id:
                    yield from combine(build_table, _deserialize_blocks(group))

        partitioned = replicated.repartitionById(
            tasks, (col("meeting") % tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("meeting", "streams").mapInArrow(
            join_partition_pairs, schema
        )

    def sum(
        self, accumulate: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Run ``accumulate`` in every task and sum the resulting arrays of doubles. The caller must check their size.

        If the partial results are too large to collect together, they are summed by a Spark aggregation, so the
        driver collects only one array regardless of the number of tasks.
        """
        size = math.prod(shape)
        if not fits_broadcast(self._blocks.sparkSession, self._tasks * size, 32):
            return self._sum_in_strips(accumulate, size).reshape(shape)

        def emit_partial_sum(blocks: Batches) -> Batches:
            yield pa.record_batch({"cells": [accumulate(blocks).tobytes()]})

        partial_sums = self.map(emit_partial_sum, "cells binary").toArrow()["cells"]
        return sum(
            np.frombuffer(partial_sum.as_buffer()) for partial_sum in partial_sums
        ).reshape(shape)

    def _sum_in_strips(
        self, accumulate: Callable[[Batches], np.ndarray], size: int
    ) -> np.ndarray:
        def emit_nonzero_chunks(blocks: Batches) -> Batches:
            chunks = np.pad(accumulate(blocks).ravel(), (0, -size % _STRIP)).reshape(
                -1, _STRIP
            )
            nonzero_idx = np.flatnonzero(chunks.any(axis=1))
            yield pa.record_batch(
                {"strip": nonzero_idx, "cells": to_list_array(chunks[nonzero_idx])}
            )

        sum_exprs = ", ".join(f"sum(cells[{index}])" for index in range(_STRIP))
        partial_sums = self.map(
            emit_nonzero_chunks, "strip bigint, cells array<double>"
        )
        chunk_totals = (
            partial_sums.groupBy("strip")
            .agg(expr(f"array({sum_exprs}) AS cells"))
            .toArrow()
        )
        total = np.zeros((math.ceil(size / _STRIP), _STRIP))
        total[chunk_totals["strip"].to_numpy()] = to_matrix(
            chunk_totals["cells"], _STRIP
        )
        return total.ravel()[:size]


def choose_sum_partitions(spark: SparkSession, rows: float, cost: float) -> int:
    """Choose the partition count for :meth:`Blocks.sum` from the row count and total compute cost.

    Every task outputs a full array regardless of its input size. The cost therefore only determines how many cores
    are used, and each core gets as few tasks as the row count allows.
    """
    n_cores = min(spark.sparkContext.defaultParallelism, task_count(spark, cost))
    return n_cores * max(1, math.ceil(rows / n_cores / limit(spark, ROWS_PER_TASK)))


def choose_grid_shape(
    spark: SparkSession, rows: float, build_rows: float, cost: float
) -> tuple[int, int]:
    """Choose partition counts for both sides of :meth:`Blocks.meet` from their sizes and total compute cost.

    Each side is replicated once per partition of the other, so both use as few partitions as memory allows while
    keeping the cores busy.
    """
    n_build_partitions = max(1, math.ceil(build_rows / limit(spark, ROWS_PER_TASK)))
    n_cores = min(spark.sparkContext.defaultParallelism, task_count(spark, cost))
    return (
        max(task_count(spark, rows), math.ceil(n_cores / n_build_partitions)),
        n_build_partitions,
    )
