"""Size limits that control how operators partition their work. All are configurable per session."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tastemap.broadcastBytes"
PLAIN_SCORES = "spark.tastemap.plainScores"
ROWS_PER_TASK = "spark.tastemap.rowsPerTask"
TILE_SIZE = "spark.tastemap.tileSize"

DEFAULTS = {
    BROADCAST_BYTES: 256 * 2**20,
    PLAIN_SCORES: 100_000_000,
    ROWS_PER_TASK: 4_000_000,
    TILE_SIZE: 512,
}

# Below this many rows, task startup overhead outweighs the extra parallelism.
_MIN_ROWS_PER_TASK = 50_000
_MAX_TASKS = 100_000


def limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for the limit ``key``, or its default."""
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def fits_broadcast(spark: SparkSession, num_rows: int, bytes_per_row: float) -> bool:
    """Return whether ``num_rows`` rows fit within the broadcast size limit."""
    return num_rows * bytes_per_row <= limit(spark, BROADCAST_BYTES)


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks for a stage that processes ``num_rows`` rows.

    Adaptive query execution sizes tasks by input bytes, which gives too few tasks to stages with high fan-out.
    Those stages pass their expected output row count instead.
    """
    tasks_for_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    tasks_for_row_limit = min(
        _MAX_TASKS, math.ceil(num_rows / limit(spark, ROWS_PER_TASK))
    )
    return max(1, tasks_for_parallelism, tasks_for_row_limit)
