"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tastemap.runtime.files import create_temp_dir, qualify_path
from tastemap.runtime.settings import preferring

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written. Spark would otherwise keep them until the next GC.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A task that writes a single bucket needs no sort. This makes Spark sort only if it encounters a second bucket.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_releases: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


class BucketSpec(NamedTuple):
    """Hash partitioning by ``key`` into ``buckets`` buckets, matching ``repartition``."""

    buckets: int
    key: str


@dataclass(frozen=True)
class Counted:
    """A DataFrame with an upper bound on its row count (``rows``) and any observed metrics (``totals``)."""

    frame: DataFrame
    rows: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    bucketing: BucketSpec | None = None

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def select(self, *columns: Column | str) -> "Counted":
        return Counted(self.frame.select(*columns), self.rows, bucketing=self.bucketing)

    def where(self, condition: Column | str) -> "Counted":
        return Counted(self.frame.where(condition), self.rows, bucketing=self.bucketing)

    def buckets_by(self, key: str) -> int:
        """Return the number of tasks that can group by ``key`` without a shuffle, or 0 if not bucketed by it."""
        return (
            self.bucketing.buckets
            if self.bucketing and self.bucketing.key == key
            else 0
        )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not scratch_root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix="tastemap-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/tastemap-{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Each application has its own subdirectory, which can be expired as a unit."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the tables :func:`materialize_table` created in this context. Save all results before exiting."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_releases.reset, _releases.set(cleanup_stack))
        yield


def count_frame(df: DataFrame) -> Counted:
    """Count a DataFrame that is cheap to recompute, such as a table scan."""
    return Counted(df, df.count())


def _observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, expr("count(*) AS rows"), *metric_exprs), observation


def materialize(df: DataFrame, **metrics: Column) -> Counted:
    """Checkpoint ``df``, computing its row count and the aggregate ``metrics`` in the same pass."""
    _get_scratch_root(df.sparkSession)
    observed_df, observation = _observe_metrics(df, metrics)
    checkpointed_df = observed_df.checkpoint()
    metric_values = observation.get
    return Counted(checkpointed_df, metric_values["rows"], metric_values)


def materialize_table(
    df: DataFrame, bucketing: BucketSpec | None = None, **metrics: Column
) -> Counted:
    """Like :func:`materialize`, but backed by a Parquet table, which is slower to write and faster to reread.

    The table also has accurate size statistics. A checkpoint inherits the optimizer's estimate, which a loop with
    self-joins squares on every iteration until query planning stalls.

    If ``df`` was repartitioned according to ``bucketing``, the table preserves that layout, so aggregations and joins
    on the bucket key avoid another shuffle.
    """
    spark = df.sparkSession
    path, cleanup = create_temp_dir(spark, _get_app_scratch_dir(spark), "step")
    if (cleanup_stack := _releases.get()) is not None:
        cleanup_stack.callback(cleanup)
    observed_df, observation = _observe_metrics(df, metrics)
    with preferring(spark, _DROP_SHUFFLE_FILES):
        if bucketing:
            materialized_df = _write_bucketed_table(observed_df, bucketing, path)
        else:
            observed_df.write.parquet(path, mode="append")
            materialized_df = spark.read.schema(df.schema).parquet(path)
    metric_values = observation.get
    return Counted(materialized_df, metric_values["rows"], metric_values, bucketing)


def _write_bucketed_table(df: DataFrame, bucketing: BucketSpec, path: str) -> DataFrame:
    """Write ``df`` as a bucketed table and read it back.

    Spark only buckets catalog tables. This one is external, so its files and the DataFrame survive ``DROP TABLE``.
    """
    spark = df.sparkSession
    table_name = f"tastemap_{uuid.uuid4().hex}"
    with preferring(spark, _WRITE_UNSORTED):
        df.write.bucketBy(*bucketing).saveAsTable(
            table_name, "parquet", path=qualify_path(spark, path)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
