"""Versioned Parquet tables built from immutable commits.

Each commit is a directory, numbered consecutively from 0, that becomes visible only once it is fully written.
Readers therefore never see a partial write, and an interrupted run can safely be retried.
"""

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from tastemap.operators.joins import make_key_filter
from tastemap.runtime.files import is_finished, write_once
from tastemap.runtime.scratch import Counted
from tastemap.sources.buckets import (
    BucketKeys,
    bucket_paths,
    read_row_count_bound,
    write_bucketed,
)

Transform = Callable[[DataFrame], DataFrame]


def _numbered_folder_path(path: str, prefix: str, number: int) -> str:
    return f"{path}/{prefix}-{number:010d}"


def _count_finished(spark: SparkSession, path: str, prefix: str) -> int:
    """Count committed directories by binary search, since listing them gets slower as commits accumulate."""

    def is_missing(number: int) -> bool:
        return not is_finished(spark, _numbered_folder_path(path, prefix, number))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect.bisect_left(range(upper_bound), True, key=is_missing)


def is_published(spark: SparkSession, path: str) -> bool:
    return _count_finished(spark, path, "version") > 0


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version at ``path``."""
    if not (n_versions := _count_finished(spark, path, "version")):
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return _numbered_folder_path(path, "version", n_versions - 1)


def publish_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Atomically publish the next version at ``path`` using ``write_fn`` and return its directory."""
    version_dir = _numbered_folder_path(
        path, "version", _count_finished(spark, path, "version")
    )
    write_once(spark, version_dir, write_fn)
    return version_dir


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by :func:`publish` at ``path``."""
    return spark.read.parquet(current_folder(spark, path))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back. It may derive from that table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_folder(spark, path, df.write.parquet)
    )


def upsert_by_key(*keys: str, by: Sequence[str] = ("batch_id",)) -> Transform:
    """Return a merge function that keeps the latest rows per key, ordered by the ``by`` columns. Ties are kept."""

    def merge(rows: DataFrame) -> DataFrame:
        recency_rank = rank().over(Window.partitionBy(*keys).orderBy(*map(desc, by)))
        return (
            rows.withColumn("_recency", recency_rank)
            .where("_recency = 1")
            .drop("_recency")
        )

    return merge


def sum_by_key(*keys: str, count: str | None = None) -> Transform:
    """Return a merge function that sums values per key and drops rows whose ``count`` column sums to 0."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in rows.columns
            if name not in (*keys, "batch_id")
        ]
        totals_df = rows.groupBy(*keys).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )
        return totals_df.where(col(count) != 0) if count else totals_df

    return merge


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Use as the merge function to compact a frequently read append-only table."""
    return rows


@dataclass(frozen=True)
class BatchTable:
    """A table built from numbered batches, each committed exactly once.

    A batch writes only its own rows. Without ``merge`` the table is append-only. With it, each batch must be
    pre-merged, and batches are merged on read. To limit read amplification, every ``compact_every`` batches are
    compacted into one directory, every ``compact_every`` of those into another, and so on. Each row is therefore
    rewritten a logarithmic number of times. Batch 0, which may hold a large initial load, is never rewritten.

    If ``key`` is set, directories are bucketed by that column, and key lookups scan only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Transform | None = None
    key: str | None = None
    compact_every: int = 8

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return _count_finished(self.spark, self.path, "batch")

    def commit(self, batch_id: int, rows: DataFrame, at_most: int = 0) -> None:
        """Commit the next batch. Recommitting an earlier batch ID leaves the data unchanged.

        ``at_most`` is an upper bound on the row count, used to choose the number of buckets if ``key`` is set.
        """
        if not 0 <= batch_id <= (expected_id := self.next_batch()):
            raise ValueError(
                f"The next batch of {self.path} is number {expected_id}, not {batch_id}."
            )
        batch_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self._write(
            _numbered_folder_path(self.path, "batch", batch_id),
            Counted(batch_df, at_most),
        )
        if (n_batches := self._merged_span(batch_id)) > 1:
            folders = self._folders(batch_id - n_batches + 1, batch_id)
            max_rows = (
                sum(read_row_count_bound(self.spark, folder) for folder in folders)
                if self.key
                else 0
            )
            self._write(
                _numbered_folder_path(self.path, "merged", batch_id),
                Counted(self.merge(self._scan(folders)), max_rows),
            )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows committed by a single batch."""
        return self._scan([_numbered_folder_path(self.path, "batch", batch_id)]).drop(
            "batch_id"
        )

    def read(
        self, through: int | None = None, only: BucketKeys | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through`` (default: latest), optionally filtered to the keys in ``only``."""
        return self.read_stamped(through, only).drop("batch_id")

    def read_stamped(
        self, through: int | None = None, only: BucketKeys | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``batch_id`` that last updated each row."""
        folders = self._folders(
            0, self.next_batch() - 1 if through is None else through
        )
        df = self._scan(folders, only)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def _merged_span(self, batch_id: int) -> int:
        """Return the number of batches, ending at ``batch_id``, to compact after it commits (1: no compaction)."""
        n_batches = 1
        while (
            self.merge and batch_id and batch_id % (n_batches * self.compact_every) == 0
        ):
            n_batches *= self.compact_every
        return n_batches

    def _folders(self, first_id: int, last_id: int) -> list[str]:
        """Return the fewest committed directories that cover batches ``first_id`` to ``last_id``, inclusive."""
        folders = []
        while last_id >= first_id:
            n_batches = self._merged_span(last_id)
            compacted_dir = _numbered_folder_path(self.path, "merged", last_id)
            is_compacted = n_batches > 1 and is_finished(self.spark, compacted_dir)
            folders.append(
                compacted_dir
                if is_compacted
                else _numbered_folder_path(self.path, "batch", last_id)
            )
            last_id -= n_batches if is_compacted else 1
        return folders

    def _write(self, folder: str, rows: Counted) -> None:
        write_fn = (
            (lambda path: write_bucketed(rows, self.key, path))
            if self.key
            else rows.frame.write.parquet
        )
        write_once(self.spark, folder, write_fn)

    def _scan(
        self, folders: Sequence[str], only: BucketKeys | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        paths = (
            [
                path
                for folder in folders
                for path in bucket_paths(self.spark, folder, only)
            ]
            if self.key
            else folders
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return make_key_filter(only.values)(df).select(df.columns) if only else df
