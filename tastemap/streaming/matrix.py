"""A persisted co-occurrence matrix, updated incrementally by a streaming or scheduled job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemap.operators.cooccurrence import (
    MATRIX_SCHEMA,
    build_matrix,
    matrix_increments,
)
from tastemap.operators.ratings import aggregate_by_user_item
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.versions import BatchTable, sum_by_key

_HISTORY_SCHEMA = "user_id bigint, item_id bigint, n_ratings bigint"


class StoredMatrix:
    """A co-occurrence matrix that always matches a full rebuild from the rating histories stored with it.

    Batch IDs are consecutive from 0, and reapplying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = BatchTable(
            spark,
            f"{path}/matrix",
            MATRIX_SCHEMA,
            sum_by_key("item_a", "item_b", count="n"),
        )
        sum_by_user_item = sum_by_key("user_id", "item_id", count="n_ratings")
        self.histories = BatchTable(
            spark, f"{path}/histories", _HISTORY_SCHEMA, sum_by_user_item, key="user_id"
        )

    def add(self, batch_id: int, ratings: Counted) -> None:
        """Add a batch of ratings."""
        self._refuse_gap(batch_id)
        self._apply(
            batch_id,
            Counted(
                aggregate_by_user_item(ratings.frame).drop("rating_sum"), ratings.rows
            ),
        )

    def remove(self, batch_id: int, users: DataFrame) -> None:
        """Remove all ratings by ``users``, reading only their histories. Duplicate and unknown users are allowed."""
        self._refuse_gap(batch_id)
        histories_df = self.histories.read(
            batch_id - 1, get_bucket_keys(users, "user_id")
        )
        self._apply(
            batch_id,
            materialize(histories_df.withColumn("n_ratings", -col("n_ratings"))),
        )

    def changes(self, batch_id: int, unchanged: bool = False) -> DataFrame:
        """Return ``n_before`` and ``n_after`` for the entries a batch changed, or for all entries if ``unchanged``."""
        join_keys = ["item_a", "item_b"]
        before_df = self.entries.read(batch_id - 1).withColumnRenamed("n", "n_before")
        if unchanged:
            return before_df.join(
                self.entries.read(batch_id).withColumnRenamed("n", "n_after"),
                join_keys,
                "full",
            ).fillna(0)
        changed_df = (
            self.entries.read_batch(batch_id)
            .join(before_df, join_keys, "left")
            .fillna(0, "n_before")
        )
        return changed_df.select(
            *join_keys, "n_before", (col("n_before") + col("n")).alias("n_after")
        )

    def _refuse_gap(self, batch_id: int) -> None:
        if batch_id > (expected_id := self.entries.next_batch()):
            raise ValueError(f"The next batch is number {expected_id}, not {batch_id}.")

    def _apply(self, batch_id: int, rating_counts: Counted) -> None:
        """Commit the rating counts, then update the matrix from the committed rows so retries stay consistent."""
        self.histories.commit(batch_id, rating_counts.frame, rating_counts.rows)
        history_delta_df = self.histories.read_batch(batch_id)
        if batch_id == 0:
            matrix_delta_df = build_matrix(
                Counted(history_delta_df, rating_counts.rows)
            )
        else:
            matrix_delta_df = matrix_increments(
                self.histories.read(
                    batch_id - 1, get_bucket_keys(history_delta_df, "user_id")
                ),
                history_delta_df,
            )
        self.entries.commit(batch_id, matrix_delta_df)
