"""Incremental updates to stored ratings and the co-occurrence matrix from new events and account removals."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.ratings import current_ratings, with_validation_errors
from tastemap.plans.imports import read_events, read_history
from tastemap.plans.result import Result, finish
from tastemap.runtime.files import require_new_path
from tastemap.runtime.scratch import count_frame, materialize
from tastemap.sources.quarantine import resolve_quarantine_path, quarantine_invalid_rows
from tastemap.sources.tables import read_with_schema
from tastemap.sources.versions import BatchTable, is_published, publish, read_current
from tastemap.streaming.matrix import StoredMatrix


def merge_feed(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    table_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> Result:
    """Upsert a feed into the published table of current ratings, seeding it from ``ratings_path`` on the first run."""
    quarantine_path = resolve_quarantine_path(spark, quarantine_path)

    def read_and_validate(path: str, name: str) -> DataFrame:
        return quarantine_invalid_rows(
            with_validation_errors(read_with_schema(spark, path, name)),
            f"{quarantine_path}/{name}",
            strict,
        )

    existing_ratings = (
        read_current(spark, table_path)
        if is_published(spark, table_path)
        else read_and_validate(ratings_path, "ratings")
    )
    merged = publish(
        current_ratings(existing_ratings, read_and_validate(feed_path, "rating_feed")),
        table_path,
    )
    return finish(
        "merge_feed",
        merged.drop("event_id"),
        table=table_path,
        quarantine=quarantine_path,
    )


def store_matrix(spark: SparkSession, ratings_path: str, matrix_path: str) -> Result:
    """Initialize a stored matrix with a ratings table as batch 0."""
    matrix = StoredMatrix(spark, matrix_path)
    if matrix.entries.next_batch():
        require_new_path(spark, matrix_path)
    matrix.add(0, count_frame(read_history(spark, ratings_path)))
    return finish("store_matrix", matrix.entries.read(), matrix=matrix_path)


def _get_processed_events_table(
    spark: SparkSession, matrix_path: str, batch_id: int
) -> BatchTable:
    """Validate ``batch_id`` and return the table of event ids already applied to a stored matrix.

    Matrix batch 0 is the history, so the event ids of batch n are stored under n - 1.
    """
    table = BatchTable(spark, f"{matrix_path}/events", "event_id bigint")
    if not 1 <= batch_id <= (expected := table.next_batch() + 1):
        raise ValueError(f"The next batch is number {expected}, not {batch_id}.")
    return table


def update_matrix(
    spark: SparkSession, feed_path: str, matrix_path: str, batch_id: int
) -> Result:
    """Apply a feed to a stored matrix as batch 1, 2, ... and return the changed entries.

    Replaying a batch is idempotent, and events already processed in an earlier batch are skipped.
    """
    processed_events = _get_processed_events_table(spark, matrix_path, batch_id)
    events = read_events(spark, feed_path)
    new_events = materialize(
        events.join(processed_events.read(through=batch_id - 2), "event_id", "anti")
    )
    matrix = StoredMatrix(spark, matrix_path)
    matrix.add(batch_id, new_events)
    processed_events.commit(batch_id - 1, new_events.frame.select("event_id"))
    return finish(
        "update_matrix", matrix.changes(batch_id), matrix=matrix_path, batch_id=batch_id
    )


def remove_from_matrix(
    spark: SparkSession, removals_path: str, matrix_path: str, batch_id: int
) -> Result:
    """Apply an account removals table to a stored matrix as its next batch and return the counts for all entries.

    Only the removed accounts' histories are read. These are also deleted, so removing an account again is a no-op.
    """
    processed_events = _get_processed_events_table(spark, matrix_path, batch_id)
    matrix = StoredMatrix(spark, matrix_path)
    matrix.remove(batch_id, read_with_schema(spark, removals_path, "account_removals"))
    processed_events.commit(batch_id - 1, spark.range(0).toDF("event_id"))
    return finish(
        "remove_from_matrix",
        matrix.changes(batch_id, unchanged=True),
        matrix=matrix_path,
        batch_id=batch_id,
    )
