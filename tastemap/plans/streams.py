"""Path-based entry points for the streaming jobs.

With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it processes the available
data and returns, which suits scheduled runs. In both modes, reusing the same ``folder`` resumes the job.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.plans.result import Result, finish
from tastemap.sources.catalog import read_cells
from tastemap.sources.models import load_model
from tastemap.sources.tables import read_with_schema
from tastemap.streaming.factors import FactorRefresh
from tastemap.streaming.feed import (
    Cooccurrence,
    DailyItemRatings,
    ModelError,
    UserVectors,
)
from tastemap.streaming.ingest import CellRecords, RatingImport
from tastemap.streaming.inputs import stream_lines, stream_table
from tastemap.streaming.job import StreamJob
from tastemap.streaming.recommendations import RecommendationRefresh
from tastemap.streaming.requests import RatingAttribution, RequestResponses


def _run_stream_job(job: StreamJob, stream: DataFrame, interval: str | None) -> Result:
    job.start(stream, interval).awaitTermination()
    return finish(type(job).__name__, job.read(), folder=job.folder)


def _run_feed_job(job: StreamJob, feed_path: str, interval: str | None) -> Result:
    return _run_stream_job(
        job, stream_table(job.spark, feed_path, "rating_feed"), interval
    )


def follow_rating_files(
    spark: SparkSession, input_path: str, folder: str, interval: str | None = None
) -> Result:
    """Ingest tab-separated rating files as they arrive, quarantining invalid lines."""
    return _run_stream_job(
        RatingImport(spark, folder), stream_lines(spark, input_path), interval
    )


def follow_puts(
    spark: SparkSession,
    puts_path: str,
    table: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Incrementally update a wide-column table's records from a stream of cell writes."""
    job = CellRecords(spark, folder, read_cells(spark, table))
    return _run_stream_job(job, stream_table(spark, puts_path, "cell_puts"), interval)


def follow_user_vectors(
    spark: SparkSession, feed_path: str, folder: str, interval: str | None = None
) -> Result:
    """Incrementally update each user's rating vector from a feed."""
    return _run_feed_job(UserVectors(spark, folder), feed_path, interval)


def follow_matrix(
    spark: SparkSession, feed_path: str, folder: str, interval: str | None = None
) -> Result:
    """Incrementally update the co-occurrence matrix from a feed."""
    return _run_feed_job(Cooccurrence(spark, folder), feed_path, interval)


def follow_daily_ratings(
    spark: SparkSession, feed_path: str, folder: str, interval: str | None = None
) -> Result:
    """Incrementally update each item's daily rating aggregates from a feed."""
    return _run_feed_job(DailyItemRatings(spark, folder), feed_path, interval)


def follow_model_error(
    spark: SparkSession,
    feed_path: str,
    model_path: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Track a saved model's daily error and coverage on a feed."""
    return _run_feed_job(
        ModelError(spark, folder, load_model(spark, model_path)), feed_path, interval
    )


def follow_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Serve incoming recommendation requests from a saved model."""
    job = RequestResponses(spark, folder, load_model(spark, model_path))
    return _run_stream_job(
        job, stream_table(spark, requests_path, "serve_requests"), interval
    )


def follow_attributions(
    spark: SparkSession,
    feed_path: str,
    requests_path: str,
    model_path: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Attribute each incoming rating to the user's latest request, with the item's rank in a saved model's response."""
    job = RatingAttribution(spark, folder, load_model(spark, model_path))
    feed = stream_table(spark, feed_path, "rating_feed")
    requests = stream_table(spark, requests_path, "serve_requests")
    return _run_stream_job(job, job.combine(feed, requests), interval)


def follow_recommendations(
    spark: SparkSession,
    feed_path: str,
    ratings_path: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Refresh recommendations for each user in a feed, using the co-occurrence matrix of a ratings table."""
    return _run_feed_job(
        RecommendationRefresh(
            spark, folder, read_with_schema(spark, ratings_path, "ratings")
        ),
        feed_path,
        interval,
    )


def follow_factors(
    spark: SparkSession,
    feed_path: str,
    ratings_path: str,
    model_path: str,
    folder: str,
    interval: str | None = None,
) -> Result:
    """Incrementally train a saved model on a feed, publishing a new version after each micro-batch."""
    job = FactorRefresh(
        spark,
        folder,
        load_model(spark, model_path),
        read_with_schema(spark, ratings_path, "ratings"),
    )
    return _run_feed_job(job, feed_path, interval)
