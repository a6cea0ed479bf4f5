"""Streaming aggregations over the live rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, unix_micros, unix_seconds

from tastemap.functions.dates import SECONDS_PER_DAY, utc_date
from tastemap.operators.ratings import RATING_COLUMNS, deduplicate_valid_events
from tastemap.operators.serving import predict
from tastemap.operators.vectors import vectors_by_user
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.models import FactorModel
from tastemap.sources.versions import upsert_by_key, sum_by_key
from tastemap.streaming.job import StreamJob
from tastemap.streaming.matrix import StoredMatrix

_LATE_THRESHOLD_MICROS = SECONDS_PER_DAY * 10**6


class RatingFeedJob(StreamJob):
    """Base class for jobs that consume valid, deduplicated events from the rating feed."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_events(stream)


class UserVectors(RatingFeedJob):
    """Maintains each user's rating vector, rebuilding it only for users in the current batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        entry_schema = "user_id bigint, item_id bigint, rating double, copies bigint"
        self._entries = self.table(
            "entries", entry_schema, sum_by_key(*RATING_COLUMNS), key="user_id"
        )
        self._vectors = self.table(
            "vectors",
            "user_id bigint, n_entries bigint, entries string",
            upsert_by_key("user_id"),
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        new_entries_df = batch.frame.groupBy(*RATING_COLUMNS).agg(
            count("*").alias("copies")
        )
        self._entries.commit(batch_id, new_entries_df, batch.rows)
        user_entries = materialize(
            self._entries.read(batch_id, get_bucket_keys(batch.frame, "user_id")),
            copies=F.sum("copies"),
        )
        self._vectors.commit(
            batch_id,
            vectors_by_user(
                Counted(user_entries.frame, user_entries.totals["copies"] or 0)
            ),
        )

    def read(self) -> DataFrame:
        return self._vectors.read()


class Cooccurrence(RatingFeedJob):
    """Incrementally maintains the feed's co-occurrence matrix by applying each batch's deltas."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._matrix = StoredMatrix(spark, folder)

    def process(self, batch: Counted, batch_id: int) -> None:
        self._matrix.add(batch_id, batch)

    def read(self) -> DataFrame:
        return self._matrix.entries.read()


class DailyItemRatings(RatingFeedJob):
    """Maintains rating count, mean and late-event count per item and UTC rating date, including late arrivals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = self.table(
            "days",
            "rated_on date, item_id bigint, n_ratings bigint, mean_rating double, n_late bigint",
            upsert_by_key("rated_on", "item_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = super().prepare(stream.where("rated_at IS NOT NULL"))
        delay_micros = unix_micros("received_at") - unix_micros("rated_at")
        return events_df.groupBy(
            utc_date(unix_seconds("rated_at")).alias("rated_on"), "item_id"
        ).agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(delay_micros > _LATE_THRESHOLD_MICROS).alias("n_late"),
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        self._days.commit(batch_id, batch.frame)

    def read(self) -> DataFrame:
        return self._days.read()


class ModelError(RatingFeedJob):
    """Tracks a model's coverage, RMSE and MAE on the feed per UTC arrival date."""

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        self._days = self.table(
            "days",
            "received_on date, n_events bigint, n_scored bigint, squared_error double, absolute_error double",
            sum_by_key("received_on"),
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        received_on = utc_date(unix_seconds("received_at")).alias("received_on")
        rating_counts_df = batch.frame.groupBy(received_on, *RATING_COLUMNS).count()
        daily_metrics_df = (
            predict(rating_counts_df, self._model)
            .groupBy("received_on")
            .agg(
                expr("sum(count) AS n_events"),
                expr("sum(if(status = 'ok', count, 0)) AS n_scored"),
                expr("sum(count * pow(rating - prediction, 2)) AS squared_error"),
                expr("sum(count * abs(rating - prediction)) AS absolute_error"),
            )
        )
        self._days.commit(batch_id, daily_metrics_df)

    def read(self) -> DataFrame:
        return self._days.read().selectExpr(
            "received_on",
            "n_events",
            "n_scored",
            "sqrt(try_divide(squared_error, n_scored)) AS rmse",
            "try_divide(absolute_error, n_scored) AS mae",
        )
