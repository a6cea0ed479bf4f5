"""Jobs that serve recommendation requests from a factor model and attribute later ratings to those requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastemap.operators.asof import asof_join
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import deduplicate_valid_events
from tastemap.operators.serving import recommend_for_requests, with_recommendations
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.models import FactorModel
from tastemap.sources.tables import SCHEMAS
from tastemap.sources.versions import keep_all, upsert_by_key
from tastemap.streaming.job import StreamJob


class _ServingJob(StreamJob):
    """Base class for serving jobs. Snapshots the model's factors so each batch reads only its own users' vectors."""

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel, k: int):
        super().__init__(spark, folder)
        self._model = model
        self._k = k
        self._items = self.table("items", SCHEMAS["item_factors"])
        self._users = self.table("users", SCHEMAS["user_factors"], key="user_id")

    def pin_inputs(self) -> None:
        if not self._users.next_batch():
            self._items.commit(0, self._model.items)
            self._users.commit(0, self._model.users, self._model.users.count())

    def _model_for(self, df: DataFrame) -> FactorModel:
        return replace(
            self._model,
            users=self._users.read(0, get_bucket_keys(df, "user_id")),
            items=self._items.read(0),
        )


class RequestResponses(_ServingJob):
    """Appends a factor model's top-k recommendations for each request from a known user."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder, model, k)
        self._answers = self.table(
            "answers", "request_id bigint, rank int, item_id bigint, score double"
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        self._answers.commit(
            batch_id,
            recommend_for_requests(batch.frame, self._model_for(batch.frame), self._k),
        )

    def read(self) -> DataFrame:
        return self._answers.read()


class RatingAttribution(_ServingJob):
    """Attributes each event to the user's latest preceding request, with the rated item's rank in that response.

    Use the output of :meth:`combine` as the input stream. A late-arriving request reattributes subsequent events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder, model, k)
        event_schema = (
            "event_id bigint, user_id bigint, item_id bigint, rated_at timestamp"
        )
        self._events = self.table("events", event_schema, keep_all, key="user_id")
        self._requests = self.table(
            "requests", SCHEMAS["serve_requests"], keep_all, key="user_id"
        )
        self._attributions = self.table(
            "attributions",
            "event_id bigint, request_id bigint, delay_seconds bigint, rank int",
            upsert_by_key("event_id"),
        )

    @staticmethod
    def combine(feed: DataFrame, requests: DataFrame) -> DataFrame:
        """Union the valid, deduplicated rating events with the requests into a single stream."""
        return (
            deduplicate_valid_events(feed)
            .drop("rating", "received_at")
            .unionByName(requests, allowMissingColumns=True)
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        events_df = batch.frame.where("event_id IS NOT NULL").select(
            "event_id", "user_id", "item_id", "rated_at"
        )
        requests_df = batch.frame.where(
            "event_id IS NULL AND user_id IS NOT NULL"
        ).drop("event_id", "rated_at")
        self._events.commit(
            batch_id, events_df.where("rated_at IS NOT NULL"), batch.rows
        )
        self._requests.commit(batch_id, requests_df, batch.rows)

        prior_events_df = self._events.read(
            batch_id - 1, get_bucket_keys(requests_df, "user_id")
        )
        affected_events_df = prior_events_df.where(
            col("rated_at") >= requests_df.agg(F.min("requested_at")).scalar()
        )
        candidate_events_df = events_df.withColumn("is_new", lit(True)).unionByName(
            affected_events_df.withColumn("is_new", lit(False))
        )
        request_history_df = self._requests.read_stamped(
            batch_id, get_bucket_keys(batch.frame, "user_id")
        )
        joined_df = asof_join(
            candidate_events_df,
            "rated_at",
            request_history_df,
            "requested_at",
            "user_id",
        )
        changed_df = materialize(
            joined_df.where(
                col("is_new") | (col("latest.batch_id") == batch_id)
            ).selectExpr(
                *(
                    "event_id",
                    "user_id",
                    "item_id",
                    "latest.request_id",
                    "latest.item_id AS viewed",
                ),
                "(unix_micros(rated_at) - unix_micros(latest.requested_at)) DIV 1000000 AS delay_seconds",
            )
        ).frame

        recommendations_df = with_recommendations(
            changed_df,
            self._model_for(changed_df.where("request_id IS NOT NULL")),
            self._k,
        )
        rank_expr = "if(request_id IS NULL, NULL, int(nullif(array_position(list.item_id, item_id), 0))) AS rank"
        self._attributions.commit(
            batch_id,
            recommendations_df.selectExpr(
                "event_id", "request_id", "delay_seconds", rank_expr
            ),
        )

    def read(self) -> DataFrame:
        return self._attributions.read()
