"""Co-occurrence recommendations that are refreshed as new ratings arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tastemap.operators.cooccurrence import MATRIX_SCHEMA, build_matrix
from tastemap.operators.ranking import DEFAULT_TOP_K
from tastemap.operators.ratings import (
    RATING_COLUMNS,
    RATING_TOTALS_SCHEMA,
    aggregate_by_user_item,
    aggregate_and_bucket_by_user,
    filter_valid_ratings,
)
from tastemap.operators.scoring import Scorer
from tastemap.runtime.scratch import Counted, count_frame, materialize, releasing_tables
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.versions import upsert_by_key, sum_by_key
from tastemap.streaming.feed import RatingFeedJob


class RecommendationRefresh(RatingFeedJob):
    """Recomputes a user's top-k unseen items whenever they rate an item.

    Events extend the histories used for scoring, but the matrix is built once from ``ratings`` on first start.
    To rebuild it, start the job in a new directory with ratings that include all events received so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self._ratings = ratings
        self._k = k
        self._histories = self.table(
            "histories",
            RATING_TOTALS_SCHEMA,
            sum_by_key("user_id", "item_id"),
            key="user_id",
        )
        self._matrix = self.table("matrix", MATRIX_SCHEMA)
        self._lists = self.table(
            "lists",
            "user_id bigint, list array<struct<rank int, item_id bigint, score double>>",
            upsert_by_key("user_id"),
        )

    def pin_inputs(self) -> None:
        if self._matrix.next_batch():
            return
        with releasing_tables():
            if self._histories.next_batch():
                # Initialization was interrupted. Reuse the committed histories, as the ratings may have changed.
                rating_totals = count_frame(self._histories.read(0))
            else:
                rating_totals = aggregate_and_bucket_by_user(
                    filter_valid_ratings(self._ratings)
                )
                self._histories.commit(0, rating_totals.frame, self._ratings.count())
            self._matrix.commit(0, build_matrix(rating_totals))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark cannot prune columns through foreachBatch, so it would otherwise shuffle all of them to deduplicate.
        return super().prepare(stream.select("event_id", *RATING_COLUMNS))

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(count_frame(self._matrix.read(0)))

    def process(self, batch: Counted, batch_id: int) -> None:
        # Batch 0 of the histories table holds the initial ratings, so stream batch n is committed as n + 1.
        self._histories.commit(
            batch_id + 1, aggregate_by_user_item(batch.frame), batch.rows
        )
        user_histories = materialize(
            self._histories.read(batch_id + 1, get_bucket_keys(batch.frame, "user_id"))
        )
        # A user with no remaining candidates gets an empty list, which replaces their previous recommendations.
        self._lists.commit(
            batch_id,
            self._scorer.top(user_histories, self._k, unseen_only=True, nested=True),
        )

    def read(self) -> DataFrame:
        return self._lists.read().select("user_id", inline("list"))
