"""Incremental factor model training on the live rating feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tastemap.operators.als import (
    AlsSettings,
    build_normal_equations,
    solve_vectors,
    start_vector,
)
from tastemap.operators.ratings import (
    RATING_TOTALS_SCHEMA,
    aggregate_by_user_item,
    filter_valid_ratings,
)
from tastemap.runtime.scratch import Counted, count_frame, materialize
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.models import FactorModel, ModelNotFoundError
from tastemap.sources.versions import upsert_by_key, sum_by_key
from tastemap.streaming.feed import RatingFeedJob


class FactorRefresh(RatingFeedJob):
    """Publishes a new model version after each batch; version 0 is the initial ``model``.

    Each batch runs one alternating least squares (ALS) iteration over the affected users and items. User factors
    are recomputed from their full histories, including ``ratings``. Each item stores its normal equation sums, so
    replacing those users' old terms with new ones gives an exact solution without rereading its other ratings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, ratings: DataFrame
    ):
        super().__init__(spark, folder)
        self._start_model = model
        self._ratings = ratings
        self._settings = AlsSettings.for_updating(model)
        self._histories = self.table(
            "histories",
            RATING_TOTALS_SCHEMA,
            sum_by_key("user_id", "item_id"),
            "user_id",
        )
        self._users = self.table(
            "users",
            "user_id bigint, features array<double>",
            upsert_by_key("user_id"),
            "user_id",
        )
        self._items = self.table(
            "items",
            "item_id bigint, features array<double>, sums array<double>",
            upsert_by_key("item_id"),
        )

    def versions(self) -> range:
        """Return the published versions. Items are committed last, so these versions are complete."""
        return range(self._items.next_batch())

    def model(self, version: int | None = None) -> FactorModel:
        """Load a model version for serving (default: latest). Each vector has the ``version`` that last updated it."""
        published_versions = self.versions()
        version = len(published_versions) - 1 if version is None else version
        if version not in published_versions:
            raise ModelNotFoundError(
                f"No such model version has been published at {self.folder}."
            )
        users_df, items_df = (
            table.read_stamped(version).withColumnRenamed("batch_id", "version")
            for table in (self._users, self._items)
        )
        return FactorModel(
            users_df, items_df.drop("sums"), self._settings.rank
        ).validated()

    def read(self) -> DataFrame:
        return self.model().flattened()

    def pin_inputs(self) -> None:
        if self.versions():
            return
        model = self._start_model
        users = count_frame(self._start_model.users)
        self._histories.commit(
            0,
            aggregate_by_user_item(filter_valid_ratings(self._ratings)),
            self._ratings.count(),
        )
        self._users.commit(0, users.frame.select("user_id", "features"), users.rows)
        equations_df = build_normal_equations(
            self._histories.read(0),
            "item_id",
            Counted(self._users.read(0), users.rows),
            model.rank,
        )
        self._items.commit(
            0,
            model.items.select("item_id", "features").join(
                equations_df, "item_id", "full"
            ),
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        old_version = batch_id
        new_version = batch_id + 1
        rank = self._settings.rank
        self._histories.commit(
            new_version, aggregate_by_user_item(batch.frame), batch.rows
        )
        user_keys = get_bucket_keys(batch.frame, "user_id")
        user_ids = user_keys.values
        histories_df = materialize(self._histories.read(new_version, user_keys)).frame

        items = self._items_rated_in(histories_df, old_version)
        user_factors_df = solve_vectors(
            build_normal_equations(histories_df, "user_id", items, rank),
            "user_id",
            self._settings,
        )
        self._users.commit(
            new_version, user_factors_df.drop("n_ratings"), user_ids.rows
        )

        def build_signed_terms(
            rating_totals: DataFrame, user_factors: Counted, sign: int
        ) -> DataFrame:
            return build_normal_equations(
                rating_totals, "item_id", user_factors, rank
            ).withColumn("sign", lit(sign))

        signed_terms = [
            items.frame.selectExpr("item_id", "sums", "1 AS sign"),
            build_signed_terms(
                histories_df,
                Counted(self._users.read_batch(new_version), user_ids.rows),
                1,
            ),
            build_signed_terms(
                self._histories.read(old_version, user_keys),
                materialize(self._users.read(old_version, user_keys)),
                -1,
            ),
        ]
        sums_expr = expr(
            f"array({', '.join(f'sum(sign * sums[{i}])' for i in range(self._settings.n_sums))}) AS sums"
        )
        equations_df = materialize(
            reduce(DataFrame.unionByName, signed_terms)
            .groupBy("item_id")
            .agg(sums_expr)
        ).frame
        item_factors_df = solve_vectors(equations_df, "item_id", self._settings).drop(
            "n_ratings"
        )
        self._items.commit(new_version, item_factors_df.join(equations_df, "item_id"))

    def _items_rated_in(self, histories: DataFrame, version: int) -> Counted:
        """Return the vectors and sums of the rated items, initializing missing vectors to the mean item vector."""
        items_df = self._items.read(version)
        mean_exprs = ", ".join(
            f"avg(features[{index}])" for index in range(self._settings.rank)
        )
        mean_vector = items_df.selectExpr(
            f"if(count(features) > 0, array({mean_exprs}), NULL)"
        ).scalar()
        rated_df = items_df.join(
            histories.select("item_id").distinct(), "item_id", "right"
        )
        return materialize(
            rated_df.withColumn(
                "features",
                coalesce("features", mean_vector, start_vector(self._settings)),
            )
        )
