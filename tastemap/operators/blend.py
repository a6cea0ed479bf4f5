"""Blend three signals into one ranking, with weights learned from users' subsequent ratings.

The signals for each user-item pair are:

    cooccurrence    signed square root of the user's co-occurrence score, normalised by its upper bound (the sum
                    of each absolute rating times its item's diagonal entry)
    prediction      the model's dot product, or 0 if either vector is missing
    has_prediction  1 if both vectors exist
    popularity      log1p of the item's number of raters

Users and items are partitioned and cross-joined block by block, so each task scores every item in its item block
for each of its users.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, expr, lit

from tastemap.functions.arrays import (
    top_k_per_row,
    search_sorted_ids,
    mix64,
    slabs,
    to_matrix,
)
from tastemap.functions.sparse import build_sparse_rows
from tastemap.operators.blocks import Batches, Blocks, choose_grid_shape
from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.joins import lookup_join
from tastemap.operators.ranking import DEFAULT_TOP_K, top_per_group
from tastemap.runtime.limits import task_count
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.models import FactorModel

SIGNALS = ("cooccurrence", "prediction", "has_prediction", "popularity")

# Fallback when there is no usable training data: rank by co-occurrence and break ties by popularity.
_DEFAULT_WEIGHTS = dict.fromkeys(("intercept", *SIGNALS), 0.0) | {
    "cooccurrence": 1.0,
    "popularity": 1e-6,
}

# Pairs are scored in cache-sized batches. A few dozen pairs cost about as much as one Spark row.
_PAIRS_PER_BATCH = 2**17
_PAIRS_PER_ROW = 32


class _SignalBatch(NamedTuple):
    """Signals for a batch of users and an item block. Signals and masks have, or broadcast to, shape (users, items)."""

    users: np.ndarray
    items: np.ndarray
    signals: tuple[np.ndarray, ...]
    seen: np.ndarray
    liked: np.ndarray


class Blender:
    """Scores every user in ``history``, ``recent`` or ``model`` against every item in ``history`` or ``model``.

    ``history`` and ``recent`` are aggregated ratings. Co-occurrence and popularity are computed from ``history``
    only. A user-item pair in ``recent`` is labelled as liked if its mean rating is at least ``like_threshold``.
    """

    def __init__(
        self,
        history: Counted,
        recent: Counted,
        model: FactorModel,
        like_threshold: float = 3.5,
    ):
        item_stats = history.frame.groupBy("item_id").agg(
            count("*").alias("n_raters"),
            expr("sum(double(n_ratings) * n_ratings) AS diagonal"),
        )
        catalogue = materialize(
            item_stats.join(
                model.items.select("item_id", "features"), "item_id", "full"
            ).fillna(0)
        )
        matrix = materialize(build_matrix(history))
        # The lists collected per matrix column and per user history are bounded by the catalogue size.
        matrix_columns = matrix.frame.groupBy(col("item_b").alias("item_id")).agg(
            expr("collect_list(struct(item_a, n)) AS entries")
        )

        flagged_history = history.frame.selectExpr(
            "*", "false AS later", "false AS liked"
        )
        liked = (col("rating_sum") / col("n_ratings") >= like_threshold).alias("liked")
        all_ratings = flagged_history.unionByName(
            recent.frame.select("*", lit(True).alias("later"), liked)
        )
        ratings = lookup_join(
            all_ratings, catalogue.select("item_id", "diagonal"), ["item_id"], "left"
        ).fillna(0, "diagonal")
        profiles = ratings.groupBy("user_id").agg(
            expr(
                "sort_array(collect_list(struct(item_id, later, rating_sum, diagonal, liked))) AS ratings"
            ),
            bool_or("later").alias("active"),
        )
        users = profiles.join(
            model.users.select("user_id", "features"), "user_id", "full"
        ).fillna(False, "active")
        users = materialize(users, active=count_if("active"))

        n_user_partitions, self._n_panels = choose_grid_shape(
            history.spark,
            history.rows + recent.rows + users.rows * model.rank,
            matrix.rows + catalogue.rows * model.rank,
            users.rows * catalogue.rows / _PAIRS_PER_ROW,
        )
        self._users = Blocks(users.frame, ["user_id"], n_user_partitions)
        self._panels = Blocks(
            catalogue.frame.join(matrix_columns, "item_id", "left"),
            ["item_id"],
            self._n_panels,
        )
        self._rank = model.rank
        self._active_pairs = users.totals["active"] * catalogue.rows

    def learn_weights(self, max_negatives: int = 200_000) -> dict[str, float]:
        """Fit a logistic regression that predicts which unseen items are liked later, using history-only signals.

        Only users with recent ratings are used for training. All positives are kept. Negatives are uniformly
        downsampled to at most roughly ``max_negatives``, and the intercept is corrected for the sampling rate.
        """
        sample_rate = min(1.0, max_negatives / max(1, self._active_pairs))

        def sample_examples(batch: _SignalBatch) -> pa.RecordBatch:
            hashes = mix64(
                mix64(batch.users.view(np.uint64))[:, None]
                + batch.items.view(np.uint64)
            )
            sample_idx = np.nonzero(
                ~batch.seen
                & (batch.liked | (hashes <= min(int(sample_rate * 2**64), 2**64 - 1)))
            )
            values = [
                np.broadcast_to(array, hashes.shape)[sample_idx].astype(float)
                for array in (*batch.signals, batch.liked)
            ]
            return pa.record_batch(values, names=[*SIGNALS, "label"])

        sampled = self._weigh(
            sample_examples,
            ", ".join(f"{name} double" for name in (*SIGNALS, "label")),
            learning=True,
        )
        examples = materialize(sampled, liked=expr("count_if(label = 1)"))
        if not 0 < examples.totals["liked"] < examples.rows:
            return dict(_DEFAULT_WEIGHTS)
        assembled = examples.frame.select(
            array_to_vector(F.array(*SIGNALS)).alias("features"), "label"
        )
        estimator = LogisticRegression(maxIter=50, regParam=1e-5, tol=1e-4)
        lr_model = estimator.fit(
            assembled.coalesce(task_count(examples.spark, examples.rows))
        )
        return {
            "intercept": lr_model.intercept + math.log(sample_rate),
            **dict(zip(SIGNALS, map(float, lr_model.coefficients))),
        }

    def top(self, weights: Mapping[str, float], k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` items per user as ``user_id``, ``rank``, ``item_id`` and ``score``.

        The score is the estimated probability that the user rates and likes the item. Both historical and recent
        ratings are used as input, and already rated items are excluded. Ties are broken by ascending item id.
        """

        def select_top_k(batch: _SignalBatch) -> pa.RecordBatch:
            log_odds = sum(
                (
                    weights[name] * signal
                    for name, signal in zip(SIGNALS, batch.signals)
                ),
                weights["intercept"],
            )
            log_odds[batch.seen] = -np.inf
            rows, columns, ranks = top_k_per_row(log_odds, k)
            values = [
                batch.users[rows],
                ranks,
                batch.items[columns],
                log_odds[rows, columns],
            ]
            return pa.record_batch(
                values, names=["user_id", "rank", "item_id", "log_odds"]
            )

        ranked = self._weigh(
            select_top_k,
            "user_id bigint, rank int, item_id bigint, log_odds double",
            learning=False,
        )
        if self._n_panels > 1:
            ranked = top_per_group(ranked, "user_id", [desc("log_odds"), "item_id"], k)
        return ranked.selectExpr(
            "user_id", "rank", "item_id", "1 / (1 + exp(-log_odds)) AS score"
        )

    def _weigh(
        self,
        transform: Callable[[_SignalBatch], pa.RecordBatch],
        schema: str,
        learning: bool,
    ) -> DataFrame:
        rank = self._rank

        def combine(items: pa.Table, blocks: Batches) -> Batches:
            item_block = _ItemBlock(
                items.sort_by("item_id").combine_chunks().to_batches()[0], rank
            )
            for users in blocks:
                yield from map(
                    transform,
                    item_block.slabs(
                        users.filter(users["active"]) if learning else users, learning
                    ),
                )

        return self._users.meet(self._panels, combine, schema)


def _vectors(features: pa.Array, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a matrix with nulls zero-filled, and a mask of the non-null rows."""
    is_valid = features.is_valid().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(features), rank))
    vectors[is_valid] = to_matrix(features, rank)
    return vectors, is_valid


def _unnest(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    fields = [pc.list_parent_indices(lists), *lists.flatten().flatten()]
    return [field.to_numpy(zero_copy_only=False) for field in fields]


class _ItemBlock:
    """A partition of items, sorted by id, with their vectors and co-occurrence matrix columns."""

    def __init__(self, items: pa.RecordBatch, rank: int):
        self._ids = items["item_id"].to_numpy()
        self._popularity = np.log1p(items["n_raters"].to_numpy())
        vectors, self._in_model = _vectors(items["features"], rank)
        self._factors = np.ascontiguousarray(vectors.T)
        columns, rows, values = _unnest(items["entries"])
        self._matrix = build_sparse_rows(rows, columns, values, self._ids)

    def slabs(self, users: pa.RecordBatch, learning: bool) -> Iterator[_SignalBatch]:
        user_ids = users["user_id"].to_numpy()
        n_items = len(self._ids)
        vectors, in_model = _vectors(users["features"], len(self._factors))
        user_idx, item_ids, is_recent, rating_sums, diagonal, liked = _unnest(
            users["ratings"]
        )
        seen = ~(is_recent & learning)
        max_scores = np.bincount(
            user_idx, np.abs(rating_sums) * diagonal * seen, len(user_ids)
        )
        rows, (columns, in_block) = self._matrix.find(item_ids), search_sorted_ids(
            self._ids, item_ids
        )
        costs = n_items + np.bincount(
            user_idx, self._matrix.row_lengths[rows], len(user_ids)
        ).astype(np.int64)

        for user_slice in slabs(user_ids, costs, _PAIRS_PER_BATCH):
            shape = (user_slice.stop - user_slice.start, n_items)
            rating_slice = slice(
                *np.searchsorted(user_idx, [user_slice.start, user_slice.stop])
            )
            offsets = (user_idx[rating_slice] - user_slice.start) * n_items
            flat_idx, products = self._matrix.products(
                rows[rating_slice],
                rating_sums[rating_slice] * seen[rating_slice],
                offsets,
            )
            scores = np.bincount(flat_idx, products, math.prod(shape)).reshape(shape)
            normalized = (
                scores
                / np.where(max_scores[user_slice] > 0, max_scores[user_slice], 1.0)[
                    :, None
                ]
            )
            # Sum in a fixed order so that identical vectors get exactly equal scores.
            prediction = sum(
                map(np.multiply.outer, vectors[user_slice].T, self._factors)
            )
            has_prediction = in_model[user_slice, None] & self._in_model
            signals = (
                np.copysign(np.sqrt(np.abs(normalized)), normalized),
                prediction,
                has_prediction,
                self._popularity,
            )
            masks = np.zeros((2, math.prod(shape)), dtype=bool)
            for mask, flags in zip(masks, (seen, liked)):
                mask[
                    (offsets + columns[rating_slice])[
                        in_block[rating_slice] & flags[rating_slice]
                    ]
                ] = True
            yield _SignalBatch(
                user_ids[user_slice], self._ids, signals, *masks.reshape(2, *shape)
            )
