"""Co-occurrence scores: a user's score for item ``b`` sums ``rating * n`` over their ratings of any item ``a``
with a matrix entry ``(a, b, n)``. Items that co-occur with none of the user's rated items get no score.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
)

from tastemap.functions.arrays import (
    top_k_per_group,
    search_sorted_ids,
    find_key_runs,
    slabs,
    rebatch_by_key,
)
from tastemap.functions.sparse import SparseRows, build_sparse_rows
from tastemap.operators.blocks import Batches, Blocks, choose_grid_shape
from tastemap.operators.cooccurrence import build_matrix, build_matrix_for_items
from tastemap.operators.joins import (
    ROW_BYTES,
    broadcast_if_small,
    lookup_join,
    salted_join,
)
from tastemap.operators.ranking import DEFAULT_TOP_K, top_per_group
from tastemap.operators.ratings import (
    aggregate_by_user_item,
    materialize_rating_totals,
    get_distinct_users,
)
from tastemap.runtime.limits import fits_broadcast, task_count
from tastemap.runtime.scratch import Counted, materialize

Annotate = Callable[[DataFrame], DataFrame]

_LIST_ENTRY = pa.struct(
    {"rank": pa.int32(), "item_id": pa.int64(), "score": pa.float64()}
)
_ENTRY_BYTES = 24

# Products are computed in cache-sized chunks. A few dozen cost as much as processing one Spark row.
_PRODUCTS_PER_CHUNK = 2**15
_PRODUCTS_PER_ROW = 32

# A dense accumulator is faster than sorting up to this many cells per product.
_MAX_CELLS_PER_PRODUCT = 16

# Building matrix rows is worthwhile once each is used this many times on average, or once there are too many
# users to pair each one with every peer.
_MIN_ROW_REUSE = 2
_MAX_PEER_USERS = 64


def _compress(entries: pa.Table) -> SparseRows:
    column_ids, columns = np.unique(entries["item_b"].to_numpy(), return_inverse=True)
    return build_sparse_rows(
        entries["item_a"].to_numpy(), columns, entries["n"].to_numpy(), column_ids
    )


def _sum_by_cell(
    cells: np.ndarray, products: np.ndarray, n_cells: int, excluded_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells that are not in ``excluded_cells``, and the sum of products for each."""
    if n_cells > _MAX_CELLS_PER_PRODUCT * len(cells):
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        keep_mask = ~np.isin(unique_cells, excluded_cells)
        return unique_cells[keep_mask], np.bincount(inverse, products)[keep_mask]
    has_score = np.zeros(n_cells, dtype=bool)
    has_score[cells] = True
    has_score[excluded_cells] = False
    unique_cells = np.flatnonzero(has_score)
    return unique_cells, np.bincount(cells, products).take(unique_cells)


def _compute_score_batches(
    totals: pa.RecordBatch, matrix: SparseRows, k: int | None, unseen_only: bool
) -> Batches:
    """Yield all scores, or the top ``k`` per user. ``totals`` must contain complete histories sorted by user."""
    users, items, weights = (
        totals[name].to_numpy() for name in ("user_id", "item_id", "rating_sum")
    )
    rows = matrix.find(items)
    n_cols = len(matrix.column_ids)
    rated_columns, has_column = search_sorted_ids(matrix.column_ids, items)
    for chunk in slabs(users, matrix.row_lengths[rows], _PRODUCTS_PER_CHUNK):
        user_starts, user_idx = find_key_runs(users[chunk])
        cells, products = matrix.products(
            rows[chunk], weights[chunk], user_idx * n_cols
        )
        if not len(cells):
            continue
        excluded_cells = (user_idx * n_cols + rated_columns[chunk])[
            has_column[chunk] & unseen_only
        ]
        cells, scores = _sum_by_cell(
            cells, products, len(user_starts) * n_cols, excluded_cells
        )
        user_rows, rank_column = cells // n_cols, {}
        if k is not None:
            top_idx, rank_column["rank"] = top_k_per_group(user_rows, scores, k)
            user_rows = user_rows[top_idx]
            cells = cells[top_idx]
            scores = scores[top_idx]
        ids = {
            "user_id": users[chunk][user_starts][user_rows],
            "item_id": matrix.column_ids[cells - user_rows * n_cols],
        }
        yield pa.record_batch({**ids, "score": scores, **rank_column})


def _build_top_k_lists(
    histories: pa.ListArray, matrix: SparseRows, k: int, unseen_only: bool
) -> pa.ListArray:
    """Return a list of the top ``k`` items for each history. Each history must be sorted by item."""
    # Use each history's array index as a surrogate user id.
    totals = pa.RecordBatch.from_struct_array(histories.flatten())
    batches = list(
        _compute_score_batches(
            totals.append_column("user_id", histories.value_parent_indices()),
            matrix,
            k,
            unseen_only,
        )
    )
    if not batches:
        return pa.array([[]] * len(histories), pa.list_(_LIST_ENTRY))
    top_items = pa.concat_batches(batches)
    offsets = np.searchsorted(
        top_items["user_id"].to_numpy(), np.arange(len(histories) + 1)
    )
    return pa.ListArray.from_arrays(
        offsets, top_items.select(_LIST_ENTRY.names).to_struct_array()
    )


def _collect_user_lists(ranked: DataFrame, users: DataFrame) -> DataFrame:
    lists = ranked.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(rank, item_id, score))) AS list")
    )
    return lists.join(users, "user_id", "right").withColumn(
        "list", coalesce("list", array())
    )


class Scorer:
    """Scores rating totals against one matrix, which need not be symmetric.

    The matrix grows with the catalogue and the totals with the number of users. Each task multiplies its users'
    histories by the full matrix if it is small enough to broadcast, and otherwise by one panel (a block of columns).
    Either way each score is computed within one task, so partial products are never shuffled. History length is
    bounded by the catalogue size.
    """

    def __init__(self, matrix: Counted):
        self._matrix = matrix
        self._shared, self._panels = None, None
        self._typical_row_length = math.sqrt(matrix.rows)
        if matrix.rows and fits_broadcast(matrix.spark, matrix.rows, _ENTRY_BYTES):
            compressed = _compress(matrix.frame.toArrow())
            self._shared = matrix.spark.sparkContext.broadcast(tuple(compressed))
            self._typical_row_length = float(
                np.square(compressed.row_lengths).sum() / matrix.rows
            )

    @classmethod
    def from_tallies(cls, totals: Counted) -> "Scorer":
        """Create a scorer from the co-occurrence matrix of ``totals``."""
        return cls(materialize(build_matrix(totals)))

    def estimate_products(self, totals: Counted) -> float:
        """Estimate the number of partial products that :meth:`scores` sums, without scanning the data."""
        return totals.rows * self._typical_row_length

    def scores(self, totals: Counted) -> DataFrame:
        """Return ``user_id``, ``item_id`` and ``score`` for every co-occurring item, including those already rated."""
        return self._multiply_in_tasks(totals, k=None, unseen_only=False)

    def top(
        self,
        totals: Counted,
        k: int = DEFAULT_TOP_K,
        unseen_only: bool = False,
        annotate: Annotate | None = None,
        nested: bool = False,
    ) -> DataFrame:
        """Return ``user_id``, ``rank``, ``item_id`` and ``score`` of each user's top items; ties go to the lower id.

        ``annotate`` joins additional columns on ``user_id``. It is applied while rows are already partitioned by user,
        whereas joining to the result would shuffle every list. Similarly, ``nested`` avoids regrouping the result: it
        returns one row per user, with a possibly empty ``list`` of ``rank``, ``item_id`` and ``score``.
        """
        if (annotate or nested) and self._shared is not None:
            users = self._lists(totals, k, unseen_only, annotate)
            return (
                users
                if nested
                else users.selectExpr(
                    "user_id", "inline(list)", "* EXCEPT (user_id, list)"
                )
            )
        ranked = self._multiply_in_tasks(totals, k, unseen_only)
        if self._shared is None:
            ranked = top_per_group(ranked, "user_id", [desc("score"), "item_id"], k)
        ranked = ranked.select("user_id", "rank", "item_id", "score")
        if nested:
            ranked = _collect_user_lists(
                ranked, totals.frame.select("user_id").distinct()
            )
        return annotate(ranked) if annotate else ranked

    def _work(self, totals: Counted) -> float:
        return totals.rows * max(1.0, self._typical_row_length / _PRODUCTS_PER_ROW)

    def _lists(
        self, totals: Counted, k: int, unseen_only: bool, annotate: Annotate | None
    ) -> DataFrame:
        """Return one row per user with a top-k ``list``, so joined user columns pass through Python only once."""

        def score_partition(batches: Batches) -> Batches:
            matrix = SparseRows(*matrix_bc.value)
            chunk_size = math.ceil(_PRODUCTS_PER_CHUNK / max(1, k))
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    lists = _build_top_k_lists(
                        chunk["_history"], matrix, k, unseen_only
                    )
                    yield chunk.drop_columns("_history").append_column("list", lists)

        matrix_bc = self._shared
        n_tasks = task_count(totals.spark, self._work(totals))
        totals_df = totals.frame
        by_user = (
            totals_df
            if totals.buckets_by("user_id") >= n_tasks
            else totals_df.repartition(n_tasks, "user_id")
        )
        history = expr(
            "sort_array(collect_list(struct(item_id, rating_sum))) AS _history"
        )
        histories = by_user.groupBy("user_id").agg(history)
        users = annotate(histories) if annotate else histories
        user_ddl = users.drop("_history").schema.toDDL()
        return users.mapInArrow(
            score_partition,
            f"{user_ddl}, list array<struct<rank int, item_id bigint, score double>>",
        )

    def _multiply_in_tasks(
        self, totals: Counted, k: int | None, unseen_only: bool
    ) -> DataFrame:
        def score(matrix: SparseRows, histories: Batches) -> Batches:
            for batch in histories:
                yield from _compute_score_batches(batch, matrix, k, unseen_only)

        matrix_bc = self._shared
        sort_keys = ["user_id", "item_id"]
        weights = totals.frame.select(*sort_keys, "rating_sum")
        cost = self._work(totals)
        schema = "user_id bigint, item_id bigint, score double" + (
            "" if k is None else ", rank int"
        )
        if matrix_bc is not None:
            by_user = weights.repartition(
                task_count(totals.spark, cost), "user_id"
            ).sortWithinPartitions(*sort_keys)
            return by_user.mapInArrow(
                lambda batches: score(
                    SparseRows(*matrix_bc.value), rebatch_by_key(batches, "user_id")
                ),
                schema,
            )
        n_parts, n_panels = choose_grid_shape(
            totals.spark, totals.rows, self._matrix.rows, cost
        )
        self._panels = self._panels or Blocks(self._matrix.frame, ["item_b"], n_panels)
        histories = Blocks(weights, sort_keys, n_parts)
        return histories.meet(
            self._panels,
            lambda panel, batches: score(_compress(panel), batches),
            schema,
        )


def filter_totals_by_users(totals: Counted, users: Counted) -> Counted:
    """Filter rating totals to the given distinct ``users``."""
    return Counted(
        lookup_join(totals.frame, users.select("user_id"), ["user_id"], "semi"),
        totals.rows,
    )


def score_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Score the given users from all users' valid ratings, computing only the matrix rows their items need.

    A matrix row is worth building when several of the users rated its item. If that is rare, as with a small set
    of users, both the matrix build and the up-front aggregation of all ratings are skipped.
    """
    user_totals = materialize(
        aggregate_by_user_item(
            ratings.join(
                broadcast_if_small(get_distinct_users(users)), "user_id", "semi"
            )
        ),
        n_users=approx_count_distinct("user_id"),
        n_items=approx_count_distinct("item_id"),
    )
    if (
        user_totals.totals["n_users"] <= _MAX_PEER_USERS
        and user_totals.rows <= _MIN_ROW_REUSE * user_totals.totals["n_items"]
    ):
        return _score_via_peers(ratings, user_totals)
    items = Counted(user_totals.frame.select("item_id").distinct(), user_totals.rows)
    return Scorer(
        materialize(build_matrix_for_items(materialize_rating_totals(ratings), items))
    ).scores(user_totals)


def _score_via_peers(ratings: DataFrame, user_totals: Counted) -> DataFrame:
    """Compute the same scores without a matrix: weight each peer by co-rated items, then sum the weighted histories."""

    def join_peer_ratings(lookup: Counted, join_key: str) -> DataFrame:
        # A broadcast join can use the raw ratings. Only a shuffle join needs them pre-aggregated.
        can_broadcast = fits_broadcast(lookup.spark, lookup.rows, ROW_BYTES)
        peers = (
            ratings.withColumn("n_ratings", lit(1))
            if can_broadcast
            else aggregate_by_user_item(ratings)
        )
        return lookup_join(
            peers.selectExpr("user_id AS peer", "item_id", "n_ratings"),
            lookup,
            [join_key],
        )

    co_rated = join_peer_ratings(
        user_totals.select("user_id", "item_id", "rating_sum"), "item_id"
    )
    weights = materialize(
        co_rated.groupBy("user_id", "peer").agg(
            expr("sum(rating_sum * n_ratings) AS weight")
        )
    )
    return (
        join_peer_ratings(weights, "peer")
        .groupBy("user_id", "item_id")
        .agg(expr("sum(weight * n_ratings) AS score"))
    )


def _partial_products(totals: Counted, pairs: Counted) -> DataFrame:
    """For each requested user-item pair, return the user's totals and co-occurrence ``n`` per ``rated_item_id``."""
    items = materialize(pairs.frame.select("item_id").distinct())
    entries = materialize(
        build_matrix_for_items(totals, items).toDF("item_id", "rated_item_id", "n")
    )
    histories = salted_join(
        totals.frame.withColumnRenamed("item_id", "rated_item_id"),
        pairs.frame,
        ["user_id"],
    )
    return lookup_join(histories, entries, ["item_id", "rated_item_id"])


def _distinct_pairs(requests: DataFrame) -> Counted:
    return materialize(requests.select("user_id", "item_id").dropna().distinct())


def explain_scores(totals: Counted, requests: DataFrame) -> DataFrame:
    """Break down the score of each requested user-item pair into one ranked ``partial_score`` per rated item."""
    partial_scores = _partial_products(totals, _distinct_pairs(requests)).selectExpr(
        "user_id", "item_id", "rated_item_id", "n", "n * rating_sum AS partial_score"
    )
    # Each window partition is bounded by the length of one matrix row.
    pair_window = Window.partitionBy("user_id", "item_id").orderBy(
        desc("partial_score"), "rated_item_id"
    )
    return partial_scores.withColumn("rank", row_number().over(pair_window))


def predict_from_neighbors(totals: Counted, requests: DataFrame) -> DataFrame:
    """Predict each requested rating as the mean of the user's other ratings, weighted by co-occurrence."""
    pairs = _distinct_pairs(requests)
    neighbors = _partial_products(totals, pairs).where("item_id != rated_item_id")
    terms = neighbors.selectExpr(
        "user_id", "item_id", "n * n_ratings AS weight", "n * rating_sum AS weighted"
    )
    terms_with_defaults = terms.unionByName(
        pairs.frame.selectExpr("*", "0L AS weight", "0D AS weighted")
    )
    return terms_with_defaults.groupBy("user_id", "item_id").agg(
        F.sum("weight").alias("weight"),
        try_divide(F.sum("weighted"), F.sum("weight")).alias("prediction"),
    )
